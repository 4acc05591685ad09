"""Data preparation queries: profiling, medians, labelling, scaling, binning, splitting and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.operators import medians, neighbours, profile, reports, scaling, splits
from aquifold.operators.oversampling import oversample
from aquifold.operators.rows import complete_rows, first_rows
from aquifold.sources.tables import read_table, table_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the base table as stored: its columns, their null counts and the number of complete rows."""
    return profile.profile_table(spark.read.parquet(table_path(data_dir, "water_use")))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows where all three measures and the shortage label are non-null."""
    return first_rows(
        complete_rows(read_table(spark, data_dir, "water_use"), [*MEASURES, "shortage"])
    )


def per_capita_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose per-capita usage is more than 2% off the value implied by annual usage and population."""
    inconsistent_rows = profile.find_inconsistent_per_capita(
        read_table(spark, data_dir, "water_use")
    )
    return inconsistent_rows.select(
        "row_id", "entity", "per_capita", "implied", "ratio"
    )


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entities in the report feed, numbered in first-seen order."""
    entities = profile.distinct_keys_by_first_seen(
        read_table(spark, data_dir, "water_reports"), "entity", "report_id"
    )
    return entities.withColumnsRenamed(
        {"first_id": "first_report_id", "rows": "reports"}
    )


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting entities and of those reporting a crisis, per month and overall."""
    return reports.approx_monthly_entities(read_table(spark, data_dir, "water_reports"))


def measure_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact median, minimum and maximum over the deduplicated reports."""
    return reports.measure_medians(read_table(spark, data_dir, "water_reports"))


def approx_measure_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's median over the deduplicated reports in a single pass, per month and overall."""
    return reports.approx_monthly_medians(read_table(spark, data_dir, "water_reports"))


def median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each base table row as scarce if its per-capita usage is below the global median."""
    return medians.with_scarcity_label(read_table(spark, data_dir, "water_use")).select(
        "row_id", "per_capita", "scarce"
    )


def basin_scarcity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row as scarce if its per-capita usage is below the median for its river basin."""
    labelled = medians.with_group_scarcity_label(
        read_table(spark, data_dir, "water_use"), "basin_id"
    )
    return labelled.select(
        "row_id", "basin_id", F.col("median").alias("basin_median"), "scarce"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each base table measure to [0, 1] over its own non-null values, preserving nulls."""
    return scaling.minmax_scale(
        read_table(spark, data_dir, "water_use"), MEASURES
    ).select("row_id", *MEASURES)


def uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each measure into 12 equal-width bins, passing the shortage label through unchanged."""
    binned = scaling.uniform_bins(read_table(spark, data_dir, "water_use"), MEASURES)
    return binned.select(
        "row_id", *[F.col(name).alias(f"{name}_bin") for name in MEASURES], "shortage"
    )


def _read_shortage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "water_use").select("row_id", "shortage")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled rows 80/20, with exact stratification by shortage class."""
    return splits.stratified_split(
        _read_shortage_labels(spark, data_dir), "shortage"
    ).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to stratified folds: 10 in row order for learning curves and 5 shuffled for tuning."""
    labels = _read_shortage_labels(spark, data_dir)
    with_ordered_folds = splits.ordered_folds(labels, "shortage").withColumnRenamed(
        "fold", "ordered_fold"
    )
    return splits.shuffled_folds(with_ordered_folds, "shortage").withColumnRenamed(
        "fold", "shuffled_fold"
    )


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete row's five nearest neighbours in its shortage class, by range-scaled Euclidean distance."""
    rows = complete_rows(
        read_table(spark, data_dir, "water_use"), [*MEASURES, "shortage"]
    )
    return neighbours.same_class_neighbours(
        rows, MEASURES, scaling.Scaling.fit(rows, MEASURES).spans, "shortage"
    )


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled rows with shortage label 0 or 1, plus synthetic minority rows that balance the classes."""
    labelled = read_table(spark, data_dir, "water_use").filter(
        F.col("shortage").isin(0, 1)
    )
    rows = complete_rows(labelled, [*MEASURES, "shortage"])
    return oversample(
        scaling.minmax_scale(rows, MEASURES), MEASURES, "shortage", required=(0, 1)
    )
