"""k-means, elbow method and silhouette queries over the base table's three measures, min-max scaled to [0, 1]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.operators import silhouette
from aquifold.operators.group_kmeans import elbow_cluster_groups, refine_groups
from aquifold.operators.kmeans import fit_kmeans, sweep_kmeans
from aquifold.operators.rows import complete_rows, drop_null_rows
from aquifold.operators.scaling import minmax_scale, scale_within_groups
from aquifold.operators.silhouette_estimates import estimate_silhouettes
from aquifold.operators.validation import drop_header_lines
from aquifold.plans import clustering
from aquifold.plans.ingest import build_features, load_lines
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table

CLUSTERS = 4


def _read_scaled_points(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return clustering.scaled_measures(read_table(spark, data_dir, "water_use"), *keep)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete row to one of four clusters and return its distance to the centroid."""
    points = _read_scaled_points(spark, data_dir)
    return (
        fit_kmeans(points, MEASURES, CLUSTERS)
        .assign(points)
        .select("row_id", "cluster_id", "distance")
    )


def cluster_scarcity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of four clusters: size, mean measures, scarce rows, crises and total usage."""
    return clustering.profile_clusters(
        read_table(spark, data_dir, "water_use"), CLUSTERS
    )


def inertia_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia (within-cluster sum of squares) for k = 1 to 10 and flag the elbow."""
    return clustering.inertia_curve(
        spark, sweep_kmeans(_read_scaled_points(spark, data_dir), MEASURES)
    )


def elbow_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster complete rows with k chosen by the elbow method, save the result and compute its mean silhouette."""
    clustered = clustering.cluster_resources(
        read_table(spark, data_dir, "water_use"), Outputs.at(spark, output_dir)
    )
    return clustered.with_summary().select(
        "row_id", "k", "cluster_id", "silhouette_score"
    )


def elbow_silhouette_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each row's silhouette, error bound and silhouette plot position for the elbow clustering."""
    resources = read_table(spark, data_dir, "water_use")
    outputs = Outputs.at(spark, output_dir)
    chart = clustering.cluster_resources(resources, outputs, chart=True).rows
    return chart.select(
        "row_id", "cluster_id", "silhouette", "error", "group_size", "group_position"
    )


def oversampled_reclustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the elbow clustering after oversampling to balance the scarce and non-scarce classes."""
    clustered = clustering.cluster_oversampled(
        read_table(spark, data_dir, "water_use"), Outputs.at(spark, output_dir)
    )
    rows = clustered.with_summary()
    return rows.select(
        "is_synthetic",
        "point_id",
        "scarce",
        *MEASURES,
        "k",
        "cluster_id",
        "silhouette_score",
    )


def clustering_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines, cluster before and after oversampling, and return each point's silhouette and plot position."""
    outputs = Outputs.at(spark, output_dir)
    lines = drop_header_lines(
        read_table(spark, data_dir, "water_lines")
    ).withColumnRenamed("line_id", "row_id")
    features, _ = build_features(load_lines(lines, outputs).resources, outputs)
    point_cols = "stage", "is_synthetic", "point_id", "scarce", *MEASURES
    cluster_cols = (
        "k",
        "cluster_id",
        "silhouette",
        F.col("group_position").alias("cluster_position"),
        "silhouette_score",
    )
    return clustering.chart_both_stages(features, outputs).select(
        *point_cols, *cluster_cols
    )


def basin_elbow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate elbow clustering for each river basin with more than ten distinct points."""
    return elbow_cluster_groups(
        read_table(spark, data_dir, "water_use"), "basin_id", MEASURES
    )


def kmeans_refine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialised from the peer groups; return each complete row's cluster and a reassignment flag."""
    points = minmax_scale(
        drop_null_rows(read_table(spark, data_dir, "water_use"), MEASURES), MEASURES
    )
    return refine_groups(points, "peer_group", MEASURES).select(
        "row_id", "cluster_id", "moved"
    )


def silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's exact silhouette and its position within its peer group, lowest silhouette first."""
    scored = silhouette.with_silhouette(
        _read_scaled_points(spark, data_dir, "peer_group"), MEASURES, "peer_group"
    )
    ranked = silhouette.in_chart_order(scored.drop(*MEASURES), "peer_group")
    return ranked.select(
        "row_id", "peer_group", "group_size", "silhouette", "group_position"
    )


def basin_silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of the peer groups per river basin, scaling each basin independently."""
    rows = complete_rows(
        read_table(spark, data_dir, "water_use"), ["basin_id", "peer_group", *MEASURES]
    )
    points = scale_within_groups(rows, "basin_id", MEASURES)
    return silhouette.silhouette_scores(points, MEASURES, "peer_group", per="basin_id")


def approx_silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette per peer group and overall, to within 0.01 and in linear time."""
    estimates = estimate_silhouettes(
        _read_scaled_points(spark, data_dir, "peer_group"), MEASURES, "peer_group"
    )
    return estimates.groups.drop("error").withColumn(
        "overall_score", F.lit(estimates.overall_score()).cast("double")
    )
