"""Analyses of the feed of revised figures. Rows with the same report_id are duplicates of one report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.functions.parsing import INTEGER_PARSERS
from aquifold.functions.periods import utc_month
from aquifold.functions.usage import CRISIS_THRESHOLD, in_crisis, total_use
from aquifold.operators.medians import exact_medians
from aquifold.operators.ordering import with_position, with_previous
from aquifold.operators.validation import parse_reports, filter_valid_reports
from aquifold.runtime import create_local_table, pin

# Matches per-capita strings that all three parsing modes accept.
_AMBIGUOUS_NUMBER = r"\A[0-9]{1,9}(?:\.[0-9]{1,9})?\z"


def latest_report() -> Column:
    """Aggregate to the latest report by reported_at (null is oldest), breaking ties by the greatest report_id."""
    return F.max(F.struct("reported_at", "report_id", *MEASURES))


def latest_reports(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest parsed report for each key, with its `total`."""
    latest = (
        parsed.groupBy(*keys)
        .agg(latest_report().alias("report"))
        .select(*keys, "report.*")
    )
    return latest.withColumn("total", total_use())


def measure_medians(reports: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and exact median of each measure's valid values."""
    values = pin(
        parse_reports(reports.select("report_id", *MEASURES))
        .distinct()
        .drop("report_id")
    )
    return create_local_table(
        reports.sparkSession,
        [
            (name, m.count, m.minimum, m.maximum, m.value)
            for name, m in exact_medians(values, MEASURES).items()
        ],
        "measure_name string, valid_values bigint, min_value bigint, max_value bigint, median_value double",
    )


def audit_per_capita_parsing(
    reports: DataFrame, baseline_mode: str = "repair"
) -> DataFrame:
    """Return each parsing mode's per-capita median and the number of labels that differ from `baseline_mode`."""
    raw_values = reports.select("report_id", F.trim("per_capita").alias("text"))
    text_counts = (
        raw_values.filter(F.col("text").rlike(_AMBIGUOUS_NUMBER))
        .distinct()
        .groupBy("text")
        .count()
    )
    values = pin(
        text_counts.select(
            "count",
            *[
                parse(F.col("text")).alias(mode)
                for mode, parse in INTEGER_PARSERS.items()
            ],
        )
    )
    medians = exact_medians(values, list(INTEGER_PARSERS), weight="count")
    scarcity_labels = {mode: median.label(mode) for mode, median in medians.items()}

    def count_reports(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    audits = [
        F.struct(
            F.lit(mode).alias("reading_mode"),
            F.lit(median.count).cast("long").alias("reports"),
            F.lit(median.value).cast("double").alias("median_value"),
            count_reports(scarcity_labels[mode] == 1).alias("scarce_reports"),
            count_reports(
                scarcity_labels[mode] != scarcity_labels[baseline_mode]
            ).alias("flipped_reports"),
        )
        for mode, median in medians.items()
    ]
    return values.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))


def crisis_transitions(
    reports: DataFrame, threshold: int = CRISIS_THRESHOLD
) -> DataFrame:
    """Return the reports at which an entity enters or leaves a crisis, evaluated in event-time (reported_at) order."""
    sort_keys = ["reported_at", "report_id"]
    valid_reports = filter_valid_reports(
        reports.filter(F.col("reported_at").isNotNull())
    )
    totals = valid_reports.select(
        "entity",
        *sort_keys,
        total_use().alias("total"),
        F.spark_partition_id().alias("source"),
    )
    is_crisis = in_crisis(F.col("total"), threshold)
    # Duplicates sort next to each other, so only the first can change the state and no deduplication is needed.
    # The source partition id acts as a salt, spreading a heavily duplicated report across several tasks.
    lagged = with_previous(
        totals, is_crisis, [*sort_keys, "total", "source"], ["entity"]
    )
    transitions = lagged.filter(is_crisis != F.coalesce("previous", F.lit(False))).drop(
        "source", "previous"
    )
    return with_position(transitions, sort_keys, ["entity"], in_order=True).select(
        "report_id",
        "entity",
        "total",
        F.when(is_crisis, "entered").otherwise("left").alias("change"),
        (F.shiftright("position", 1) + 1).alias("episode"),
    )


def _period() -> Column:
    return F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period")


def approx_monthly_medians(reports: DataFrame, sketch_size: int = 10_000) -> DataFrame:
    """Estimate each measure's median per ingestion month and overall, using a KLL sketch of 64-bit integers.

    An estimate is always one of the input values. With 99% confidence its rank error is below 3 / `sketch_size`.
    """

    def estimate_median(name: str) -> Column:
        median = F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint(name, sketch_size), F.lit(0.5)
        )
        return F.when(F.count(name) > 0, median).alias("median_estimate")

    with_month = reports.select(
        "report_id", utc_month(F.col("received_at")).alias("month"), *MEASURES
    )
    estimates = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("valid_values"),
            estimate_median(name),
        )
        for name in MEASURES
    ]
    periods = (
        parse_reports(with_month)
        .distinct()
        .rollup("month")
        .agg(F.array(*estimates).alias("estimates"))
    )
    return periods.select(_period(), F.inline("estimates")).filter(
        F.col("valid_values") > 0
    )


def approx_monthly_entities(
    reports: DataFrame, threshold: int = CRISIS_THRESHOLD, rsd: float = 0.0125
) -> DataFrame:
    """Estimate how many distinct entities reported, and how many reported a crisis, per ingestion month and overall.

    `rsd` is the relative standard deviation of the HyperLogLog estimates, which are unaffected by duplicates.
    """
    parsed = parse_reports(reports.filter(F.col("entity").isNotNull()))
    entity_hashes = parsed.select(
        utc_month(F.col("received_at")).alias("month"),
        F.xxhash64("entity").alias("entities"),
        F.when(in_crisis(total_use(), threshold), F.xxhash64("entity")).alias(
            "crisis_entities"
        ),
    )
    count_columns = ("entities", "crisis_entities")
    periods = entity_hashes.rollup("month").agg(
        *[F.approx_count_distinct(name, rsd).alias(name) for name in count_columns]
    )
    return periods.select(_period(), *count_columns).filter(F.col("entities") > 0)
