"""Streaming jobs that process incoming reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.classifiers.logistic import Logistic
from aquifold.columns import MEASURES
from aquifold.functions.arithmetic import WIDE_DECIMAL_TYPE
from aquifold.functions.periods import utc_day
from aquifold.functions.usage import CRISIS_THRESHOLD, in_crisis, total_use
from aquifold.operators.reports import latest_reports
from aquifold.operators.rows import summed_by, drop_null_rows
from aquifold.operators.rules import crisis_alerts
from aquifold.operators.validation import filter_scorable_reports, filter_valid_reports
from aquifold.sources.outputs import Outputs
from aquifold.streaming.job import StatefulJob, StreamJob, deduplicate_stream

_DAY_ENTITY_KEYS = ["report_day", "entity"]
_REPORT_SCHEMA = f"reported_at timestamp, report_id bigint, {', '.join(f'{name} bigint' for name in MEASURES)}, total {WIDE_DECIMAL_TYPE}"


class CrisisAlerts(StatefulJob):
    """Appends one alert per crisis report. Only the IDs of crisis reports are kept in the deduplication state."""

    name = "crisis_alerts"

    def __init__(self, outputs: Outputs, threshold: int = CRISIS_THRESHOLD):
        super().__init__(outputs)
        self.threshold = threshold
        alerts_schema = f"report_id bigint, entity string, total {WIDE_DECIMAL_TYPE}, message string"
        self.results = self.outputs.incremental("alerts", alerts_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        totals_df = filter_valid_reports(stream).select(
            "report_id", "entity", total_use().alias("total")
        )
        return deduplicate_stream(crisis_alerts(totals_df, self.threshold), "report_id")


class ScarcityScoring(StatefulJob):
    """Scores reports that have valid features with a fitted model and appends one prediction per report ID."""

    name = "scarcity_scoring"

    def __init__(self, outputs: Outputs, model: Logistic):
        super().__init__(outputs)
        self.model = model
        scaled_fields = ", ".join(f"{name}_scaled double" for name in model.features)
        predictions_schema = (
            f"report_id bigint, {scaled_fields}, probability double, predicted int"
        )
        self.results = self.outputs.incremental("predictions", predictions_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        scored_df = self.model.predict(
            deduplicate_stream(
                filter_scorable_reports(stream, self.model.features), "report_id"
            )
        )
        scaled_cols = [
            self.model.scaling.scaled(name).alias(f"{name}_scaled")
            for name in self.model.features
        ]
        return scored_df.select("report_id", *scaled_cols, "probability", "predicted")


class LatestFigures(StreamJob):
    """Upserts the latest valid report for each entity. A late-arriving older report never overwrites a newer one."""

    name = "latest_figures"

    def __init__(self, outputs: Outputs, threshold: int = CRISIS_THRESHOLD):
        super().__init__(outputs)
        self.threshold = threshold
        merge_latest = partial(latest_reports, keys=["entity"])
        self.figures = self.outputs.incremental(
            "figures", f"entity string, {_REPORT_SCHEMA}", merge_latest
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_reports(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.figures.apply(batch_id, batch)

    def read(self) -> DataFrame:
        crisis_flag = in_crisis(F.col("total"), self.threshold).alias("in_crisis")
        return self.figures.read().select(
            "entity", "report_id", *MEASURES, "total", crisis_flag
        )

    def finish(self) -> DataFrame:
        """Publish the merged rows as the snapshot table `current_figures`."""
        return self.outputs.publish("current_figures", self.read())


def _latest_daily_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per day and entity, sorted by day within partitions to enable data skipping."""
    return latest_reports(reports, _DAY_ENTITY_KEYS).sortWithinPartitions("report_day")


class DailyUsage(StreamJob):
    """Maintains total use and crisis counts per UTC day, based on each entity's latest report for that day.

    Each micro-batch applies a delta: the contribution of its reports minus that of the reports they supersede. A
    late-arriving report therefore updates its own day without re-aggregating that day.
    """

    name = "daily_usage"

    def __init__(self, outputs: Outputs, threshold: int = CRISIS_THRESHOLD):
        super().__init__(outputs)
        self.threshold = threshold
        daily_reports_schema = f"report_day date, entity string, {_REPORT_SCHEMA}"
        self.counted = self.outputs.incremental(
            "counted_reports", daily_reports_schema, _latest_daily_reports
        )
        daily_totals_schema = f"report_day date, entities bigint, total_use {WIDE_DECIMAL_TYPE}, crisis_entities bigint"
        self.days = self.outputs.incremental(
            "days", daily_totals_schema, partial(summed_by, keys=["report_day"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid_reports(drop_null_rows(stream, ["reported_at"]))
        return valid_df.withColumn("report_day", utc_day(F.col("reported_at")))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counted.apply(batch_id, batch)
        incoming_df = self.counted.read_load(batch_id)
        in_date_range = F.col("report_day").between(
            *incoming_df.agg(F.min("report_day"), F.max("report_day")).first()
        )
        existing_df = (
            self.counted.read(before=batch_id)
            .filter(in_date_range)
            .join(incoming_df, _DAY_ENTITY_KEYS, "left_semi")
        )
        self.days.apply(batch_id, self._changes(incoming_df, existing_df))

    def _changes(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the daily aggregate deltas for incoming reports that are new or supersede an existing report."""
        report = F.struct("reported_at", "report_id", "total")
        previous_df = existing_df.select(*_DAY_ENTITY_KEYS, report.alias("old"))
        is_insert = F.col("old").isNull()
        upserts_df = incoming_df.join(previous_df, _DAY_ENTITY_KEYS, "left").filter(
            is_insert | (report > F.col("old"))
        )

        def crisis_indicator(total_col: str) -> Column:
            return F.when(in_crisis(F.col(total_col), self.threshold), 1).otherwise(0)

        return upserts_df.select(
            "report_day",
            is_insert.cast("int").alias("entities"),
            (F.col("total") - F.coalesce("old.total", F.lit(0))).alias("total_use"),
            (crisis_indicator("total") - crisis_indicator("old.total")).alias(
                "crisis_entities"
            ),
        )

    def read(self) -> DataFrame:
        return self.days.read()
