"""Tables with one row per entity, maintained by incremental upserts.

Each entity's current record is selected with a max aggregate, so the result is independent of duplicates, delivery
order and batch boundaries. Each load writes only the affected entities; `publish` then writes a single merged table
for downstream consumers.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.functions.usage import total_use
from aquifold.operators.facts import if_about, usable_facts
from aquifold.operators.rows import drop_null_rows
from aquifold.operators.validation import validate_reports, filter_valid_reports
from aquifold.runtime import run_concurrently
from aquifold.sources.deliveries import refuse_changed_rows, unmerged_deliveries
from aquifold.sources.outputs import Outputs

_FACT_TYPE = "struct<asserted_at timestamp, fact_id bigint, amount bigint>"


class ResourceSnapshot:
    """Current measures per entity, taken from its latest valid report or, if it has none, from the initial load."""

    def __init__(self, outputs: Outputs):
        measure_fields = ", ".join(f"{measure} bigint" for measure in MEASURES)
        raw_measure_fields = ", ".join(f"{measure} string" for measure in MEASURES)
        snapshot_schema = f"entity string, row_id bigint, reported_at timestamp, report_id bigint, {measure_fields}"
        self._outputs, self._table = outputs, outputs.incremental(
            "snapshot", snapshot_schema, self._combine
        )
        quarantine_schema = (
            f"report_id bigint, entity string, {raw_measure_fields}, bad_fields string"
        )
        self._quarantine = outputs.incremental(
            "quarantine", quarantine_schema, methodcaller("distinct")
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Deduplicate to the latest record per entity.

        Initial rows have a null `report_id`, so any report takes precedence. Ties between initial rows are broken
        by the lowest `row_id`.
        """
        sortable_record = F.struct(
            "reported_at",
            "report_id",
            F.bitwise_not("row_id").alias("earliness"),
            *MEASURES,
        )
        latest_df = df.groupBy("entity").agg(
            F.min("row_id").alias("row_id"), F.max(sortable_record).alias("winner")
        )
        return latest_df.select("entity", "row_id", "winner.*").drop("earliness")

    def start(self, resources: DataFrame) -> None:
        """Load the first row of each entity as its initial state. The load is repeated if `resources` has grown."""
        null_report_columns = [
            F.lit(None).cast("timestamp").alias("reported_at"),
            F.lit(None).cast("long").alias("report_id"),
        ]
        initial_df = drop_null_rows(resources, ["entity"]).select(
            "entity", "row_id", *null_report_columns, *MEASURES
        )
        self._table.apply(f"start-{resources.count()}", initial_df)

    def merge(self, delivery_name: str, reports: DataFrame) -> None:
        """Upsert a delivery of raw reports, quarantining those with a null entity or an invalid measure."""
        bad_fields = F.concat_ws(
            ",",
            F.when(F.col("entity").isNull(), "entity"),
            F.nullif("bad_fields", F.lit("")),
        )
        checked_df = validate_reports(reports).select(
            "report_id", "entity", "raw.*", bad_fields.alias("bad_fields")
        )
        valid_df = filter_valid_reports(reports).withColumn(
            "row_id", F.lit(None).cast("long")
        )
        steps = {
            "merge": partial(self._table.apply, delivery_name, valid_df),
            "quarantine": partial(
                self._quarantine.apply,
                delivery_name,
                checked_df.filter(F.col("bad_fields") != ""),
            ),
        }
        run_concurrently(reports.sparkSession, steps)

    def catch_up(self, resources: DataFrame, reports: DataFrame) -> None:
        """Ingest new rows from the base table and the stored report feed. Fails if an ingested row has changed."""
        merged_loads = set(self._table.loads()) & set(self._quarantine.loads())
        steps = {
            "resources": partial(
                refuse_changed_rows,
                resources,
                "row_id",
                self._outputs.path("seen_resources"),
            ),
            "reports": partial(
                refuse_changed_rows,
                reports,
                "received_at",
                self._outputs.path("seen_reports"),
            ),
            "deliveries": partial(
                unmerged_deliveries, reports, "received_at", merged_loads
            ),
        }
        pending_deliveries = run_concurrently(reports.sparkSession, steps)["deliveries"]
        self.start(resources)
        for name, delivery_df in pending_deliveries.items():
            self.merge(name, delivery_df)

    def publish(self) -> DataFrame:
        """Publish the result of `read` as the merged table `current_figures`."""
        return self._outputs.publish("current_figures", self.read())

    def read(self) -> DataFrame:
        """Return each entity's current measures, `report_id` and `outcome` ('kept', 'updated' or 'inserted')."""
        outcome = (
            F.when(F.isnull("report_id"), "kept")
            .when(F.isnull("row_id"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            "entity", *MEASURES, "report_id", outcome.alias("outcome")
        )

    def quarantined(self) -> DataFrame:
        """Return the reports that failed validation, with their raw values."""
        return self._quarantine.read()


class UsageTotals:
    """The most recently asserted amount of each measure per entity, and the derived total usage."""

    def __init__(self, outputs: Outputs):
        schema = f"entity string, {', '.join(f'{measure} {_FACT_TYPE}' for measure in MEASURES)}, total decimal(38,0)"
        self._outputs, self._table = outputs, outputs.incremental(
            "usage_totals", schema, self._combine
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("entity").agg(
            *[F.max(measure).alias(measure) for measure in MEASURES]
        )
        return latest_df.withColumn(
            "total", total_use(*[f"{measure}.amount" for measure in MEASURES])
        )

    def refresh(self, loads: Mapping[str, DataFrame]) -> None:
        """Upsert the named loads of facts, skipping those already applied. Only affected entities are written."""
        fact_struct = F.struct("asserted_at", "fact_id", "amount")
        for name, facts in loads.items():
            measure_columns = [
                if_about(measure, fact_struct).alias(measure) for measure in MEASURES
            ]
            self._table.apply(
                name, usable_facts(facts).select("entity", *measure_columns)
            )

    def catch_up(self, facts: DataFrame) -> None:
        """Ingest new rows from a stored fact log. Fails if an ingested row has changed."""
        refuse_changed_rows(facts, "fact_id", self._outputs.path("seen_facts"))
        self.refresh(unmerged_deliveries(facts, "fact_id", self._table.loads()))

    def publish(self) -> DataFrame:
        """Publish the result of `read` as the merged table `current_totals`."""
        return self._outputs.publish("current_totals", self.read())

    def read(self) -> DataFrame:
        """Return each entity's three amounts (null if never asserted) and `total` (null if any amount is null)."""
        amounts = [F.col(f"{measure}.amount").alias(measure) for measure in MEASURES]
        return self._table.read().select("entity", *amounts, "total")
