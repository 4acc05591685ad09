"""Compute per-entity usage totals from a stream of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.functions.arithmetic import WIDE_DECIMAL_TYPE
from aquifold.functions.usage import total_use
from aquifold.operators.facts import if_about, usable_facts
from aquifold.operators.rows import drop_null_rows
from aquifold.sources.outputs import Outputs
from aquifold.streaming.job import StatefulJob


def _totals_from_earliest_facts(totals: DataFrame) -> DataFrame:
    earliest_df = totals.groupBy("entity").agg(
        F.min(F.struct("fact_ids", "total")).alias("answer")
    )
    return earliest_df.select("entity", "answer.*")


class FactTotals(StatefulJob):
    """Writes an entity's total once it has a fact for every measure, using the lowest fact_id for each.

    Facts are held in the state store, one row per entity, while the remaining measures are pending. A total is
    updated only if a fact with a lower ID arrives late.
    """

    name = "fact_totals"
    output_mode = "update"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        schema = f"entity string, fact_ids array<bigint>, total {WIDE_DECIMAL_TYPE}"
        self.results = self.outputs.incremental(
            "totals", schema, _totals_from_earliest_facts
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fact_ids = {
            measure: if_about(measure, F.col("fact_id")) for measure in MEASURES
        }
        amounts = [
            F.min_by("amount", fact_id).alias(measure)
            for measure, fact_id in fact_ids.items()
        ]
        earliest_ids = F.array(*map(F.min, fact_ids.values())).alias("fact_ids")
        earliest_df = (
            usable_facts(stream_df).groupBy("entity").agg(earliest_ids, *amounts)
        )
        return drop_null_rows(earliest_df, MEASURES).select(
            "entity", "fact_ids", total_use().alias("total")
        )

    def read(self) -> DataFrame:
        return self.results.read().select(
            "entity", "total", F.array_max("fact_ids").alias("completed_by")
        )
