"""Streaming jobs that incrementally update model metrics and Bayesian network probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.bayes.graph import Structure
from aquifold.bayes.network import COUNT_SCHEMA, Network, family_counts, sum_counts
from aquifold.functions.periods import utc_day
from aquifold.operators.metrics import COUNTS, SCORES, binary_metrics
from aquifold.operators.rows import drop_null_rows
from aquifold.plans.network import NETWORK, load_network, save_network
from aquifold.sources.outputs import Outputs
from aquifold.streaming.job import StatefulJob, StreamJob, deduplicate_stream

_MODEL_DAY_KEYS = ("model_name", "issue_day")


def _latest_daily_metrics(days: DataFrame) -> DataFrame:
    latest_df = days.groupBy(*_MODEL_DAY_KEYS).agg(
        F.max(F.struct("rows", *COUNTS, *SCORES)).alias("metrics")
    )
    return latest_df.select(*_MODEL_DAY_KEYS, "metrics.*")


class ModelMetrics(StatefulJob):
    """Maintains binary classification metrics per model and UTC issue date, deduplicating on forecast_id."""

    name = "model_metrics"
    output_mode = "update"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        metrics_ddl = ", ".join(
            [
                *(f"{name} bigint" for name in ("rows", *COUNTS)),
                *(f"{name} double" for name in SCORES),
            ]
        )
        schema = f"model_name string, issue_day date, {metrics_ddl}"
        self.results = self.outputs.incremental(
            "daily_metrics", schema, _latest_daily_metrics
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        labelled_df = drop_null_rows(stream_df, ["actual", "predicted"]).withColumn(
            "issue_day", utc_day(F.col("issued_at"))
        )
        deduped_df = deduplicate_stream(
            labelled_df.select("forecast_id", *_MODEL_DAY_KEYS, "actual", "predicted"),
            "forecast_id",
        )
        return binary_metrics(deduped_df.withColumn("count", F.lit(1)), _MODEL_DAY_KEYS)

    def read(self) -> DataFrame:
        return self.results.read().drop("rows")


class NetworkUpdate(StreamJob):
    """Adds each micro-batch of observations to a Bayesian network's counts and saves the refitted network."""

    name = "network_update"

    def __init__(self, outputs: Outputs, structure: Structure):
        super().__init__(outputs)
        self.structure = structure
        self.counts = self.outputs.incremental("counts", COUNT_SCHEMA, sum_counts)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.structure)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.apply(batch_id, family_counts(batch_df, self.structure))
        save_network(self._from_counts(), self.outputs)

    def _from_counts(self) -> Network:
        return Network.from_counts(self.counts.read(), self.structure)

    def network(self) -> Network:
        """Return the latest saved network, or one with no states if no batch has been processed yet."""
        return (
            load_network(self.outputs)
            if self.outputs.has(NETWORK)
            else self._from_counts()
        )

    def read(self) -> DataFrame:
        return self.network().readable_cpds().filter(F.col("row_count") > 0)
