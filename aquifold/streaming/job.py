"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aquifold.sources.incremental import IncrementalTable
from aquifold.sources.outputs import Outputs


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer key, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` sends all rows for a key to one task, so each Arrow batch is deduplicated before the
    shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """Base class for a streaming job that maintains tables in an output directory.

    Each micro-batch is stored as a load named after its batch ID, so a batch replayed after a restart is skipped.
    The checkpoint is stored alongside the tables and must be kept together with them.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, outputs: Outputs):
        self.outputs = outputs.folder(self.name)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def finish(self) -> DataFrame:
        """Return the result at the end of a run. Subclasses may also write it for downstream consumers."""
        return self.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with the availableNow trigger by default."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.outputs.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )


class StatefulJob(StreamJob):
    """A stateful streaming job that writes its output directly to a single table, `results`."""

    results: IncrementalTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.results.has(batch_id):
            # Spark commits a batch's state only if the batch is evaluated, so a replayed batch still has to run.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.results.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.results.read()
