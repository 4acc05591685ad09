"""Backfill a streaming job from a stored table.

Undelivered rows are written to the job's inbox directory. The job then resumes from its checkpoint and processes them
in several micro-batches. The inbox records what has been delivered, so a backfill can be rerun after a failure or after
the table has grown, and produces the same result as a single run over the full table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from aquifold.runtime import run_concurrently
from aquifold.sources import files
from aquifold.sources.deliveries import (
    DEFAULT_DELIVERY_COUNT,
    checksum,
    split_by_arrival,
    find_undelivered_rows,
)
from aquifold.sources.lines import stream_files, write_files
from aquifold.streaming.job import StreamJob

_FEED, _MANIFEST = "feed", "manifest"


def _landing_glob(job: StreamJob, subdir: str) -> str | None:
    """Return a glob matching `subdir` in every inbox entry, or None if the inbox is empty."""
    inbox = job.outputs.path("inbox")
    return (
        f"{inbox}/*/{subdir}"
        if any(files.iter_names_descending(job.outputs.spark, inbox))
        else None
    )


def _publish_to_inbox(
    job: StreamJob, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Write to a staging directory and then move it into the inbox, so readers never see a partial write."""
    spark = job.outputs.spark
    run_id = uuid.uuid4().hex
    staging_dir = job.outputs.path(f"landing-{run_id}")
    if writers:
        run_concurrently(
            spark,
            {
                subdir: partial(write, f"{staging_dir}/{subdir}")
                for subdir, write in writers.items()
            },
        )
        files.move_directory(spark, staging_dir, job.outputs.path(f"inbox/{run_id}"))


def _process_available(
    job: StreamJob, read_stream: Callable[[str, int], DataFrame], num_batches: int
) -> DataFrame:
    if feed_glob := _landing_glob(job, _FEED):
        input_files = job.outputs.spark.read.load(
            feed_glob, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        job.start(
            read_stream(feed_glob, math.ceil(len(input_files) / num_batches))
        ).awaitTermination()
    return job.finish()


def replay_table(
    job: StreamJob,
    table: DataFrame,
    arrival_col: str,
    num_batches: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay `table` through `job` in ranges of the non-null `arrival_col`, and return the job's result."""
    spark, pending_df = table.sparkSession, table
    if feed_glob := _landing_glob(job, _FEED):
        delivered_df = spark.read.schema(table.schema).parquet(
            feed_glob, recursiveFileLookup=True
        )
        pending_df = find_undelivered_rows(table, arrival_col, delivered_df)
    deliveries = split_by_arrival(pending_df, arrival_col, num_batches)
    _publish_to_inbox(
        job,
        {f"{_FEED}/rows-{name}": df.write.parquet for name, df in deliveries.items()},
    )

    def read_stream(path: str, files_per_batch: int) -> DataFrame:
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path, recursiveFileLookup=True)

    return _process_available(job, read_stream, num_batches)


def replay_files(
    job: StreamJob, lines: DataFrame, num_batches: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Like `replay_table`, but for a table of lines, which are written to the inbox as their original text files.

    The table may gain whole files between runs. Files that were already delivered must not change.
    """

    def build_manifest(df: DataFrame) -> DataFrame:
        return df.groupBy("file_name").agg(
            checksum("line_no", "line_text").alias("checksum")
        )

    if manifest_glob := _landing_glob(job, _MANIFEST):
        delivered_files = lines.sparkSession.read.parquet(manifest_glob)
        if changed_file := delivered_files.subtract(build_manifest(lines)).first():
            raise ValueError(
                f"{changed_file.file_name} has changed or gone since it landed; use a new output folder"
            )
        lines = lines.join(delivered_files, "file_name", "left_anti")
    if not lines.isEmpty():
        _publish_to_inbox(
            job,
            {
                _FEED: partial(write_files, lines),
                _MANIFEST: build_manifest(lines).write.parquet,
            },
        )
    return _process_available(
        job, partial(stream_files, lines.sparkSession), num_batches
    )
