"""Versioned storage for job outputs.

Each output is written to a new numbered version, `<root>/<name>/v00000001`, and readers use the latest committed one.
A rerun therefore replaces an output atomically, a failed run leaves the previous version readable, and no job ever
has to delete anything.

Outputs intended for external tools are published instead: their files are stored directly in `<root>/<name>`, and a
rerun moves the previous files to `<root>/replaced`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.runtime import run_concurrently, scratch_path
from aquifold.sources import files
from aquifold.sources.incremental import CombineFn, IncrementalTable

_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Outputs:
    """Named outputs under a root directory. Each output supports one writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Outputs:
        """Create a store at `root`, or in a new scratch directory if `root` is None."""
        return cls(
            spark, str(root).rstrip("/") if root else scratch_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the path of `name` under the root."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Outputs:
        """Return a store rooted at a subdirectory, to isolate the outputs of one job step."""
        return Outputs(self.spark, self.path(name))

    def incremental(
        self, name: str, schema: str, combine: CombineFn | None = None
    ) -> IncrementalTable:
        """Return a table that is loaded incrementally instead of overwritten."""
        return IncrementalTable(self.spark, self.path(name), schema, combine)

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return self._last_finished(name) is not None

    def current(self, name: str) -> str:
        """Return the path of an output's latest committed version."""
        path = self._last_finished(name)
        if path is None:
            raise FileNotFoundError(f"no finished version in {self.path(name)}")
        return path

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        version = int(next(self._versions(name), "v0").removeprefix("v")) + 1
        path = f"{self.path(name)}/v{version:0{_VERSION_DIGITS}d}"
        yield path
        files.mark_complete(self.spark, path)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that replaces `path(name)` if the block exits without an error.

        Only a directory that was published this way can be replaced.
        """
        target, run_id = self.path(name), uuid.uuid4().hex
        if files.exists(self.spark, target) and not files.is_complete(
            self.spark, target
        ):
            raise FileExistsError(f"{target} was not published by this library")
        yield (staging_path := self.path(f"drafts/{name}-{run_id}"))
        files.mark_complete(self.spark, staging_path)
        if files.exists(self.spark, target):
            files.move_directory(
                self.spark, target, self.path(f"replaced/{name}-{run_id}")
            )
        files.move_directory(self.spark, staging_path, target)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as Parquet and return a DataFrame that reads the published files."""
        with self.replacing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new Parquet version and return a DataFrame that reads it."""
        with self.new_version(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def write_csv(self, name: str, df: DataFrame, partition_col: str) -> DataFrame:
        """Publish `df` as CSV with headers, partitioned by a string column, and return a DataFrame that reads it."""
        with self.replacing(name) as path:
            df.write.partitionBy(partition_col).csv(path, header=True)
        written_df = self.spark.read.schema(df.schema).csv(self.path(name), header=True)
        # Spark writes empty strings to the null partition, so restore them on read.
        return written_df.withColumn(
            partition_col, F.coalesce(partition_col, F.lit(""))
        ).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(self.current(name))

    def _versions(self, name: str) -> Iterator[str]:
        return files.iter_names_descending(
            self.spark, self.path(name), "v" + "[0-9]" * _VERSION_DIGITS
        )

    def _last_finished(self, name: str) -> str | None:
        paths = (f"{self.path(name)}/{version}" for version in self._versions(name))
        return next(
            (path for path in paths if files.is_complete(self.spark, path)), None
        )
