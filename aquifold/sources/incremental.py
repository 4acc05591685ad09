"""A Parquet table that supports idempotent appends and upserts, one named load at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aquifold.runtime import create_local_table
from aquifold.sources import files

CombineFn = Callable[[DataFrame], DataFrame]

_LOAD_NAME_PATTERN = re.compile(r"[\w.-]+")
_SEQUENCE_DIGITS = 9


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that stores each load in its own directory, visible only once it is committed.

    `combine` reduces rows to one per key and must be associative and commutative, like max or sum, so the result does
    not depend on how rows are split into loads. A load then writes only the affected keys, and a read merges the latest
    snapshot with all subsequent loads. Without `combine` the table is append-only.

    A load whose name is already in the table is skipped, so a restarted job applies each load exactly once.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: CombineFn | None = None
    loads_per_snapshot: int = 16

    def has(self, load_id: str | int) -> bool:
        """Return whether the given load has been applied."""
        if not _LOAD_NAME_PATTERN.fullmatch(str(load_id)):
            raise ValueError(
                f"a load's name may hold only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        return any(self._finished(f"load-{load_id}"))

    def loads(self) -> list[str]:
        """Return the names of all applied loads."""
        return [name.split("-", 2)[2] for name in self._finished("load-*")]

    def apply(self, load_id: str | int, df: DataFrame) -> None:
        """Write `df` as a new load, unless `load_id` has already been applied."""
        if self.has(load_id):
            return
        self._add(f"load-{load_id}", self.combine(df) if self.combine else df)
        if self.combine and len(self._live_folders()) > self.loads_per_snapshot:
            self._add("snapshot", self.read())

    def read(self, before: str | int | None = None) -> DataFrame:
        """Read the current table, or its state just before the load named by `before`.

        Spark pushes filters and semi-joins on the key below the `combine` step.
        """
        paths = self._live_folders(before)
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return self.combine(df) if self.combine and len(paths) > 1 else df

    def read_load(self, load_id: str | int) -> DataFrame:
        """Read the rows stored for a single load."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{self._entry_of(load_id)}"
        )

    def _entries(self, suffix: str = "*") -> Iterator[str]:
        """Yield directory names, newest first. Each is a sequence number followed by 'snapshot' or 'load-<name>'."""
        return files.iter_names_descending(
            self.spark, self.path, f"{'[0-9]' * _SEQUENCE_DIGITS}-{suffix}"
        )

    def _finished(self, suffix: str = "*") -> Iterator[str]:
        return (
            name
            for name in self._entries(suffix)
            if files.is_complete(self.spark, f"{self.path}/{name}")
        )

    def _entry_of(self, load_id: str | int) -> str:
        if not self.has(load_id):
            raise FileNotFoundError(f"no load {load_id!r} in {self.path}")
        return next(self._finished(f"load-{load_id}"))

    def _live_folders(self, before: str | int | None = None) -> list[str]:
        paths = []
        cutoff = None if before is None else self._entry_of(before)
        for name in self._finished():
            if cutoff and name >= cutoff:
                continue
            paths.append(f"{self.path}/{name}")
            if name[_SEQUENCE_DIGITS:] == "-snapshot":
                break
        return paths

    def _add(self, suffix: str, df: DataFrame) -> None:
        sequence_number = int(next(self._entries(), "0")[:_SEQUENCE_DIGITS]) + 1
        entry_path = f"{self.path}/{sequence_number:0{_SEQUENCE_DIGITS}d}-{suffix}"
        df.write.parquet(entry_path)
        files.mark_complete(self.spark, entry_path)
