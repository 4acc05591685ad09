"""Range-indexed Parquet tables in the shared scratch directory, from which each task reads only the ranges it needs.

When many tasks need overlapping parts of a table, a shuffle writes a copy for each task. A shared sorted table is
written only once, and each task uses Parquet min/max statistics to skip irrelevant row groups.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.runtime import scratch_path, get_checkpoint_dir
from aquifold.sources import files

ROW_GROUP_BYTES = 1 << 20

_OPEN_FILES = 256
_readable_folders: dict[str, bool] = {}

ColumnRanges = Mapping[str, tuple[float, float]]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for `uri`, mapping Hadoop's s3a scheme to Arrow's s3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def tasks_can_read(spark: SparkSession) -> bool:
    """Return whether Arrow can read the shared scratch directory from within a task.

    Some file systems and credentials are available only to the JVM.
    """

    def try_open_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, path = _resolve_filesystem(uri)
            fs.open_input_file(path).close()
        except (OSError, pa.ArrowException):
            return (batch[:0] for batch in batches)
        return batches

    if (folder := get_checkpoint_dir(spark)) not in _readable_folders:
        files.write_text(spark, probe_path := scratch_path(spark, "probe"), "")
        uri = files.qualified(spark, probe_path)
        _readable_folders[folder] = bool(
            spark.range(1, numPartitions=1)
            .mapInArrow(try_open_probe, "id bigint")
            .collect()
        )
    return _readable_folders[folder]


def _range_filter(ranges: ColumnRanges) -> ds.Expression:
    predicates = [
        (ds.field(name) >= low) & (ds.field(name) <= high)
        for name, (low, high) in ranges.items()
    ]
    return reduce(operator.and_, predicates)


class Shelf:
    """An index of per-file min/max column values for a Parquet table. It can be serialized and sent to tasks."""

    def __init__(
        self, uris: list[str], bounds: Mapping[str, tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._uris = uris
        self.ends = bounds
        self._open = {}

    def _file(self, file_id: int) -> ds.ParquetFileFragment:
        if file_id not in self._open:
            if len(self._open) == _OPEN_FILES:
                self._open.clear()
            fs, path = _resolve_filesystem(self._uris[file_id])
            self._open[file_id] = ds.ParquetFileFormat().make_fragment(path, fs)
        return self._open[file_id]

    def _groups(
        self, ranges: ColumnRanges
    ) -> Iterator[tuple[int, ds.ParquetFileFragment]]:
        overlaps = [
            (self.ends[name][0] <= high) & (self.ends[name][1] >= low)
            for name, (low, high) in ranges.items()
        ]
        predicate = _range_filter(ranges)
        for file_id in np.flatnonzero(np.all(overlaps, axis=0)):
            yield from (
                (file_id, fragment)
                for fragment in self._file(file_id).split_by_row_group(predicate)
            )

    def read(self, ranges: ColumnRanges) -> Iterator[pa.RecordBatch]:
        """Yield the rows within the inclusive `ranges` in storage order, one row group at a time."""
        predicate = _range_filter(ranges)
        for _, fragment in self._groups(ranges):
            yield from filter(
                len, fragment.to_table(filter=predicate, use_threads=False).to_batches()
            )

    def row_groups(self, ranges: ColumnRanges) -> list[tuple[int, int]]:
        """Return (file ID, row group ID) for each row group that may contain rows within `ranges`."""
        return [
            (file_id, fragment.row_groups[0].id)
            for file_id, fragment in self._groups(ranges)
        ]

    def read_group(self, file_id: int, row_group_id: int) -> list[pa.RecordBatch]:
        """Read all rows of one row group."""
        return (
            self._file(file_id)
            .subset(row_group_ids=[row_group_id])
            .to_table(use_threads=False)
            .to_batches()
        )


def write_with_range_index(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Shelf]:
    """Write `df` to Parquet and return the stored table with a min/max index on the numeric `columns`.

    `df` should already be sorted or clustered by `columns`. One row per file is collected to the driver.
    """
    path = scratch_path(df.sparkSession, "shelf")
    row_group_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    df.write.options(**row_group_options).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    min_max_exprs = [
        agg_fn(name).alias(f"{agg_fn.__name__} {name}")
        for name in columns
        for agg_fn in (F.min, F.max)
    ]
    file_stats = (
        written_df.groupBy("_metadata.file_path")
        .agg(*min_max_exprs)
        .toArrow()
        .sort_by("file_path")
    )
    bounds = {
        name: (
            file_stats[f"min {name}"].to_numpy(),
            file_stats[f"max {name}"].to_numpy(),
        )
        for name in columns
    }
    return written_df, Shelf(file_stats["file_path"].to_pylist(), bounds)
