"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import sum_or_zero
from aquifold.llm.kernels.batches import Batches, rebatch_by_key
from aquifold.operators.joins import measure_table_bytes
from aquifold.runtime import scratch_path, repartition_by_keys

BROADCAST_BYTES = 16 << 20
ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories written by `stored` within the innermost `interim_tables` block.
_temp_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("interim_folders")

Value = TypeVar("Value")

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def corpus_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for corpus jobs, restoring its settings when the last thread exits the block.

    Shuffle files are cleaned up as soon as their query ends. The Arrow batch size is set to ARROW_BATCH_BYTES unless it
    is already configured: with Spark's default, each task would hold several copies of 64 MB of text.
    """
    with _settings_lock:
        if not _settings_ref_counts[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name, None)
                for name in (_ARROW_BATCH, _RELEASE_SHUFFLES)
            }
            spark.conf.set(
                _ARROW_BATCH,
                _original_settings[spark][_ARROW_BATCH] or str(ARROW_BATCH_BYTES),
            )
            spark.conf.set(_RELEASE_SHUFFLES, "true")
        _settings_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[spark] -= 1
            if not _settings_ref_counts[spark]:
                del _settings_ref_counts[spark]
                for name, value in _original_settings.pop(spark).items():
                    (
                        spark.conf.unset(name)
                        if value is None
                        else spark.conf.set(name, value)
                    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in the shared scratch directory and read it back, so that it survives executor loss."""
    spark = df.sparkSession
    with corpus_settings(spark):
        df.write.parquet(path := scratch_path(spark, "corpus"))
    _temp_dirs.get([]).append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables written by `stored` within the block when it exits successfully.

    Yields a function that materialises a table in the enclosing scope, so that it outlives the block.
    """
    store_result = partial(copy_context().run, stored)
    token = _temp_dirs.set(created_dirs := [])
    try:
        yield store_result
    finally:
        _temp_dirs.reset(token)
    for spark, path in created_dirs:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step` to materialise its result and then delete the intermediate tables it wrote."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with interim_tables() as store_result:
            return store_result(step(*args, **kwargs))

    return wrapper


@contextmanager
def shipped(spark: SparkSession, value: Value) -> Iterator[Callable[[], Value]]:
    """Compress and broadcast a large value of bounded size, and destroy the broadcast on exit.

    Yields a function that tasks call to load the value.
    """
    uncompressed_size = len(payload := cloudpickle.dumps(value))
    broadcast = spark.sparkContext.broadcast(pa.compress(payload, "zstd", asbytes=True))
    del value, payload
    try:
        yield lambda: cloudpickle.loads(
            pa.decompress(broadcast.value, uncompressed_size, "zstd")
        )
    finally:
        broadcast.destroy()


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content` per id, breaking ties on the other columns.

    The id column is checked for duplicates first, so full rows are not shuffled when the ids are already unique.
    """
    non_null = rows.filter(F.col(id_column).isNotNull())
    if non_null.groupBy(id_column).count().filter("count > 1").isEmpty():
        return non_null
    nested = non_null.select(
        F.col(id_column).alias("id"),
        F.col(content).alias("content"),
        F.struct("*").alias("row"),
    )
    return (
        nested.groupBy("id")
        .agg(F.max_by("row", F.struct("content", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, deduplicated by `doc_id`."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
        )
    )


def total_text_bytes(rows: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return rows.agg(sum_or_zero(F.octet_length("text"))).first()[0]


def broadcast_join_if_small(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide `rows` to a materialised `table`, broadcasting the table if it is small to avoid shuffling the rows."""
    is_small = measure_table_bytes(table) <= BROADCAST_BYTES
    return rows.join(F.broadcast(table) if is_small else table, on, how)


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is not in `excluded`, preserving all columns."""
    remaining = broadcast_join_if_small(
        deduplicate_by_id(docs),
        stored(excluded.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    return remaining.to(docs.schema.toNullable())


def map_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by a bigint `key` and `order`, with about 1 MB of `text` each.

    For millions of small groups this is much cheaper than one call per group. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, key))

    return (
        repartition_by_keys(rows, key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )
