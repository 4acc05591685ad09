"""Cluster-safe utilities: shared scratch directory, reliable checkpoints, bounded collects and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BYTES_PER_TASK = 128 << 20

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_TASK_WAVES = 4
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="aquifold-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, so it is cheap to reuse and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` in executor memory or on disk, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def choose_partition_count(spark: SparkSession, size: float = 0) -> int:
    """Return a partition count for compute-heavy work, which AQE would otherwise coalesce into too few tasks.

    The count exceeds the session defaults if `size`, the data size in bytes, is given and requires more partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        int(size // BYTES_PER_TASK),
    )


def repartition_by_keys(df: DataFrame, *keys: str, size: float = 0) -> DataFrame:
    """Hash-partition by `keys` across all cores, even if the data is small."""
    return df.repartition(choose_partition_count(df.sparkSession, size), *keys)


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int | None = None
) -> DataFrame:
    """Assign groups to partitions round-robin by an integer ID; hashing so few keys would leave some tasks idle.

    If `num_groups` is given and there are only a few groups per core, each group gets its own partition.
    """
    tasks = choose_partition_count(df.sparkSession)
    return df.repartitionById(
        min(num_groups, _MAX_TASK_WAVES * tasks) if num_groups else tasks,
        F.col(group_id_col),
    )


def schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as DDL with all columns nullable, for use as a UDF output schema."""
    return df.schema.toNullable().toDDL()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small config or summary table, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def try_as_local_table(df: DataFrame, limit: int = 20_000) -> DataFrame | None:
    """Return `df` as a local relation, or None if it has more than `limit` rows."""
    head = df.limit(limit + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= limit
        else None
    )


def computed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame expected to be small as a local relation, or checkpoint it if it is too large."""
    local_df = try_as_local_table(df)
    return pin(df) if local_df is None else local_df


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `job` in a background thread that inherits the caller's job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently and return their results under the same keys."""
    with ExitStack() as stack:
        futures = {
            key: stack.enter_context(in_background(spark, job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}
