"""k-means on grouped data: cluster each group separately with the elbow method, or initialize centres from the groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.columns import SEED
from aquifold.functions.arithmetic import sum_columns, ratio_or_zero
from aquifold.functions.draws import random_fraction, random_index
from aquifold.kernels.centres import MAX_ITERATIONS
from aquifold.kernels.group_fits import GroupFitState
from aquifold.operators.joins import lookup_join
from aquifold.operators.kmeans import SETTLED_SHARE, SWEEP, lloyd_step, nearest_index
from aquifold.operators.rows import drop_null_rows
from aquifold.runtime import cached, collect_at_most, pin, repartition_by_keys

ROWS_PER_TASK = 10_000
INIT_SAMPLE_SIZE = 10_000
MAX_INITIAL_GROUPS = 1_000


@dataclass(frozen=True)
class _GroupKMeansWorker:
    """Executor-side k-means steps for a group. A block is one row holding a list of `rows` and the group's `fit`."""

    features: tuple[str, ...]
    seed: int
    settled_share: float

    def _values(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.column_stack([rows[name].to_numpy() for name in self.features])

    @staticmethod
    def _state(group: pa.Array, fit: GroupFitState) -> dict:
        return {
            "group": group[:1],
            "fit": [fit.to_bytes()],
            "settled": [not fit.trials],
        }

    def whole_group(self, rows: pa.Table) -> pa.Table:
        points, counts = np.unique(self._values(rows), axis=0, return_counts=True)
        if len(points) <= max(SWEEP):
            rows = rows[:0]
            labels = dict.fromkeys(("k", "cluster_id"), np.empty(0, np.int32))
        else:
            fit = GroupFitState.seeded(
                (points.min(axis=0), points.max(axis=0)),
                points,
                counts,
                SWEEP,
                self.seed,
            )
            labels = fit.assign(self._values(rows))
        return pa.table({"row_id": rows["row_id"], "group": rows["group"], **labels})

    def start(self, sample: pa.Table) -> pa.Table:
        ranges = [sample[bound][0].values.to_numpy() for bound in ("lows", "highs")]
        fit = GroupFitState.seeded(
            ranges, self._values(sample), sample["weight"].to_numpy(), SWEEP, self.seed
        )
        has_all_points = len(sample) == sample["points"][0].as_py()
        return pa.table(
            self._state(sample["group"], fit if has_all_points else fit.as_start())
        )

    def tally(
        self, block: pa.RecordBatch, rows: pa.RecordBatch, fit: GroupFitState
    ) -> dict:
        """Compute a block's partial sums. Only the first block of a group also emits the serialized fit."""
        serialized_fit = pa.array(
            [fit.to_bytes() if block["is_first"][0].as_py() else None], pa.binary()
        )
        return {
            "group": block["group"],
            "fit": serialized_fit,
            "sums": [fit.sums(self._values(rows)).tobytes()],
        }

    def step(self, partial_sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, serialized_fits = 0, []
        for batch in partial_sums:
            sums += sum(map(np.frombuffer, batch["sums"].to_pylist()))
            serialized_fits += batch["fit"].drop_null().to_pylist()
        fit = GroupFitState.from_bytes(*serialized_fits).advanced(
            sums, self.settled_share
        )
        yield pa.record_batch(self._state(batch["group"], fit))

    def assign(
        self, block: pa.RecordBatch, rows: pa.RecordBatch, fit: GroupFitState
    ) -> dict:
        group = pa.repeat(block["group"][0], len(rows))
        return {
            "row_id": rows["row_id"],
            "group": group,
            **fit.assign(self._values(rows)),
        }


def _sample_init_points(
    df: DataFrame, features: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Draw a weighted sample of distinct points from each group that has more of them than the largest k.

    A group with up to `sample_size` distinct points keeps them all; a larger one keeps under 3 * `sample_size`.
    Points with many duplicates or far from the mean are more likely to be sampled.
    """
    distinct = pin(
        df.groupBy("group", *features).agg(
            F.count("*").alias("copies"), F.min("row_id").alias("row_id")
        )
    )
    eligible_groups = (
        distinct.groupBy("group")
        .agg(F.count("*").alias("points"))
        .filter(F.col("points") > max(SWEEP))
    )
    agg_fns = {"lows": F.min, "highs": F.max, "means": F.avg, "variances": F.var_pop}
    agg_exprs = [
        F.array(*map(agg_fn, features)).alias(name) for name, agg_fn in agg_fns.items()
    ]
    group_stats = (
        df.groupBy("group", "count").agg(*agg_exprs).join(eligible_groups, "group")
    )
    points = lookup_join(distinct, pin(group_stats), "group", "row_id", "inner")
    squared_diffs = (
        (F.col(name) - F.col("means")[i]) ** 2 for i, name in enumerate(features)
    )
    scaled_sq_distance = sum_columns(
        ratio_or_zero(squared_diff, F.col("variances")[i])
        for i, squared_diff in enumerate(squared_diffs)
    )
    importance = 1 / F.col("points") + F.col("copies") / F.col("count") * (
        1 + scaled_sq_distance / len(features)
    )
    # Cast to single precision to drop the last digits of the moments, which depend on summation order.
    probability = F.least(sample_size * importance, F.lit(1.0)).cast("float")
    sampled = points.filter(
        random_fraction("seeding", *features, seed=seed) < probability
    )
    return sampled.select(
        "group",
        *features,
        (F.col("copies") / probability).alias("weight"),
        "points",
        "lows",
        "highs",
    )


def _map_blocks(
    blocks: DataFrame, fits: DataFrame, block_fn: Callable[..., dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            rows = pa.RecordBatch.from_struct_array(block["rows"].flatten())
            yield pa.record_batch(
                block_fn(block, rows, GroupFitState.from_bytes(block["fit"][0].as_py()))
            )

    return lookup_join(blocks, fits, "group", "block", "inner").mapInArrow(
        process_batches, schema
    )


def _cluster_in_blocks(
    df: DataFrame,
    samples: DataFrame,
    worker: _GroupKMeansWorker,
    rows_per_block: int,
    schema: str,
) -> DataFrame:
    """Run Lloyd's iterations for all groups at once, keeping their fits in a table and skipping converged groups."""
    key_ddl = df.select("group").schema.toNullable().toDDL()
    state_schema = f"{key_ddl}, fit binary, settled boolean"
    fits = pin(
        repartition_by_keys(samples, "group")
        .groupBy("group")
        .applyInArrow(lambda sample: worker.start(sample), state_schema)
    )
    with_block = df.withColumn(
        "block",
        random_index("block", F.ceil(F.col("count") / rows_per_block), "row_id"),
    )
    block_rows = F.collect_list(F.struct("row_id", *worker.features)).alias("rows")
    is_first = F.bool_or(F.col("row_id") == F.col("first_row")).alias("is_first")
    blocks = pin(
        repartition_by_keys(with_block, "group", "block")
        .groupBy("group", "block")
        .agg(block_rows, is_first)
    )

    def update_fit(partial_sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return worker.step(partial_sums)

    for _ in range(MAX_ITERATIONS):
        if (unconverged := fits.filter("NOT settled")).isEmpty():
            break
        partial_sums = _map_blocks(
            blocks, unconverged, worker.tally, f"{key_ddl}, fit binary, sums binary"
        )
        fits = pin(
            fits.filter("settled")
            .union(partial_sums.groupBy("group").applyInArrow(update_fit, state_schema))
            .hint("rebalance")
        )
    return _map_blocks(blocks, fits, worker.assign, schema)


def elbow_cluster_groups(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    seed: int = SEED,
    rows_per_task: int | None = None,
    seeding_points: int = INIT_SAMPLE_SIZE,
    settled_share: float = SETTLED_SHARE,
) -> DataFrame:
    """Scale and cluster each group independently, choosing k by the elbow method. Returns (row_id, group, k, cluster_id).

    Only groups with more distinct points than the largest k have a full inertia curve, so other groups are omitted.
    All groups use the same algorithm. The distinct points, or a sample if there are over `seeding_points`, are clustered
    to convergence; then Lloyd's iterations run on all rows until at most `settled_share` of them would change cluster.

    `rows_per_task` (default ROWS_PER_TASK) affects only the execution plan: larger groups are processed in blocks.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    worker = _GroupKMeansWorker(tuple(features), seed, settled_share)
    points = drop_null_rows(df, [group, *features]).select(
        "row_id", F.col(group).alias("group"), *features
    )
    schema = f"{points.select('row_id', 'group').schema.toNullable().toDDL()}, k int, cluster_id int"
    group_sizes = points.groupBy("group").agg(
        F.count("*").alias("count"), F.min("row_id").alias("first_row")
    )
    large_groups = pin(
        group_sizes.filter(F.col("count") > min(rows_per_task, seeding_points))
    )

    def cluster_small_groups(rows: DataFrame) -> DataFrame:
        return (
            repartition_by_keys(rows, "group")
            .groupBy("group")
            .applyInArrow(lambda group_rows: worker.whole_group(group_rows), schema)
        )

    if large_groups.isEmpty():
        return cluster_small_groups(points).withColumnRenamed("group", group)
    joined = lookup_join(points, large_groups, "group", "row_id")
    small_rows = joined.filter("count IS NULL").select(*points.columns)
    large_rows = joined.filter("count IS NOT NULL")
    samples = _sample_init_points(large_rows, features, seeding_points, seed)
    clustered = cluster_small_groups(small_rows).union(
        _cluster_in_blocks(large_rows, samples, worker, rows_per_task, schema)
    )
    return clustered.withColumnRenamed("group", group)


def refine_groups(
    points: DataFrame,
    group: str,
    features: Sequence[str],
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run Lloyd's iterations, initialized from the means of the non-null groups, until no row changes cluster.

    Adds `cluster_id`, the group whose final centre is nearest (ties go to the smaller group value), and a `moved` flag.
    """
    means = drop_null_rows(points, [group]).groupBy(group).agg(*map(F.avg, features))
    initial_means = sorted(
        collect_at_most(means, MAX_INITIAL_GROUPS, "groups to start from")
    )
    if not initial_means:
        return points.withColumns(
            {"cluster_id": F.col(group), "moved": F.lit(False)}
        ).limit(0)

    k = len(initial_means)
    centres = np.array([row[1:] for row in initial_means])
    previous_centres = {}
    with cached(points.select(*features)) as features_df:
        for _ in range(iterations):
            fit = lloyd_step(features_df, features, {k: centres}, previous_centres)[k]
            if not fit.moved:
                break
            previous_centres, centres = {k: centres}, fit.means
    cluster_id = F.lit([row[0] for row in initial_means])[
        nearest_index(features, fit.centres.tolist())
    ]
    return points.withColumn("cluster_id", cluster_id).withColumn(
        "moved", F.col("cluster_id") != F.col(group)
    )
