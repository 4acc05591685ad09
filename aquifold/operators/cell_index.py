"""Spatial partitioning for the neighbour join: co-locates rows by the cell that contains them.

The driver partitions space into a bounded number of cells. If a table is too large for them, they act as regions: a task
subdivides each region into cells using that region's sample, and this second level is kept in a distributed lookup table.

Throughout this module, `visitors` are the query rows probing a cell and `residents` are the rows indexed in it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aquifold.functions.draws import random_index
from aquifold.kernels.arrays import to_point_matrix, group_indices_by_value
from aquifold.kernels.kdtree import Distance, KdTree
from aquifold.operators.joins import lookup_join
from aquifold.runtime import (
    repartition_round_robin,
    pin,
    schema_ddl,
    repartition_by_keys,
)

# Lookups determine a shard's run time. Query rows determine its memory use, as they are held along with their results.
MAX_LOOKUPS_PER_SHARD = 2_000_000
MAX_VISITORS_PER_SHARD = 100_000
CELL = ["_layout", "_cell"]

CellQueryFn = Callable[[pa.Table, pa.Table], pa.Table]
GroupByFn = Callable[[DataFrame, Column], GroupedData]


def _cogrouped(
    visitors: DataFrame,
    residents: DataFrame,
    grouped: GroupByFn,
    answer: CellQueryFn,
    schema: str,
) -> DataFrame:
    def query_shard(query_rows: pa.Table, indexed_rows: pa.Table) -> pa.Table:
        return answer(query_rows.drop_columns("_shard"), indexed_rows)

    query_groups = grouped(
        visitors, random_index("shard", F.col("_shards"), *visitors.columns)
    )
    indexed_groups = grouped(
        residents, F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    return query_groups.cogroup(indexed_groups).applyInArrow(query_shard, schema)


def _min_shard_count() -> Column:
    """Return an aggregate expression for the number of shards needed to fit a cell's query rows in memory."""
    return F.ceil(F.count("*") / MAX_VISITORS_PER_SHARD)


class SingleLevelIndex:
    """An index with few enough cells to collect one row per cell to the driver. Each holds about `cell_rows` rows."""

    def __init__(self, cell_rows: int) -> None:
        self._cell_rows = cell_rows

    def locate(self, rows: DataFrame) -> DataFrame:
        """Assign rows to their leaf cells, given rows whose `_cell` is a top-level cell."""
        return rows

    def reached(self, probes: DataFrame) -> DataFrame:
        """Expand probes of top-level cells to one row per leaf cell within `_reach`, excluding the `_home` cell."""
        return probes

    def meet(
        self,
        visitors: DataFrame,
        lookup_count: Column,
        residents: DataFrame,
        answer: CellQueryFn,
        schema: str,
    ) -> DataFrame:
        """Shard each cell's query rows by total `lookup_count` and apply `answer` to each shard with all the cell's indexed rows."""
        spark = visitors.sparkSession
        cell_stats = (
            visitors.groupBy(*CELL)
            .agg(F.sum(lookup_count).alias("load"), _min_shard_count().alias("fewest"))
            .toArrow()
        )
        lookups = cell_stats["load"].to_numpy()
        cores = spark.sparkContext.defaultParallelism
        # A cell's indexed rows are replicated to every shard, so a shard should have at least that many lookups.
        lookups_per_shard = max(
            min(1.5 * lookups.sum() / cores, MAX_LOOKUPS_PER_SHARD), self._cell_rows
        )
        shard_counts = np.maximum(
            np.ceil(lookups / lookups_per_shard), cell_stats["fewest"].to_numpy()
        ).astype(np.int32)
        columns = [
            *cell_stats.select(CELL),
            shard_counts,
            np.cumsum(shard_counts, dtype=np.int32) - shard_counts,
        ]
        routing_table = F.broadcast(
            spark.createDataFrame(pa.table(columns, [*CELL, "_shards", "_first"]))
        )

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            sharded = df.join(routing_table, CELL).withColumn("_shard", shard)
            with_global_shard = sharded.select(
                *df.columns, (F.col("_first") + F.col("_shard")).alias("_shard")
            )
            return repartition_round_robin(
                with_global_shard, "_shard", max(int(shard_counts.sum()), 1)
            ).groupBy("_shard")

        return _cogrouped(visitors, residents, group_by_shard, answer, schema)


def _load_region_tree(
    rows: pa.Table, tree_rows: pa.Table, top_trees: Sequence[KdTree]
) -> tuple[KdTree, int]:
    """Return the k-d tree and cell id offset of the region containing `rows`. A region with no saved tree is one cell."""
    top_tree = top_trees[rows["_layout"][0].as_py()]
    region = rows["_cell"][0].as_py()
    if len(tree_rows):
        tree = KdTree(**np.load(io.BytesIO(tree_rows["tree"][0].as_py())))
    else:
        tree = KdTree.tiling(
            np.zeros((len(top_tree.low), 1)), Distance([1.0] * len(top_tree.low)), 1
        )
    low = np.maximum(tree.low, top_tree.low[:, [region]])
    high = np.minimum(tree.high, top_tree.high[:, [region]])
    return replace(tree, low=low, high=high), (region + 1) << 32


def _replace_cell_column(rows: pa.Table, cells: np.ndarray) -> pa.Table:
    return rows.set_column(
        rows.schema.get_field_index("_cell"), "_cell", pa.array(cells)
    )


class TwoLevelIndex(SingleLevelIndex):
    """An index with any number of cells. `build_tree` builds a region's tree from the `sample` rows with that `_cell`.

    `top_trees` holds the top-level tree of each layout, and `distances` the distance metric of each search.
    """

    def __init__(
        self,
        sample: DataFrame,
        build_tree: Callable[[pa.Table], KdTree],
        features: Sequence[str],
        top_trees: Sequence[KdTree],
        distances: Sequence[Distance],
        cell_rows: int,
    ) -> None:
        def build_serialized_tree(rows: pa.Table) -> pa.Table:
            np.savez(buffer := io.BytesIO(), **vars(build_tree(rows)))
            return rows.select(CELL)[:1].append_column(
                "tree", pa.array([buffer.getvalue()])
            )

        super().__init__(cell_rows)
        self._features = features
        self._tops = top_trees
        self._distances = distances
        self.trees = pin(
            sample.groupBy(*CELL).applyInArrow(
                build_serialized_tree, "_layout int, _cell bigint, tree binary"
            )
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Assign rows to leaf cells and add `_walls`, the distance to the nearest cell boundary along each feature."""
        features, top_trees = self._features, self._tops

        def assign_leaf_cells(region_rows: pa.Table, tree_rows: pa.Table) -> pa.Table:
            (tree, cell_offset), points = _load_region_tree(
                region_rows, tree_rows, top_trees
            ), to_point_matrix(region_rows, features)
            leaves = tree.leaf_of(points)
            margins = np.minimum(
                points - tree.low[:, leaves], tree.high[:, leaves] - points
            ).T.ravel()
            margin_lists = pa.ListArray.from_arrays(
                np.arange(0, len(margins) + 1, len(features)), margins
            )
            return _replace_cell_column(
                region_rows, cell_offset + leaves
            ).append_column("_walls", margin_lists)

        return super().meet(
            rows,
            F.lit(1),
            self.trees,
            assign_leaf_cells,
            f"{schema_ddl(rows)}, _walls array<double>",
        )

    def reached(self, probes: DataFrame) -> DataFrame:
        features = self._features
        top_trees = self._tops
        distances = self._distances

        def expand_to_leaf_cells(
            region_rows: pa.Table, tree_rows: pa.Table
        ) -> pa.Table:
            (tree, cell_offset), results = (
                _load_region_tree(region_rows, tree_rows, top_trees),
                [],
            )
            for search_id, row_indices in group_indices_by_value(
                region_rows["search"].to_numpy()
            ):
                search_rows = region_rows.take(row_indices)
                distance = distances[search_id]
                probe_indices, leaves = tree.leaves_within(
                    to_point_matrix(search_rows, features),
                    search_rows["_reach"].to_numpy(),
                    distance,
                )
                is_other_cell = (
                    cell_offset + leaves
                    != search_rows["_home"].to_numpy()[probe_indices]
                )
                results.append(
                    _replace_cell_column(
                        search_rows.take(probe_indices[is_other_cell]),
                        cell_offset + leaves[is_other_cell],
                    )
                )
            return pa.concat_tables(results)

        return pin(
            super().meet(
                probes, F.lit(1), self.trees, expand_to_leaf_cells, schema_ddl(probes)
            )
        )

    def meet(
        self,
        visitors: DataFrame,
        lookup_count: Column,
        residents: DataFrame,
        answer: CellQueryFn,
        schema: str,
    ) -> DataFrame:
        shards_for_lookups = F.ceil(
            F.sum(lookup_count) / max(MAX_LOOKUPS_PER_SHARD, self._cell_rows)
        )
        shard_count = (
            F.greatest(shards_for_lookups, _min_shard_count())
            .cast("int")
            .alias("_shards")
        )
        routing_table = pin(
            visitors.groupBy(F.struct(*CELL).alias("_key")).agg(shard_count)
        )

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            keyed = df.withColumns(
                {"_key": F.struct(*CELL), "_row": F.xxhash64(*df.columns)}
            )
            sharded = lookup_join(
                keyed, routing_table, "_key", "_row", "inner"
            ).withColumn("_shard", shard)
            return repartition_by_keys(
                sharded.select(*df.columns, "_shard"), *CELL, "_shard"
            ).groupBy(*CELL, "_shard")

        return _cogrouped(visitors, residents, group_by_shard, answer, schema)
