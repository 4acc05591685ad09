"""An exact k-nearest-neighbour join for points with a few numeric features.

1. Among candidates with identical coordinates, only the k with the smallest ids can ever be selected, so a point with
   millions of duplicates is reduced to k rows, mostly before the shuffle.
2. A sample is used to partition the space into cells with roughly equal candidate counts. Cells with many queries are
   sharded. For very large tables the driver builds only coarse regions, which executors subdivide (see `cell_index`).
3. Each query is searched within its home cell. The result is final unless its k-th distance overlaps another cell.
4. Only those boundary queries, a small fraction of each cell, are sent to the cells that they overlap, and their
   results are merged.

No point pairs are shuffled. Searches over overlapping subsets, such as cross-validation folds, share their cells, so
each row is shuffled once for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import nested_literal
from aquifold.functions.draws import random_fraction
from aquifold.kernels.arrays import (
    to_point_matrix,
    group_indices_by_value,
    fast_lexsort,
)
from aquifold.kernels.kdtree import Distance, KdTree, find_k_nearest
from aquifold.operators.cell_index import SingleLevelIndex, TwoLevelIndex
from aquifold.runtime import pin, schema_ddl

MIN_CELL_ROWS = 1_024
# Every shard of a cell builds a tree over all the cell's candidates, so a cell is no larger than a shard.
MAX_CELL_ROWS = 65_536
# Approximate upper bound on the number of sample rows collected to the driver.
MAX_SAMPLE_ROWS = 100_000
# Number of queries whose neighbours a task buffers before reducing them, regardless of shard size.
ANSWERS_AT_ONCE = 8_192

# Minimum and maximum sample rows per cell. If even the minimum would exceed MAX_SAMPLE_ROWS, a two-level index is used.
_SAMPLE_PER_CELL = (16, 192)
_RIM = {"_home": "bigint", "_reach": "double", "_reached": "array<bigint>"}


@dataclass(frozen=True)
class SearchSpec:
    """A search that matches the queries in `query_parts` against the candidates in `candidate_parts`."""

    query_parts: tuple[int, ...]
    candidate_parts: tuple[int, ...]
    distance: Distance


@dataclass(frozen=True)
class ResultReducer:
    """Reduces any batch of query results to rows of `schema` within the task, so full results need not be stored."""

    function: Callable[[pa.Table], pa.Table]
    schema: str


@dataclass(frozen=True)
class _CellLayout:
    """A spatial partitioning into cells (the leaves of `tree`) and the searches that use it."""

    tree: KdTree
    searches: dict[int, SearchSpec]


def _sample_candidates(candidates: DataFrame, fraction: float) -> DataFrame:
    return candidates.filter(
        random_fraction("cell sample", "part", "row_id") < fraction
    )


def _covers_all_cells(search: SearchSpec, parts: np.ndarray, cells: np.ndarray) -> bool:
    """Check that a search has candidates in every sampled cell. A query in an empty cell would probe all the others."""
    return bool(np.isin(cells, cells[np.isin(parts, search.candidate_parts)]).all())


def _build_layouts(
    candidates: DataFrame,
    features: Sequence[str],
    searches: Sequence[SearchSpec],
    rows: int,
    cell_rows: int,
) -> list[_CellLayout]:
    """Build one shared layout for the searches with candidates in all its cells, plus one per remaining search."""
    min_samples, max_samples = _SAMPLE_PER_CELL
    samples_per_cell = max(
        min(max_samples, cell_rows // 4, MAX_SAMPLE_ROWS * cell_rows // max(rows, 1)),
        min_samples,
    )
    sample = (
        _sample_candidates(candidates, samples_per_cell / cell_rows)
        .select("part", *features)
        .toArrow()
    )
    points = to_point_matrix(sample, features)
    parts = sample["part"].to_numpy()

    def build_tree(coords: np.ndarray, search: SearchSpec) -> KdTree:
        return KdTree.tiling(
            coords if coords.size else np.zeros((len(features), 1)),
            search.distance,
            samples_per_cell,
        )

    shared = _CellLayout(build_tree(points, searches[0]), {})
    separate = []
    cells = shared.tree.leaf_of(points)
    for index, search in enumerate(searches):
        if _covers_all_cells(search, parts, cells):
            shared.searches[index] = search
        else:
            separate.append(
                _CellLayout(
                    build_tree(
                        points[:, np.isin(parts, search.candidate_parts)], search
                    ),
                    {index: search},
                )
            )
    return [shared, *separate]


def _to_struct_array(table: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


@dataclass(frozen=True)
class _CellWorker:
    """Executor-side steps, each of which processes one batch of points or one shard of a cell."""

    features: tuple[str, ...]
    layouts: Sequence[_CellLayout]
    k: int
    fields: tuple[str, ...]
    slack: float
    digest: Callable[[pa.Table], pa.Table]

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_point_matrix(batch, self.features)
            cell_ids = np.zeros(batch.num_rows, dtype=np.int64)
            for layout_id, rows in group_indices_by_value(batch["_layout"].to_numpy()):
                cell_ids[rows] = self.layouts[layout_id].tree.leaf_of(
                    points.take(rows, axis=1)
                )
            yield batch.append_column("_cell", pa.array(cell_ids))

    def cut_region(self, samples_per_cell: int, sample: pa.Table) -> KdTree:
        """Split a region into cells of `samples_per_cell` sample rows, or more if a search lacks candidates in one."""
        searches = list(self.layouts[sample["_layout"][0].as_py()].searches.values())
        points = to_point_matrix(sample, self.features)
        parts = sample["part"].to_numpy()
        while True:
            cells = (
                tree := KdTree.tiling(points, searches[0].distance, samples_per_cell)
            ).leaf_of(points)
            if not cells.any() or all(
                _covers_all_cells(search, parts, cells) for search in searches
            ):
                return tree
            samples_per_cell *= 2

    def at_home(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search the queries' home cell.

        Each output row sets either `settled`, a reduced final result, or `rim`, the partial result of a boundary query
        with the cells that it overlaps in `_reached`.
        """
        layout = self.layouts[queries["_layout"][0].as_py()]
        home_cell = queries["_cell"][0].as_py()
        queries, candidates, settled, boundary = (
            queries.drop_columns("_cell"),
            self._by_id(candidates),
            [],
            [],
        )
        parts = queries["part"].to_numpy()
        batch_results = (
            (index, search, *result)
            for index, search in layout.searches.items()
            for result in self._search(
                queries.filter(np.isin(parts, search.query_parts)), candidates, search
            )
        )
        for index, search, batch, neighbours, radius in batch_results:
            query_idx, cell_ids = layout.tree.leaves_within(
                to_point_matrix(batch, self.features), radius, search.distance
            )
            is_remote = cell_ids != home_cell
            if "_walls" in batch.column_names:
                edge_distances = (
                    batch["_walls"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(self.features))
                )
                with np.errstate(invalid="ignore"):
                    is_remote = (
                        edge_distances / search.distance.spans <= radius[:, None]
                    ).any(axis=1)[query_idx]
                batch = batch.drop_columns("_walls")
            tagged = batch.append_column(
                "search", pa.repeat(np.int32(index), len(batch))
            )
            results = tagged.append_column("neighbours", neighbours)

            boundary_idx, offsets = np.unique(query_idx[is_remote], return_index=True)
            remote_cells = pa.ListArray.from_arrays(
                np.append(offsets, is_remote.sum()), cell_ids[is_remote]
            )
            columns = [
                *results.take(boundary_idx),
                np.full(len(boundary_idx), home_cell),
                radius[boundary_idx],
                remote_cells,
            ]
            boundary.append(
                _to_struct_array(pa.table(columns, [*results.column_names, *_RIM]))
            )
            final = results.take(
                np.delete(np.arange(len(batch)), boundary_idx)
            ).drop_columns("_layout")
            settled.append(_to_struct_array(self.digest(final)))
        tables = [
            pa.table({name: pa.chunked_array(rows)})
            for name, rows in {"settled": settled, "rim": boundary}.items()
        ]
        return pa.concat_tables(tables, promote_options="default")

    def abroad(self, probes: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return this cell's nearest candidates for each boundary `_query` that overlaps it."""
        layout = self.layouts[probes["_layout"][0].as_py()]
        candidates = self._by_id(candidates)
        results = []
        for index, rows in group_indices_by_value(probes["search"].to_numpy()):
            for batch, neighbours, _ in self._search(
                probes.take(rows), candidates, layout.searches[index]
            ):
                results.append(
                    pa.table({"_query": batch["_query"], "neighbours": neighbours})
                )
        return pa.concat_tables(results)

    def digest_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self.digest(pa.Table.from_batches([batch])).to_batches()

    def _by_id(self, candidates: pa.Table) -> pa.Table:
        return candidates.sort_by([(field, "ascending") for field in self.fields])

    def _search(
        self, queries: pa.Table, candidates: pa.Table, search: SearchSpec
    ) -> Iterator[tuple[pa.Table, pa.ListArray, np.ndarray]]:
        """Yield query batches with their neighbours in this cell and the radius within which a closer one could lie."""
        eligible = candidates.filter(
            np.isin(candidates["part"].to_numpy(), search.candidate_parts)
        )
        queries = queries.combine_chunks()
        payload = eligible.select(self.fields).combine_chunks()
        points = to_point_matrix(eligible, self.features)
        query_points = to_point_matrix(queries, self.features)
        tree = (
            KdTree.build(points, search.distance)
            if len(eligible) and len(queries)
            else None
        )
        # Sort so that duplicate queries land in the same batch and are looked up once.
        for rows in np.array_split(
            fast_lexsort(*query_points), len(queries) // ANSWERS_AT_ONCE + 1
        ):
            indices, distances = find_k_nearest(
                points, query_points.take(rows, axis=1), self.k, search.distance, tree
            )
            matches = payload.take(indices.ravel()).add_column(
                0, "distance", pa.array(distances.ravel())
            )
            radius = (
                distances[:, -1] / (1 + self.slack)
                if indices.shape[1] == self.k
                else np.full(len(rows), np.inf)
            )
            neighbours = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * indices.shape[1], _to_struct_array(matches)
            )
            yield queries.take(rows), neighbours, radius


def _assign_cells(
    points: DataFrame,
    work: _CellWorker,
    get_parts: Callable[[SearchSpec], Sequence[int]],
) -> DataFrame:
    """Replicate each point for every `_layout` that uses its part, and add its `_cell` in that layout."""
    parts = [
        set().union(*map(get_parts, layout.searches.values()))
        for layout in work.layouts
    ]
    layout_parts = [
        {"_layout": layout_id, "_parts": sorted(part_ids)}
        for layout_id, part_ids in enumerate(parts)
    ]
    exploded = points.select(
        "*",
        F.inline(
            nested_literal(
                layout_parts, "array<struct<_layout int, _parts array<int>>>"
            )
        ),
    )
    filtered = exploded.filter(F.array_contains("_parts", F.col("part"))).drop("_parts")
    return filtered.mapInArrow(work.locate, f"{schema_ddl(filtered)}, _cell bigint")


def _limit_candidates_per_point(
    candidates: DataFrame, features: Sequence[str], fields: Sequence[str], k: int
) -> DataFrame:
    """Keep the first k candidates at each point. Spark also applies this window limit before the shuffle."""
    # Sorting is fast only if the leading column has high cardinality.
    row_number = F.row_number().over(
        Window.partitionBy(*features, "part").orderBy(*fields)
    )
    numbered = candidates.select(
        "part", *dict.fromkeys([*features, *fields]), row_number.alias("_copy")
    )
    return pin(numbered.filter(F.col("_copy") <= k).drop("_copy"))


def _indexed(
    thinned: DataFrame,
    searches: Sequence[SearchSpec],
    work: _CellWorker,
    rows: int,
    cell_rows: int,
) -> tuple[_CellWorker, SingleLevelIndex, DataFrame]:
    """Return the worker with its layouts set, the cell index, and the candidates assigned to their cells."""
    region_rows = max(cell_rows, rows * _SAMPLE_PER_CELL[0] // MAX_SAMPLE_ROWS)
    work = replace(
        work,
        layouts=_build_layouts(thinned, work.features, searches, rows, region_rows),
    )
    candidates = _assign_cells(thinned, work, lambda search: search.candidate_parts)
    if region_rows == cell_rows:
        return work, SingleLevelIndex(cell_rows), candidates
    samples_per_cell = int(np.clip(cell_rows // 4, *_SAMPLE_PER_CELL))
    sample = _assign_cells(
        _sample_candidates(thinned, samples_per_cell / cell_rows),
        work,
        lambda search: search.candidate_parts,
    )
    region_trees = [layout.tree for layout in work.layouts]
    distances = [search.distance for search in searches]
    index = TwoLevelIndex(
        sample,
        partial(work.cut_region, samples_per_cell),
        work.features,
        region_trees,
        distances,
        cell_rows,
    )
    return work, index, pin(index.locate(candidates).drop("_walls"))


def _resolve_boundary_queries(
    rim: DataFrame, candidates: DataFrame, work: _CellWorker, index: SingleLevelIndex
) -> DataFrame:
    """Search the cells that each boundary query overlaps and merge the results into its neighbours."""
    probe_columns = (
        "_query",
        "search",
        *work.features,
        "_home",
        "_reach",
        "_layout",
        F.explode("_reached").alias("_cell"),
    )
    schema = schema_ddl(rim.select("_query", "neighbours"))
    remote_results = index.meet(
        index.reached(rim.select(*probe_columns)),
        F.lit(1),
        candidates,
        work.abroad,
        schema,
    )
    remote_neighbours = remote_results.groupBy("_query").agg(
        F.flatten(F.collect_list("neighbours")).alias("_offered")
    )
    top_k = F.slice(
        F.sort_array(F.concat("neighbours", F.coalesce("_offered", F.array()))),
        1,
        work.k,
    )
    merged = rim.join(remote_neighbours, "_query", "left").withColumn(
        "neighbours", top_k
    )
    return merged.drop("_query", "_layout", *_RIM, "_offered")


def search_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    searches: Sequence[SearchSpec],
    k: int,
    carry: Sequence[str] = (),
    digest: ResultReducer | None = None,
    slack: float = 0.0,
    cell_rows: int | None = None,
    candidate_rows: int | None = None,
) -> DataFrame:
    """Return the `neighbours` of each query, once per `search` (an index into `searches`) that covers its part.

    `neighbours` holds up to k structs of distance, row_id and the `carry` columns, nearest first, with ties broken by
    the smaller row_id. Both inputs need an int `part` and non-null features, and candidates also need a `row_id`.
    If `digest` is given, its output rows are returned instead. A positive `slack` makes the search approximate: fewer
    queries probe other cells, and the last neighbour is at most 1 + slack times as far away as the true one.
    Pass `candidate_rows`, if known, to avoid a count.
    """
    fields = ("row_id", *carry)
    parts = {part for search in searches for part in search.candidate_parts}
    pruned = _limit_candidates_per_point(
        candidates.filter(F.col("part").isin(sorted(parts))), features, fields, k
    )
    row_count = candidate_rows or pruned.count()
    rows_per_core = (
        3 * row_count // (2 * queries.sparkSession.sparkContext.defaultParallelism)
    )
    cell_rows = cell_rows or max(min(rows_per_core, MAX_CELL_ROWS), MIN_CELL_ROWS)
    worker = _CellWorker(
        tuple(features),
        (),
        k,
        fields,
        slack,
        digest.function if digest else lambda results: results,
    )
    worker, index, cell_candidates = _indexed(
        pruned, searches, worker, row_count, cell_rows
    )
    cell_queries = pin(
        index.locate(_assign_cells(queries, worker, lambda search: search.query_parts))
    )

    result_ddl = f"search int, neighbours array<struct<distance double, {schema_ddl(pruned.select(*fields))}>>"
    settled_ddl = digest.schema if digest else f"{schema_ddl(queries)}, {result_ddl}"
    boundary_ddl = ", ".join(
        [schema_ddl(queries), "_layout int", result_ddl, *map(" ".join, _RIM.items())]
    )
    query_cost = nested_literal(
        [len(layout.searches) for layout in worker.layouts], "array<int>"
    )[F.col("_layout")]
    home_results = index.meet(
        cell_queries,
        query_cost,
        cell_candidates,
        worker.at_home,
        f"settled struct<{settled_ddl}>, rim struct<{boundary_ddl}>",
    )
    first_pass = pin(home_results.withColumn("_query", F.monotonically_increasing_id()))

    merged = _resolve_boundary_queries(
        first_pass.filter(F.col("rim").isNotNull()).select("_query", "rim.*"),
        cell_candidates,
        worker,
        index,
    )
    if digest:
        merged = merged.mapInArrow(worker.digest_batches, digest.schema)
    return (
        first_pass.filter(F.col("settled").isNotNull())
        .select("settled.*")
        .union(merged)
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    distance: Distance,
    k: int,
    **options,
) -> DataFrame:
    """Run `search_neighbours` with a single search over all candidates."""
    query_df, candidate_df = (
        df.withColumn("part", F.lit(0)) for df in (queries, candidates)
    )
    results = search_neighbours(
        query_df,
        candidate_df,
        features,
        [SearchSpec((0,), (0,), distance)],
        k,
        **options,
    )
    return results.drop("part", "search")


def same_class_neighbours(
    df: DataFrame,
    features: Sequence[str],
    spans: Sequence[float],
    label: str,
    k: int = 5,
) -> DataFrame:
    """Find the k nearest other rows with the same integer label, as (row_id, neighbour_rank, neighbour_id, distance).

    `spans` must cover the features' ranges. The label is added as an extra dimension, scaled so that different classes
    are further apart than any two rows of the same class. A single search therefore handles any number of classes.
    """
    class_gap = 2.0 * len(features)
    points = df.select("row_id", *features, label)
    results = nearest_neighbours(
        points, points, [*features, label], Distance((*spans, 1 / class_gap)), k + 1
    )
    same_class = F.filter(
        "neighbours",
        lambda n: (n["row_id"] != F.col("row_id")) & (n["distance"] < 0.75 * class_gap),
    )
    return results.select(
        "row_id", F.posexplode(F.slice(same_class, 1, k)).alias("place", "neighbour")
    ).select(
        "row_id",
        (F.col("place") + 1).alias("neighbour_rank"),
        F.col("neighbour.row_id").alias("neighbour_id"),
        "neighbour.distance",
    )
