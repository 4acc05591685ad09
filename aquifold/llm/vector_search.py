"""Exact top-k inner product search over a forest of M-trees.

Each vector is assigned to its nearest pivot, and the vectors of a large pivot are hash-partitioned by id into trees of
bounded size. The trees are materialized and never shuffled again; queries are broadcast to them in batches. A query
first searches its home tree, the one at its own pivot. The resulting scores prune every other tree whose bounding ball
is too far away, and most pages of the rest. Only hits are shuffled, at most k per query and task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.llm.frames import deduplicate_by_id, stored
from aquifold.llm.kernels.batches import Batches
from aquifold.llm.kernels.cosines import to_padded_matrix
from aquifold.llm.kernels.mtree import (
    MAX_SCORE,
    NO_SCORE,
    TopK,
    MTree,
    BestFirstSearch,
    flag_oversized_vectors,
    saturating_inner_products,
)
from aquifold.operators.rows import union_all
from aquifold.runtime import (
    create_local_table,
    schema_ddl,
    repartition_by_keys,
    choose_partition_count,
)

TREE_VECTORS = 8192
BLOCK_QUERIES = 4096
# High-dimensional vectors get smaller trees, fewer pivots and fewer queries per batch.
BLOCK_COMPONENTS = 1 << 21
MAX_PIVOTS = 4096

_PIVOTS_PER_TREE = 2
_OVERSIZED = -1
_HITS = "query_id bigint, vec_id bigint, score bigint"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert (vec_id, embedding) to (vec_id, vector), storing each component x as floor(scale * x) in a double.

    Drops rows with a null id, a null vector, or a null or non-finite component. All other vectors are kept, regardless
    of length. Rows are deduplicated by id, and other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2**53, F.floor(scaled)).otherwise(scaled)

    deduplicated = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    finite = deduplicated.filter(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    return finite.select(
        "vec_id", F.transform("embedding", quantise_component).alias("vector")
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_padded_matrix(pa.chunked_array(rows["vector"]).combine_chunks())


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the index of the nearest `pivot`, or _OVERSIZED for vectors whose inner products may overflow 64 bits."""

    def add_nearest_pivot(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[start : start + 512]
            for full_batch in batches
            for start in range(0, len(full_batch), 512)
        ):
            matrix = _to_vector_matrix(batch)
            oversized = flag_oversized_vectors(matrix)
            dim = min(matrix.shape[1], pivots.shape[1])
            matrix[oversized] = 0
            nearest = (
                (pivots**2).sum(axis=1) - 2 * matrix[:, :dim] @ pivots[:, :dim].T
            ).argmin(axis=1)
            yield batch.append_column(
                "pivot", pa.array(np.where(oversized, _OVERSIZED, nearest))
            )

    rows = vectors.select("vec_id", "vector")
    return rows.mapInArrow(add_nearest_pivot, f"{schema_ddl(rows)}, pivot bigint")


def _assign_trees(with_pivots: DataFrame, cells: DataFrame) -> DataFrame:
    """Replace `pivot` with one of its trees, chosen by hashing the id, or with -1 if the pivot has no trees."""
    tree = F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("trees")), F.lit(-1)
    )
    return with_pivots.join(F.broadcast(cells), "pivot", "left").select(
        "vec_id", "vector", tree.alias("tree")
    )


def _build_tree(group: pa.Table) -> pa.Table:
    group = group.sort_by("vec_id")
    arrays = {"ids": group["vec_id"].to_numpy(), "vectors": _to_vector_matrix(group)}
    if not flag_oversized_vectors(arrays["vectors"]).any():
        arrays = vars(MTree.load(**arrays))
    np.savez(buffer := io.BytesIO(), **arrays)
    return pa.table({"tree": group["tree"][:1], "pages": [buffer.getvalue()]})


class _QueryBatch(NamedTuple):
    """A batch of queries and their home trees. If `floors` is set, all other trees are searched for scores >= `floors`."""

    ids: np.ndarray
    matrix: np.ndarray
    homes: np.ndarray
    k: int
    floors: np.ndarray | None = None

    def visit(self, tree_id: int, arrays: dict[str, np.ndarray], top_k: TopK) -> int:
        """Update `top_k` with the hits from one tree and return the number of queries that had to search it."""
        queries = np.flatnonzero((self.homes == tree_id) == (self.floors is None))
        needs_brute_force = flag_oversized_vectors(self.matrix[queries]) | (
            "pages" not in arrays
        )
        for query in queries[needs_brute_force, None]:
            top_k.offer(
                query,
                arrays["ids"],
                saturating_inner_products(self.matrix[query], arrays["vectors"]),
            )
        if len(queries := queries[~needs_brute_force]):
            tree = MTree(**arrays)
            queries = queries[
                tree.upper_bounds(self.matrix[queries]) >= top_k.scores[queries, -1]
            ]
            for block in (
                np.split(queries, range(BLOCK_QUERIES, len(queries), BLOCK_QUERIES))
                if len(queries)
                else ()
            ):
                result = BestFirstSearch(
                    tree,
                    self.ids[block],
                    self.matrix[block],
                    self.k,
                    (top_k.scores[block], top_k.ids[block]),
                )
                top_k.scores[block], top_k.ids[block] = result.scores, result.ids
        return len(queries) + needs_brute_force.sum()

    def search(self, trees: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the top-k hits for each query across all trees in a partition."""
        sentinels = (
            np.full(len(self.ids), NO_SCORE) if self.floors is None else self.floors - 1
        )
        top_k = TopK(
            self.ids, *(np.repeat(sentinels[:, None], self.k, axis=1) for _ in range(2))
        )
        for batch in trees:
            for tree_id, pages in zip(batch["tree"].to_pylist(), batch["pages"]):
                self.visit(tree_id, dict(np.load(io.BytesIO(pages.as_py()))), top_k)
        hit_indices = np.nonzero(top_k.scores > sentinels[:, None])
        columns = [
            self.ids[hit_indices[0]],
            top_k.ids[hit_indices],
            top_k.scores[hit_indices],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class VectorIndex:
    """A reusable search index, materialized as a table with one M-tree per row.

    `cells` maps each pivot to its `first` tree id and tree count. The pivots are a sample of at most MAX_PIVOTS vectors.
    """

    trees: DataFrame
    pivots: np.ndarray
    cells: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame) -> VectorIndex:
        """Build an index over all (vec_id, vector) rows, as returned by `quantise`."""
        count, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        vectors_per_block = BLOCK_COMPONENTS // max(dim or 0, 1) + 1
        vectors_per_tree = min(TREE_VECTORS, vectors_per_block)
        num_pivots = min(
            _PIVOTS_PER_TREE * count // vectors_per_tree, MAX_PIVOTS, vectors_per_block
        )
        sample = _to_vector_matrix(
            vectors.orderBy(F.xxhash64("vec_id")).limit(num_pivots).toArrow()
        )
        pivots = (
            sample[~flag_oversized_vectors(sample)]
            if not flag_oversized_vectors(sample).all()
            else np.zeros((1, 0))
        )

        with_pivots = stored(_assign_pivots(vectors, pivots))
        cells = []
        first_tree_id = 0
        for pivot, size in sorted(with_pivots.groupBy("pivot").count().collect()):
            cells.append(
                (pivot, first_tree_id, num_trees := -(-size // vectors_per_tree))
            )
            first_tree_id += num_trees
        cells = create_local_table(
            vectors.sparkSession, cells, "pivot bigint, first bigint, trees bigint"
        )
        by_tree = repartition_by_keys(
            _assign_trees(with_pivots, cells), "tree"
        ).groupBy("tree")
        return cls(
            stored(by_tree.applyInArrow(_build_tree, "tree bigint, pages binary")),
            pivots,
            cells,
        )

    def _hits(self, queries: pa.Table, k: int) -> DataFrame:
        batch = _QueryBatch(
            queries["vec_id"].to_numpy(),
            _to_vector_matrix(queries),
            queries["tree"].to_numpy(),
            k,
        )
        trees = self.trees.coalesce(2 * choose_partition_count(self.trees.sparkSession))
        home_trees = trees.filter(
            F.col("tree").between(int(batch.homes.min()), int(batch.homes.max()))
        )
        home_hits = stored(home_trees.mapInArrow(batch.search, _HITS))
        kth_scores = (
            home_hits.groupBy("query_id")
            .agg(F.min("score"), F.count("*").alias("hits"))
            .filter(F.col("hits") == k)
        )
        (ids, scores, _), min_scores = kth_scores.toArrow(), np.full(
            len(batch.ids), NO_SCORE + 1
        )
        min_scores[np.searchsorted(batch.ids, ids.to_numpy())] = scores.to_numpy()
        return home_hits.union(
            stored(trees.mapInArrow(batch._replace(floors=min_scores).search, _HITS))
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for up to k highest inner products of each (vec_id, vector) query.

        A query never matches its own id, and ties are broken by the smaller id. Shorter vectors are zero-padded.
        Scores are exact for vectors of any length; an error is raised only if a returned score needs over 63 bits.
        The result is empty if there are no queries or no indexed vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        count, dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_batches = count * ((dim or 0) + 2 * k) // BLOCK_COMPONENTS + 1
        routed_queries = stored(
            _assign_trees(_assign_pivots(queries, self.pivots), self.cells)
        )
        hits = [create_local_table(queries.sparkSession, [], _HITS)]
        for batch_id in range(num_batches):
            if len(
                batch := routed_queries.filter(
                    F.pmod(F.hash("vec_id"), num_batches) == batch_id
                ).toArrow()
            ):
                hits.append(self._hits(batch.sort_by("vec_id"), k))

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = (
            union_all(hits)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k)
        )
        overflow_error = F.raise_error(
            F.format_string(
                "the score of %d and %d does not fit 64 bits", "query_id", "vec_id"
            )
        )
        return ranked.withColumn(
            "score",
            F.when(F.abs("score") < MAX_SCORE, F.col("score")).otherwise(
                overflow_error
            ),
        )
