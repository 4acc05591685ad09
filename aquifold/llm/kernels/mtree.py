"""An M-tree (Ciaccia et al. 1997) for exact maximum inner-product search on integer vectors.

Vectors are augmented with one extra component so that they all have the same norm, and queries are padded with 0.
Euclidean distance then decreases as the inner product increases. Distances are only used for pruning; results are
ranked by exact integer scores.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

from aquifold.kernels.arrays import group_indices_by_value
from aquifold.llm.kernels.text import lengths_to_offsets

PAGE_ENTRIES = 128
NO_SCORE, MAX_SCORE = -(2**63), 2**63 - 1

# Relative to the vector norm, and far larger than any rounding error in a distance.
_SAFETY_MARGIN = 1e-6
_FLOAT64_EXACT_LIMIT = 2.0**52


def flag_oversized_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return a mask of vectors whose norm is so large that the inner product of two of them could overflow int64."""
    with np.errstate(over="ignore"):
        return (vectors**2).sum(axis=1) >= 2.0**62


def saturating_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products with arbitrary-precision integers and clip them to [-MAX_SCORE, MAX_SCORE]."""
    dim = min(queries.shape[1], vectors.shape[1])
    left, right = (
        np.frompyfunc(int, 1, 1)(side[:, :dim]) for side in (queries, vectors)
    )
    return np.clip(left.dot(right.T), -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _partition_by_pivots(points: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Partition points by nearest pivot, falling back to an even split if the result is skewed, e.g. by duplicates."""
    pivots = points[np.arange(num_partitions) * len(points) // num_partitions]
    nearest = ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
    if np.bincount(nearest).max() > 0.75 * len(points):
        return np.array_split(np.argsort(nearest, kind="stable"), num_partitions)
    return [rows for _, rows in group_indices_by_value(nearest)]


@dataclass(frozen=True)
class MTree:
    """An array-backed M-tree. Page p holds the entries from pages[p] to pages[p + 1], and page 0 is the root.

    Each entry stores the row index of its object and the distance to its parent entry's object. Routing entries also
    store a child page and a covering radius; for leaf entries these are -1 and 0. `centre` and `radius` define a
    bounding ball for the whole tree.
    """

    ids: np.ndarray
    vectors: np.ndarray
    squared_length: float
    centre: np.ndarray
    radius: float
    pages: np.ndarray
    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray) -> MTree:
        """Bulk-load a tree from the top down."""
        squared_norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []
        queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
        while queue:
            rows, parent_distances = queue.popleft()
            if len(rows) <= PAGE_ENTRIES:
                pages.append(
                    (
                        rows,
                        parent_distances,
                        np.zeros(len(rows)),
                        np.full(len(rows), -1),
                    )
                )
                continue
            entries = []
            for part in _partition_by_pivots(
                points[rows], min(PAGE_ENTRIES, 3 * len(rows) // (2 * PAGE_ENTRIES) + 1)
            ):
                members = points[rows[part]]
                medoid = ((members - members.mean(axis=0)) ** 2).sum(axis=1).argmin()
                distances = np.linalg.norm(members - members[medoid], axis=1)
                queue.append((rows[part], distances))
                routing = part[medoid]
                entries.append(
                    (
                        rows[routing],
                        parent_distances[routing],
                        distances.max(),
                        len(pages) + len(queue),
                    )
                )
            pages.append(tuple(map(np.array, zip(*entries))))
        offsets = lengths_to_offsets([len(page[0]) for page in pages])
        ball = (centre := vectors.mean(axis=0)), np.linalg.norm(
            vectors - centre, axis=1
        ).max()
        return cls(
            ids,
            vectors.astype(np.int32),
            squared_norms.max(),
            *ball,
            offsets,
            *map(np.concatenate, zip(*pages)),
        )

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any vector in the tree."""
        dim = min(queries.shape[1], len(self.centre))
        max_norm = np.sqrt(self.squared_length)
        query_norms = np.linalg.norm(queries[:, :dim], axis=1)
        ball_bounds = queries[:, :dim] @ self.centre[:dim] + query_norms * self.radius
        return (
            np.minimum(ball_bounds, query_norms * max_norm)
            + _SAFETY_MARGIN * query_norms * max_norm
        )


class TopK:
    """The running top-k `scores` and `ids` per query. Ties go to the smaller ID, and self-matches are excluded."""

    def __init__(
        self, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self._query_ids = query_ids
        self.scores = scores
        self.ids = ids

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge candidate scores into the top k and return the rows of the queries whose results may have changed."""
        k = self.scores.shape[1]
        row, col = np.nonzero(
            (scores >= self.scores[query_rows, -1:])
            & (ids != self._query_ids[query_rows, None])
        )
        changed = np.unique(query_rows[row])
        group_keys = np.concatenate([np.repeat(changed, k), query_rows[row]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[row, col]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[col]])
        order = np.lexsort((ids, ~scores, group_keys))
        top_k = order[
            np.searchsorted(group_keys[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
        return changed


class BestFirstSearch(TopK):
    """A best-first search of one tree for a batch of queries.

    Results are seeded from the (scores, ids) in `initial` if given, and from NO_SCORE otherwise. `computed` counts the
    distance computations performed.

    Each query has its own priority queue of pages, ordered by lower bound. Each step pops the best pages from every
    queue, doubling their number each time, and scores all queries that visit the same page with one matrix product.
    """

    def __init__(
        self,
        tree: MTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        initial: tuple = (),
    ) -> None:
        super().__init__(
            query_ids, *(initial or np.full((2, len(queries), k), NO_SCORE))
        )
        self._tree = tree
        dim = min(queries.shape[1], tree.vectors.shape[1])
        self._squares = (queries[:, :dim].astype(np.float64) ** 2).sum(
            axis=1
        ) + tree.squared_length
        exact_dtype = (
            np.float64 if self._squares.max() < _FLOAT64_EXACT_LIMIT else np.int64
        )
        self._queries = queries[:, :dim].astype(exact_dtype)
        self._vectors = tree.vectors[:, :dim].astype(exact_dtype)

        self.computed = 0
        self._reach = np.empty(len(queries))
        self._shorten_reach(np.arange(len(queries)))
        self._bounds = np.full((len(queries), len(tree.pages) - 1), np.inf)
        self._to_parent = np.zeros_like(self._bounds)
        self._bounds[:, 0] = 0
        self._run()

    def _run(self) -> None:
        pages_per_step = 1
        while True:
            best_pages = np.argsort(self._bounds, axis=1)[:, :pages_per_step]
            query_rows, ranks = np.nonzero(
                np.take_along_axis(self._bounds, best_pages, axis=1)
                <= self._reach[:, None]
            )
            if not len(query_rows):
                return
            for page, indices in group_indices_by_value(best_pages[query_rows, ranks]):
                self._visit(page, query_rows[indices])
            pages_per_step = min(2 * pages_per_step, self._bounds.shape[1])

    def _distances(self, query_rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_rows, None] - 2.0 * scores, 0))

    def _visit(self, page: int, query_rows: np.ndarray) -> None:
        tree = self._tree
        self._bounds[query_rows, page] = np.inf
        entries = np.arange(tree.pages[page], tree.pages[page + 1])
        # Prune entries before scoring them by applying the triangle inequality to the two stored parent distances.
        bounds = (
            np.abs(
                self._to_parent[query_rows, page, None] - tree.parent_distances[entries]
            )
            - tree.radii[entries]
        )
        in_range = bounds <= self._reach[query_rows, None]
        query_rows = query_rows[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if not len(entries):
            return

        rows = tree.objects[entries]
        children = tree.children[entries]
        scores = (self._queries[query_rows] @ self._vectors[rows].T).astype(np.int64)
        self.computed += scores.size
        if children[0] < 0:
            self._shorten_reach(self.offer(query_rows, tree.ids[rows], scores))
        else:
            distances = self._distances(query_rows, scores)
            self._to_parent[np.ix_(query_rows, children)] = distances
            self._bounds[np.ix_(query_rows, children)] = distances - tree.radii[entries]

    def _shorten_reach(self, query_rows: np.ndarray) -> None:
        kth_distances = self._distances(query_rows, self.scores[query_rows, -1:])[:, 0]
        self._reach[query_rows] = kth_distances + _SAFETY_MARGIN * np.sqrt(
            self._squares[query_rows]
        )
