"""A vectorized k-d tree, used to partition a table into spatial cells and to find nearest neighbours within a cell."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from aquifold.kernels.arrays import expand_ranges, find_run_starts, fast_lexsort

METRICS = ("euclidean", "manhattan")

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 2048
_DISTANCE_BATCH_SIZE = 4_000_000


@dataclass(frozen=True)
class Distance:
    """A distance metric that divides each coordinate difference by the span of its axis."""

    spans: Sequence[float]
    metric: str = "euclidean"

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"the metric must be one of {METRICS}, not {self.metric!r}"
            )

    def __call__(self, differences: Iterable[np.ndarray]) -> np.ndarray:
        scaled_diffs = (
            difference / span for difference, span in zip(differences, self.spans)
        )
        if self.metric == "manhattan":
            return sum(map(np.abs, scaled_diffs))
        return np.sqrt(sum(map(np.square, scaled_diffs)))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value. All NaNs share the last rank."""
    order = fast_lexsort(values)
    ranks = np.empty(len(values), np.int64)
    run_starts = find_run_starts(
        values.take(order)[: len(values) - np.isnan(values).sum() + 1]
    )
    ranks[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(values))
    )
    return ranks


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree with the root at node 0.

    Values below a node's `cut` go to `child` and the rest to `child + 1`; leaves have child 0.
    A node contains the points `order[start:stop]`, and its bounding box extends from `low` to `high`.
    """

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        distance: Distance,
        leaf_size: int = _LEAF_SIZE,
        tile: bool = False,
        split_at_midpoint: bool = False,
    ) -> KdTree:
        """Build the tree level by level, splitting at the median of the widest axis and keeping equal values together.

        Bounding boxes are tight by default. With `tile` they cover the whole space, as required for a sample.
        `split_at_midpoint` splits at the axis midpoint instead, which keeps boxes compact for heavy-tailed data.
        """
        num_dims, num_points = points.shape
        ranks = np.array([_dense_ranks(values) for values in points])
        order, start, stop = (
            np.arange(num_points),
            np.array([0]),
            np.array([num_points]),
        )
        region = np.full((2, num_dims, 1), np.inf) * np.array([-1, 1])[:, None, None]
        levels, num_nodes = [], 0
        while len(start):
            node, positions, offsets = expand_ranges(start, stop)
            point_idx, size = order[positions], stop - start
            bbox = [
                ufunc.reduceat(points.take(point_idx, axis=1), offsets, axis=1)
                for ufunc in (np.minimum, np.maximum)
            ]
            axis = ((bbox[1] - bbox[0]) / np.array(distance.spans)[:, None]).argmax(
                axis=0
            )
            keys = node * num_points + ranks[axis[node], point_idx]
            key_order = fast_lexsort(keys)
            order[positions], keys = point_idx[key_order], keys[key_order]

            median_start, median_stop = (
                np.searchsorted(keys, keys[offsets + size // 2], side) - offsets
                for side in ("left", "right")
            )
            left_size = np.where(
                median_start >= size - median_stop, median_start, median_stop
            )
            if split_at_midpoint:
                mid = (bbox[0] / 2 + bbox[1] / 2)[axis[node], node]
                left_size = np.add.reduceat(
                    points[axis[node], point_idx] < mid, offsets, dtype=np.int64
                )
            split_nodes = np.flatnonzero((size > leaf_size) & (left_size > 0))
            cut = points[axis, order[start + left_size]]
            num_nodes += len(start)
            child = np.zeros(len(start), dtype=np.int64)
            child[split_nodes] = num_nodes + 2 * np.arange(len(split_nodes))
            levels.append((start, stop, *(region if tile else bbox), axis, cut, child))

            left_idx = 2 * np.arange(len(split_nodes))
            mid = (start + left_size)[split_nodes]
            start, stop, region = (
                np.repeat(values[..., split_nodes], 2, axis=-1)
                for values in (start, stop, region)
            )
            stop[left_idx] = start[left_idx + 1] = mid
            region[1, axis[split_nodes], left_idx] = region[
                0, axis[split_nodes], left_idx + 1
            ] = cut[split_nodes]
        return cls(order, *(np.concatenate(field, axis=-1) for field in zip(*levels)))

    @classmethod
    def tiling(cls, sample: np.ndarray, distance: Distance, leaf_size: int) -> KdTree:
        """Build a tree whose leaves partition the whole space. It drops the sample, so it is cheap to send to tasks."""
        return replace(
            cls.build(sample, distance, leaf_size, tile=True), order=np.arange(0)
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        node = np.zeros(points.shape[1], dtype=np.int64)
        active = np.arange(points.shape[1])
        while len(active := active[self.child[node[active]] > 0]):
            current = node[active]
            node[active] = self.child[current] + (
                points[self.axis[current], active] >= self.cut[current]
            )
        return node

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, distance: Distance
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) pairs where the leaf's box is within the point's radius, sorted by point."""
        point_idx = np.arange(points.shape[1])
        node = np.zeros(points.shape[1], dtype=np.int64)
        matches = [(point_idx[:0], node[:0])]
        while len(point_idx):
            coords = points.take(point_idx, axis=1)
            clamped = np.minimum(
                np.maximum(coords, self.low.take(node, axis=1)),
                self.high.take(node, axis=1),
            )
            in_radius = distance(coords - clamped) <= radius[point_idx]
            child = self.child[node]
            at_leaf = np.flatnonzero(in_radius & (child == 0))
            at_branch = np.flatnonzero(in_radius & (child > 0))
            matches.append((point_idx[at_leaf], node[at_leaf]))
            point_idx = np.tile(point_idx[at_branch], 2)
            node = np.concatenate([child[at_branch], child[at_branch] + 1])
        point_idx, leaf = map(np.concatenate, zip(*matches))
        order = fast_lexsort(point_idx)
        return point_idx[order], leaf[order]


def find_k_nearest(
    points: np.ndarray,
    queries: np.ndarray,
    k: int,
    distance: Distance,
    tree: KdTree | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's k nearest points, or of all points if there are fewer than k.

    Ties are broken by index. Pass a prebuilt `tree` of the points to reuse it across calls.
    """
    order = fast_lexsort(*queries)
    is_first = np.diff(queries.take(order, axis=1), prepend=np.nan).any(axis=0)
    inverse_idx = np.empty_like(order)
    inverse_idx[order] = np.cumsum(is_first) - 1
    indexes, distances = _search(
        points, queries.take(order[is_first], axis=1), k, distance, tree
    )
    return indexes[inverse_idx], distances[inverse_idx]


def _search(
    points: np.ndarray,
    queries: np.ndarray,
    k: int,
    distance: Distance,
    tree: KdTree | None,
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, points.shape[1])
    indexes = np.zeros((queries.shape[1], k), dtype=np.int64)
    distances = np.zeros((queries.shape[1], k))
    if not indexes.size:
        return indexes, distances
    tree = tree or KdTree.build(points, distance)
    sorted_points = points.take(tree.order, axis=1)
    query_leaf = tree.leaf_of(queries)
    window_size = min(points.shape[1], max(_LEAF_SIZE, 3 * k))
    window_start = np.clip(
        (tree.start[query_leaf] + tree.stop[query_leaf] - window_size) // 2,
        0,
        points.shape[1] - window_size,
    )

    pending = np.array_split(
        np.argsort(window_start), -(-queries.shape[1] // _QUERY_BATCH_SIZE)
    )
    while pending:
        batch = pending.pop()
        batch_queries = queries.take(batch, axis=1)
        # The points stored around a query's own leaf give an upper bound on the distance to its k-th neighbour.
        window_points = sorted_points.take(
            window_start[batch, None] + np.arange(window_size), axis=1
        )
        radius = np.partition(
            distance(batch_queries[:, :, None] - window_points), k - 1, axis=1
        )[:, k - 1]
        query_idx, leaf = tree.leaves_within(batch_queries, radius, distance)
        if (
            len(batch) > 1
            and (tree.stop[leaf] - tree.start[leaf]).sum() > _DISTANCE_BATCH_SIZE
        ):
            pending += np.array_split(batch, 2)
            continue
        pair_idx, positions, _ = expand_ranges(tree.start[leaf], tree.stop[leaf])
        query_idx = query_idx[pair_idx]
        dists = distance(
            batch_queries.take(query_idx, axis=1)
            - sorted_points.take(positions, axis=1)
        )
        in_radius = np.flatnonzero(dists <= radius[query_idx])
        query_idx = query_idx[in_radius]
        candidates = tree.order[positions[in_radius]]
        dists = dists[in_radius]
        ranked = fast_lexsort(candidates, dists, query_idx)
        top_k = ranked[
            np.searchsorted(query_idx, np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        indexes[batch], distances[batch] = candidates[top_k], dists[top_k]
    return indexes, distances
