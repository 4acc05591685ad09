"""Cosine similarity and nearest-neighbour candidate generation within bounded-size groups of vectors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aquifold.llm.kernels.batches import flatten_list_array

CODE_BITS = 63


def to_padded_matrix(lists: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    """Convert numeric lists to a matrix with one row per list, right-padding shorter rows with zeros."""
    values, offsets = flatten_list_array(lists)
    mask = np.arange(np.diff(offsets).max(initial=0)) < np.diff(offsets)[:, None]
    matrix = np.zeros(mask.shape, dtype)
    matrix[mask] = values.to_numpy()
    return matrix


def rescale_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Scale each non-zero vector by a power of two, which is exact and prevents overflow or underflow when squaring."""
    matrix = to_padded_matrix(embeddings)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )


def pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix between two sets of vectors produced by `rescale_vectors`."""
    dim = min(left.shape[1], right.shape[1])
    dot_products = left[:, :dim] @ right[:, :dim].T
    squared_norms = np.outer(
        *(np.einsum("ij,ij->i", side, side) for side in (left, right))
    )
    return np.divide(
        dot_products, np.sqrt(squared_norms, out=squared_norms), out=dot_products
    )


def hyperplane_codes(vectors: np.ndarray, tree_id: int) -> np.ndarray:
    """Hash each vector to one sign bit per random hyperplane of a tree, the first being the most significant."""
    normals = np.random.default_rng(tree_id).standard_normal(
        (vectors.shape[1], CODE_BITS)
    )
    return (
        np.packbits(np.pad(vectors @ normals > 0, ((0, 0), (1, 0))), axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.array([root := unvisited.argmax()])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


class CandidateEdges(NamedTuple):
    """Edges as indices into a group. A NaN cosine means that `member` is saturated and connected to `other`."""

    member: np.ndarray
    other: np.ndarray
    cosine: np.ndarray


class LocalJoin(NamedTuple):
    """Neighbour lists grow from `neighbours` to `max_neighbours` entries; a vector that fills them all is saturated."""

    threshold: float
    neighbours: int
    max_neighbours: int

    @property
    def floor(self) -> float:
        """Cosine of twice the threshold angle. Vectors that are further apart cannot both match the same vector."""
        return 2 * self.threshold**2 - 1

    @property
    def core(self) -> float:
        """Cosine of half the threshold angle, plus a margin. Vectors this close to one point all match each other."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    def offers(
        self,
        vectors: np.ndarray,
        cutoffs: np.ndarray,
        pair_mask: np.ndarray | bool = True,
    ) -> CandidateEdges:
        """Return each member's threshold matches and top other candidates among the uncompared pairs in `pair_mask`.

        A member only accepts similarities at or above its cutoff, which is infinite if it is known to be saturated.
        This bounds the number of candidates per member while preserving the group's connected components.
        """
        similarities = pairwise_cosines(vectors, vectors)
        np.fill_diagonal(similarities, -np.inf)
        adjacency = similarities >= self.threshold
        degrees = np.count_nonzero(adjacency, axis=1)
        saturated = np.flatnonzero(
            degrees >= np.where(np.isinf(cutoffs), 1, self.max_neighbours)
        )

        selected = (
            similarities >= np.maximum(cutoffs, self.floor)[:, None]
        ) & pair_mask
        selected[saturated] = False
        overfull = np.flatnonzero(np.count_nonzero(selected, axis=1) > self.neighbours)
        if len(overfull):
            ranked = np.partition(
                np.where(selected[overfull], similarities[overfull], -np.inf),
                -self.neighbours,
                axis=1,
            )
            selected[overfull] &= similarities[overfull] >= np.minimum(
                ranked[:, [-self.neighbours]], self.threshold
            )
        src, dst = np.nonzero(selected)
        roots = (
            _connected_components(adjacency)[saturated] if len(saturated) else saturated
        )
        edge_cosines = np.append(
            similarities[src, dst], np.full(len(saturated), np.nan)
        )
        return CandidateEdges(
            np.append(src, saturated), np.append(dst, roots), edge_cosines
        )
