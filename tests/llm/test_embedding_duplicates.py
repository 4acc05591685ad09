"""Test NN-descent near-duplicate detection against brute-force cosine similarity."""

import math
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from aquifold.llm import embedding_duplicates, frames
from aquifold.llm.embedding_duplicates import (
    NNDescentSettings,
    find_near_duplicate_embeddings,
)
from aquifold.runtime import create_local_table
from tests.llm.corpora import collect_by_id

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, points):
    return create_local_table(spark, enumerate(points.tolist()), SCHEMA).repartition(3)


def adjacency_matrix(points):
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(points), dtype=bool)


def brute_force_components(points):
    adjacency, labels = adjacency_matrix(points), np.arange(len(points))
    while (
        labels
        != (
            min_labels := np.minimum(
                labels, np.where(adjacency, labels, len(points)).min(axis=1)
            )
        )
    ).any():
        labels = min_labels
    return {
        i: (adjacency[i].sum(), labels[i], labels[i] == i) for i in range(len(points))
    }


def collect_components(result):
    return collect_by_id(
        result.vectors, "n_links", "component_id", "kept", key="vec_id"
    )


def sample_near_centre(rng, centre, count, noise):
    return centre + noise * rng.normal(size=(count, len(centre)))


def sample_sphere_points(rng, count):
    """Sample directions on a 3-sphere embedded in 24 dimensions, so neighbourhoods overlap without forming cliques."""
    return rng.normal(size=(count, 4)) @ np.linalg.qr(rng.normal(size=(24, 4))).Q.T


def test_duplicates_cliques_and_dense_clusters_match_brute_force(
    spark, any_size, many_slices
):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(300, 24))
    cliques = [
        sample_near_centre(rng, centres[i], size, 0.05)
        for i, size in enumerate([1, 1, 2, 7, 8, 9, 30, 63, 64])
    ]
    clusters = [
        sample_near_centre(rng, centres[20], 250, 0.05),
        sample_near_centre(rng, centres[20], 90, 0.33),
        sample_near_centre(rng, centres[21], 120, 0.28),
    ]
    points = np.vstack(
        [
            centres,
            *cliques,
            *clusters,
            centres[[22] * 150],
            clusters[1][:5],
            clusters[0][:3],
            cliques[6][:2],
        ]
    )
    points = rng.permutation(points)
    result = find_near_duplicate_embeddings(
        table(spark, points), settings=NNDescentSettings(leaf_size=100, recall=1)
    )
    assert (
        collect_components(result) == brute_force_components(points)
        and result.recall == 1
    )


def test_descent_improves_recall_and_grows_neighbour_lists(spark, monkeypatch):
    points = sample_sphere_points(np.random.default_rng(3), 1200)
    adjacency = adjacency_matrix(points)
    settings = NNDescentSettings(neighbours=4, trees=2, leaf_size=12, recall=0)

    def measure_recall():
        result = find_near_duplicate_embeddings(table(spark, points), settings=settings)
        src, dst, _ = (column.to_numpy() for column in result.edges.toArrow())
        degrees = np.bincount(np.append(src, dst), minlength=len(points))
        assert adjacency[src, dst].all()
        assert collect_by_id(result.vectors, "n_links", key="vec_id") == dict(
            enumerate(degrees)
        )
        assert result.recall == pytest.approx((degrees / adjacency.sum(axis=1)).mean())
        return result.recall, degrees.max()

    recall_with_descent, max_degree = measure_recall()
    monkeypatch.setattr(
        embedding_duplicates._NeighbourGraph, "descend", lambda graph: None
    )
    assert (
        recall_with_descent > 0.99
        and measure_recall()[0] < 0.6
        and max_degree > 4 * settings.neighbours
    )


def test_descent_cleans_up_intermediate_vector_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        frames,
        "scratch_path",
        lambda spark, purpose: f"{tmp_path}/{purpose}-{uuid.uuid4()}",
    )
    settings = NNDescentSettings(neighbours=4, trees=2, leaf_size=12, recall=0)
    result = find_near_duplicate_embeddings(
        table(spark, sample_sphere_points(np.random.default_rng(4), 120)),
        settings=settings,
    )
    schemas = [
        pq.read_schema(next(directory.glob("*.parquet")))
        for directory in tmp_path.glob("corpus-*")
    ]
    assert (
        result.steps > 1 and sum("embedding" in schema.names for schema in schemas) == 1
    )
    assert result.vectors.count() == 120 and result.edges.count() > 0


def test_recall_audit_adds_trees_until_near_threshold_pairs_are_found(spark):
    rng = np.random.default_rng(5)
    bases = np.linalg.qr(rng.normal(size=(1500, 48, 2))).Q
    points = np.vstack([bases[:, :, 0], bases @ [0.905, math.sqrt(1 - 0.905**2)]])
    settings = NNDescentSettings(trees=2, leaf_size=200, audit_vectors=400)
    result = find_near_duplicate_embeddings(table(spark, points), settings=settings)
    assert result.trees > 2 and result.edges.count() >= 0.9 * len(bases)
    with pytest.warns(UserWarning, match="recall of only"):
        find_near_duplicate_embeddings(
            table(spark, points), settings=NNDescentSettings(max_trees=1, leaf_size=20)
        )


def test_builds_enough_trees_when_edges_are_too_rare_for_audit_sample(spark):
    rng = np.random.default_rng(6)
    bases = np.linalg.qr(rng.normal(size=(200, 48, 2))).Q
    points = np.vstack(
        [
            bases[:, :, 0],
            bases @ [0.905, math.sqrt(1 - 0.905**2)],
            rng.normal(size=(9600, 48)),
        ]
    )
    result = find_near_duplicate_embeddings(
        table(spark, points), settings=NNDescentSettings(leaf_size=16, audit_vectors=1)
    )
    assert result.trees > 8 and result.edges.count() >= 0.9 * len(bases)


def test_descent_terminates_with_many_tied_neighbours(spark):
    points = np.hstack([np.full((300, 1), 2.0), np.eye(300)])
    result = find_near_duplicate_embeddings(
        table(spark, points), settings=NNDescentSettings(trees=2, leaf_size=100)
    )
    assert (
        collect_components(result) == brute_force_components(points)
        and result.steps < 8
    )


def test_large_near_duplicate_cluster_does_not_materialise_all_pairs(spark):
    rng = np.random.default_rng(8)
    points = np.vstack(
        [
            sample_near_centre(rng, rng.normal(size=32), 8000, 0.05),
            rng.normal(size=(16_000, 32)),
        ]
    )
    result = find_near_duplicate_embeddings(table(spark, points))
    assert collect_components(result) == {
        i: (7999, 0, i == 0) if i < 8000 else (0, i, True) for i in range(len(points))
    }
    assert result.edges.count() < len(points)


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [math.inf],
    ]
    rows = [
        (-4, [3.0, 1.0]),
        (5, [3.0, 0.0, 1.0]),
        (6, [0.0, -1e300]),
        (7, [0.0, -1e-300, 0.0]),
        (8, [0.0, 0.0, 1.0]),
    ]
    rows += [*enumerate(invalid_vectors, 100), rows[0], (None, [3.0, 1.0])]
    conflicting_columns = (
        f"'other' AS {name}" for name in ("copies", "key", "component", "bar")
    )
    result = find_near_duplicate_embeddings(
        create_local_table(spark, rows, SCHEMA).selectExpr("*", *conflicting_columns)
    )
    expected_duplicates = {
        -4: (1, -4, True),
        5: (1, -4, False),
        6: (1, 6, True),
        7: (1, 6, False),
    }
    assert collect_components(result) == expected_duplicates | {
        vec_id: (0, vec_id, True) for vec_id in [8, *range(100, 109)]
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_or_single_row_input(spark, rows):
    assert collect_components(
        find_near_duplicate_embeddings(create_local_table(spark, rows, SCHEMA))
    ) == {1: (0, 1, True) for _ in rows}
