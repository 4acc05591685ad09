"""Test top-k search on the M-tree forest against brute-force inner products."""

import io
import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from aquifold.llm import vector_search
from aquifold.llm.kernels.mtree import TopK
from aquifold.llm.vector_search import VectorIndex, quantise
from aquifold.runtime import create_local_table
from tests.support import spark_work

SCHEMA = "vec_id bigint, embedding array<float>"


def search(spark, rows, k):
    vectors = quantise(
        create_local_table(spark, rows, SCHEMA).selectExpr(
            "*", "'other' AS vector", "1 AS number"
        )
    )
    return sorted(
        VectorIndex.build(vectors)
        .search(vectors.filter("vec_id % 10 = 0"), k)
        .collect()
    )


def test_top_k_with_duplicates_ties_and_invalid_vectors(spark, any_size):
    rng = np.random.default_rng(6)
    vectors = [
        *(rng.normal(size=(400, 6)) * rng.random((400, 1))).astype(np.float32).tolist(),
        *[[0.5] * 6] * 200,
    ]
    large_vectors = [[1e6] * 7, [0.0] * 6 + [2.0**100], [0.0] * 5 + [2e7]]
    vectors = dict(enumerate([[], *vectors, [1.0], *[[0.0] * 6] * 9, *large_vectors]))
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [
        *vectors.items(),
        (10, vectors[10]),
        (None, [9.0]),
        *zip(range(1000, 2000, 10), invalid_vectors),
    ]

    def score(left_id, right_id):
        return sum(
            math.floor(256 * x) * math.floor(256 * y)
            for x, y in zip(vectors[left_id], vectors[right_id])
        )

    expected = []
    for query_id in range(0, len(vectors), 10):
        top_k = sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert search(spark, rows, 5) == expected


def test_large_magnitude_vectors_fail_only_when_returned_score_overflows(spark):
    assert search(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2e7, 0.0])], 5) == [
        (0, 1, 2, 1_310_720_000_000),
        (0, 2, 1, 32_768),
    ]
    cancelling_rows = [
        (0, [1e30, 1e30, 1.0]),
        (1, [1e30, -1e30, 2.0]),
        (2, [-1.0, 1.0, 3.0]),
        (3, [-1e30]),
    ]
    assert search(spark, cancelling_rows, 2) == [
        (0, 1, 2, 3 * 65_536),
        (0, 2, 1, 2 * 65_536),
    ]
    with pytest.raises(SparkRuntimeException, match="0 and 3 does not fit"):
        search(spark, cancelling_rows, 3)


def test_search_avoids_shuffling_trees_and_prunes_most_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    centres = np.linalg.qr(rng.normal(size=(48, 12))).Q.T
    points = (
        centres[rng.integers(0, 12, 12_000)] + rng.normal(0, 0.02, (12_000, 48))
    ).astype(np.float32)
    monkeypatch.setattr(vector_search, "TREE_VECTORS", 400)
    vectors = quantise(create_local_table(spark, enumerate(points.tolist()), SCHEMA))
    index = VectorIndex.build(vectors)
    quantised = np.floor(256.0 * points)
    query_ids = np.arange(0, 12_000, 200)
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 1500)
    with spark_work(spark) as metrics:
        actual = sorted(index.search(vectors.filter("vec_id % 200 = 0"), 1).collect())
    scores = np.where(
        query_ids[:, None] == np.arange(12_000), -1, quantised[query_ids] @ quantised.T
    ).astype(np.int64)
    assert actual == list(
        zip(query_ids, [1] * len(query_ids), scores.argmax(axis=1), scores.max(axis=1))
    )
    assert metrics.shuffled_bytes < points.size / 10

    batch = vector_search._QueryBatch(
        query_ids,
        quantised[query_ids],
        np.full(len(query_ids), -1),
        1,
        scores.max(axis=1),
    )
    top_k = TopK(query_ids, *np.array([batch.floors[:, None] - 1] * 2))
    queries_per_tree = [
        batch.visit(tree, dict(np.load(io.BytesIO(pages))), top_k)
        for tree, pages in index.trees.collect()
    ]
    assert np.mean(queries_per_tree) < 0.2 * len(query_ids)


def test_fewer_vectors_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])], 5) == [(0, 1, 1, -65536)]
    assert search(spark, [], 5) == []
