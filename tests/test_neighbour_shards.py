"""Tests that each task holds a bounded number of query rows at a time, however many queries target a cell."""

import pyarrow as pa
from pyspark.sql import functions as F
from aquifold.columns import FEATURES
from aquifold.functions.draws import random_index
from aquifold.kernels.kdtree import Distance
from aquifold.operators import cell_index, neighbours
from aquifold.operators.oversampling import oversample
from tests.support import collect_sorted_rows
from tests.test_trees import make_noisy_df


def limit_queries_per_shard(monkeypatch, max_queries):
    """Lower the per-shard query limit and fail any task that receives more than twice that many at once."""
    original_cogrouped = cell_index._cogrouped

    def guarded_cogrouped(queries_df, candidates_df, grouped, search_fn, schema):
        def guarded_search(queries, candidates):
            if len(queries) > 2 * max_queries:
                raise MemoryError(f"{len(queries)} visitors in one shard")
            return search_fn(queries, candidates)

        return original_cogrouped(
            queries_df, candidates_df, grouped, guarded_search, schema
        )

    monkeypatch.setattr(
        cell_index, "MAX_VISITORS_PER_SHARD", max_queries, raising=False
    )
    monkeypatch.setattr(cell_index, "_cogrouped", guarded_cogrouped)


def test_same_class_neighbours_respects_shard_limit_with_two_level_index(
    spark, monkeypatch
):
    df = make_noisy_df(spark, 2000)
    expected = collect_sorted_rows(
        neighbours.same_class_neighbours(df, FEATURES, (1e12, 1e12), "label")
    )
    limit_queries_per_shard(monkeypatch, 100)
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 16)
    assert (
        collect_sorted_rows(
            neighbours.same_class_neighbours(df, FEATURES, (1e12, 1e12), "label")
        )
        == expected
    )


def test_oversampling_small_class_respects_shard_limit(spark, monkeypatch):
    df = make_noisy_df(spark, 3000).selectExpr(
        "row_id", *FEATURES, "int(row_id < 20) AS label"
    )
    expected = collect_sorted_rows(oversample(df, FEATURES, "label"))
    limit_queries_per_shard(monkeypatch, 100)
    assert collect_sorted_rows(oversample(df, FEATURES, "label")) == expected


def test_large_shard_is_processed_in_batches(spark):
    def count_rows(batch):
        return pa.table({"held": [len(batch)]})

    queries_df = spark.range(40_000).selectExpr(
        "id AS row_id", "double(id % 9000) AS x"
    )
    options = {
        "digest": neighbours.ResultReducer(count_rows, "held bigint"),
        "cell_rows": 50_000,
    }
    batches_df = neighbours.nearest_neighbours(
        queries_df,
        queries_df.filter("row_id < 99"),
        ["x"],
        Distance((1.0,)),
        6,
        **options,
    )
    batch_sizes = [row.held for row in batches_df.collect()]
    assert sum(batch_sizes) == 40_000 and max(batch_sizes) <= 10_000


def test_oversampling_tasks_emit_only_sampled_neighbour(spark, monkeypatch):
    df = spark.range(400).selectExpr(
        "id AS row_id", "pmod(hash(id), 12) / 12 AS x", "int(id < 80) AS label"
    )
    neighbours_df = neighbours.same_class_neighbours(df, ["x"], (1.0,), "label")
    neighbour_lookup = {
        (row.row_id, row.neighbour_rank): row.neighbour_id
        for row in neighbours_df.collect()
    }
    pinned_schemas, original_pin = [], neighbours.pin
    monkeypatch.setattr(
        neighbours,
        "pin",
        lambda pinned_df: pinned_schemas.append(dict(pinned_df.dtypes))
        or original_pin(pinned_df),
    )
    rank_col = 1 + random_index("smote neighbour", F.lit(5), "source_id", "point_id")
    synthetic = (
        oversample(df, ["x"], "label")
        .filter("is_synthetic")
        .select("source_id", rank_col, "neighbour_id")
        .collect()
    )
    assert len(synthetic) == 240 and all(
        neighbour_lookup[source_id, rank] == neighbour_id
        for source_id, rank, neighbour_id in synthetic
    )
    [settled_type] = [
        schema["settled"] for schema in pinned_schemas if "settled" in schema
    ]
    assert "array" not in settled_type
