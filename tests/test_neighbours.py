"""The neighbour join and oversampling against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.kernels.kdtree import METRICS, Distance, find_k_nearest
from aquifold.operators import joins, neighbours
from aquifold.operators.neighbours import (
    SearchSpec,
    nearest_neighbours,
    same_class_neighbours,
    search_neighbours,
)
from aquifold.operators.oversampling import oversample
from aquifold.queries import preparation
from aquifold.runtime import create_local_table
from tests.support import (
    pairwise_distances,
    brute_force_knn,
    to_sorted_pandas,
    get_physical_plan,
    resources,
    collect_sorted_rows,
    scaled,
)

POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-1000, 1000), st.just(5)),
    min_size=1,
    max_size=120,
)


def make_points_df(spark, points, **extra):
    rows = zip(
        range(len(points)),
        *points.T.tolist(),
        *[np.asarray(values).tolist() for values in extra.values()],
    )
    return create_local_table(
        spark,
        rows,
        ", ".join(
            ["row_id long, x double, y double", *[f"{name} int" for name in extra]]
        ),
    )


def make_skewed_points(count: int, seed: int) -> np.ndarray:
    """A third are copies of one point, a third lie on a coarse lattice and the rest have a heavy tail."""
    rng = np.random.default_rng(seed)
    third = (count // 3, 2)
    return rng.permutation(
        np.vstack(
            [np.full(third, 4.0), rng.integers(0, 9, third), rng.lognormal(1, 2, third)]
        )
    )


@pytest.fixture(params=["one level", "two levels"])
def any_index(request, monkeypatch):
    if request.param == "two levels":
        monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 70)


@settings(max_examples=150, deadline=None, database=None)
@given(POINTS, POINTS, st.integers(1, 12), st.sampled_from(METRICS))
def test_the_kernel_equals_brute_force(points, queries, k, metric):
    points = np.array(points, float)
    queries = np.array(queries, float)
    spans = (3.0, 700.0, np.inf)
    index, distances = find_k_nearest(points.T, queries.T, k, Distance(spans, metric))
    expected_index, expected = brute_force_knn(
        pairwise_distances(queries, points, spans, metric), k
    )
    assert np.array_equal(index, expected_index) and np.array_equal(distances, expected)


def test_several_searches_over_many_cells_equal_brute_force(spark, any_index):
    points = make_skewed_points(1500, 1)
    queries = np.vstack([make_skewed_points(1500, 2), [[-1e6, 1e6]] * 4])
    parts = np.where(np.arange(1500) < 3, 2, np.arange(1500) % 2)
    asks = np.arange(len(queries)) % 4
    searches = [
        SearchSpec((0,), (0, 1, 2), Distance((2.0, 5.0))),
        SearchSpec((1,), (1,), Distance((1.0, 1.0), "manhattan")),
        SearchSpec((2,), (2,), Distance((1.0, 1.0))),
        SearchSpec((3,), (9,), Distance((1.0, 1.0))),
    ]
    joined = search_neighbours(
        make_points_df(spark, queries, part=asks),
        make_points_df(spark, points, part=parts),
        "xy",
        searches,
        7,
        cell_rows=30,
    )
    assert "CartesianProduct" not in get_physical_plan(
        joined
    ) and "NestedLoop" not in get_physical_plan(joined)
    found = to_sorted_pandas(
        joined.select("row_id", F.col("neighbours.row_id").alias("ids"))
    )["ids"]
    assert len(found) == len(queries)
    for number, search in enumerate(searches):
        offered = np.flatnonzero(np.isin(parts, search.candidate_parts))
        distances = pairwise_distances(
            queries[asks == number], points[offered], **vars(search.distance)
        )
        assert [list(ids) for ids in found[asks == number]] == offered[
            brute_force_knn(distances, 7)[0]
        ].tolist()


def test_the_driver_holds_only_the_top_level_of_many_cells(
    spark, monkeypatch, many_slices
):
    points = make_skewed_points(9000, 3)
    built = []
    indexed = neighbours._indexed
    monkeypatch.setattr(
        neighbours, "_indexed", lambda *given: built.append(indexed(*given)) or built[0]
    )
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 70)
    monkeypatch.setattr("aquifold.operators.cell_index.MAX_LOOKUPS_PER_SHARD", 500)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    table = make_points_df(spark, points)
    joined = nearest_neighbours(
        table.where("row_id < 3000"), table, "xy", Distance((1.0, 2.0)), 4, cell_rows=32
    )
    found = to_sorted_pandas(
        joined.select("row_id", F.col("neighbours.row_id").alias("ids"))
    )["ids"]
    assert [*map(list, found)] == brute_force_knn(
        pairwise_distances(points[:3000], points, (1.0, 2.0)), 4
    )[0].tolist()

    [(work, _, pool)] = built
    sizes = [row["count"] for row in pool.groupBy("_cell").count().collect()]
    assert (
        (work.layouts[0].tree.child == 0).sum() <= 8
        and len(sizes) > 100
        and max(sizes) < 3 * 32
    )


def test_searches_whose_candidates_lie_apart_equal_brute_force(spark, any_index):
    points = np.random.default_rng(6).random((1200, 2))
    parts = (points[:, 0] * 4).astype(int)
    searches = [
        SearchSpec((0, 1, 2, 3), tuple(range(last + 1)), Distance((1.0, 1.0)))
        for last in range(4)
    ]
    table = make_points_df(spark, points, part=parts)
    joined = search_neighbours(table, table, "xy", searches, 3, cell_rows=64)
    found = to_sorted_pandas(
        joined.select("search", "row_id", F.col("neighbours.row_id").alias("ids")),
        ["search", "row_id"],
    )
    for last in range(4):
        offered = np.flatnonzero(parts <= last)
        expected = offered[
            brute_force_knn(pairwise_distances(points, points[offered]), 3)[0]
        ]
        assert np.array_equal(np.stack(found.loc[last, "ids"]), expected)


def test_slack_bounds_the_last_distance_of_every_query(spark):
    points, queries = np.random.default_rng(3).random((2, 900, 2))
    joined = nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, points),
        "xy",
        Distance((1, 1)),
        5,
        slack=0.3,
        cell_rows=32,
    )
    farthest = to_sorted_pandas(
        joined.select("row_id", F.array_max("neighbours.distance").alias("d"))
    )["d"].to_numpy()
    true = brute_force_knn(pairwise_distances(queries, points), 5)[1][:, -1]
    assert (true <= farthest).all() and (farthest <= 1.3 * true).all()


def test_small_classes_and_copies(spark):
    points = np.array([[0, 0]] * 8 + [[1, 1], [0, 0], [1, 0]], float)
    table = make_points_df(spark, points, label=[0] * 8 + [1, 1, 2])
    found = (
        same_class_neighbours(table, "xy", (1, 1), "label")
        .orderBy("row_id", "neighbour_rank")
        .toPandas()
    )
    chosen = found.groupby("row_id")["neighbour_id"].agg(list).to_dict()
    assert (chosen[0], chosen[7], chosen[8], chosen[9]) == (
        [1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4],
        [9],
        [8],
    )
    assert 10 not in chosen


def test_synthetic_rows_lie_between_near_classmates(spark, data_dir):
    used = resources(data_dir).query("shortage in (0, 1)")
    result = to_sorted_pandas(
        preparation.minority_oversample(spark, data_dir), ["is_synthetic", "point_id"]
    )
    originals = result.loc[False]
    made = result.loc[True]
    assert np.allclose(originals[list(MEASURES)], scaled(used), rtol=0, atol=1e-15)
    assert result["shortage"].value_counts().nunique() == 1
    assert made.index.tolist() == list(range(1, len(made) + 1))

    minority = originals.loc[originals["shortage"] == 1, list(MEASURES)]
    source, partner = (
        minority.loc[made[name]].to_numpy() for name in ("source_id", "neighbour_id")
    )
    assert (made["source_id"] != made["neighbour_id"]).all()
    length = np.linalg.norm(partner - source, axis=1)
    assert (
        length
        <= brute_force_knn(pairwise_distances(source, minority.to_numpy()), 6)[1][:, -1]
        + 1e-12
    ).all()
    legs = [
        np.linalg.norm(made[list(MEASURES)].to_numpy() - end, axis=1)
        for end in (source, partner)
    ]
    assert np.allclose(sum(legs), length, rtol=0, atol=1e-12)
    assert (legs[0][length > 0] / length[length > 0]).mean() == pytest.approx(
        0.5, abs=1.3 / len(made) ** 0.5
    )


def test_oversampling_balances_several_classes_under_any_partitioning(spark):
    table = make_points_df(
        spark,
        np.random.default_rng(4).random((436, 2)),
        label=[0] * 400 + [1] * 6 + [7] * 30,
    )
    balanced = oversample(table, "xy", "label")
    assert collect_sorted_rows(balanced.groupBy("label").count()) == [
        (0, 400),
        (1, 400),
        (7, 400),
    ]
    assert collect_sorted_rows(balanced.where("is_synthetic").select("point_id")) == [
        (number,) for number in range(1, 765)
    ]
    assert collect_sorted_rows(
        oversample(table.repartition(5), "xy", "label")
    ) == collect_sorted_rows(balanced)


def test_oversampling_needs_six_rows_only_in_a_class_that_grows(spark):
    points = np.random.default_rng(5).random((12, 2))
    assert (
        oversample(
            make_points_df(spark, points[:4], label=[0, 0, 1, 1]), "xy", "label"
        ).count()
        == 4
    )
    with pytest.raises(ValueError, match="needs 6"):
        oversample(
            make_points_df(spark, points, label=[0] * 7 + [1] * 5), "xy", "label"
        )
    with pytest.raises(ValueError, match="class 1 has 0 rows"):
        oversample(
            make_points_df(spark, points, label=[0] * 12),
            "xy",
            "label",
            required=(0, 1),
        )
