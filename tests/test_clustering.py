"""Tests for k-means, elbow selection and silhouette scores against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from aquifold.columns import MEASURES
from aquifold.operators.group_kmeans import elbow_cluster_groups, refine_groups
from aquifold.queries import clustering
from aquifold.runtime import create_local_table
from aquifold.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    best_inertia,
    reference_kmeans,
    brute_force_silhouettes,
    to_sorted_pandas,
    cluster_quality,
    resources,
    collect_sorted_rows,
    scaled,
)


def make_points_df(spark, points, groups=None):
    groups = [0] * len(points) if groups is None else np.asarray(groups).tolist()
    rows = zip(range(len(points)), *np.array(points, float).T.tolist(), groups)
    return create_local_table(spark, rows, "row_id long, x double, y double, grp int")


def make_blobs(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.03, (count, 2)) + np.resize(
        [[0, 0], [1, 0], [0.5, 1]], (count, 2)
    )


def test_kmeans_assignments_and_cluster_profile(spark, data_dir):
    records = resources(data_dir)
    result = to_sorted_pandas(clustering.kmeans_assign(spark, data_dir))
    inertia, nearest_share = cluster_quality(
        scaled(records), result["cluster_id"].to_numpy()
    )
    assert result.index.equals(records.index) and set(result["cluster_id"]) == {
        0,
        1,
        2,
        3,
    }
    assert nearest_share >= 0.99 and inertia <= 1.05 * best_inertia(scaled(records), 4)
    assert (result["distance"] ** 2).sum() == pytest.approx(inertia)

    profile = to_sorted_pandas(
        clustering.cluster_scarcity_profile(spark, data_dir), "cluster_id"
    )
    int_records = records[[*MEASURES, "label"]].astype("int64").astype(object)
    int_records["total"] = (
        int_records["annual"] + int_records["per_capita"] * int_records["population"]
    )
    clusters = int_records.groupby(result["cluster_id"])
    assert profile["inertia"].sum() == pytest.approx(inertia)
    assert profile["mean_annual"].tolist() == pytest.approx(
        clusters["annual"].mean().tolist()
    )
    assert profile["scarce_rows"].tolist() == clusters["label"].sum().tolist()
    assert profile["total_use"].tolist() == clusters["total"].sum().tolist()
    assert (
        profile["crisis_rows"].tolist()
        == clusters["total"].agg(lambda totals: (totals <= 10**8).sum()).tolist()
    )


def test_inertia_sweep_and_elbow_clustering(spark, data_dir, outputs):
    points = scaled(resources(data_dir))
    curve = to_sorted_pandas(clustering.inertia_sweep(spark, data_dir), "k")
    assert curve.loc[1, "inertia"] == pytest.approx(
        ((points - points.mean(axis=0)) ** 2).sum(), rel=1e-12
    )
    assert all(
        curve.loc[k, "inertia"] <= 1.1 * best_inertia(points, k, 3)
        for k in range(2, 11)
    )
    [k] = curve.index[curve["is_elbow"]]

    result = to_sorted_pandas(
        clustering.elbow_clustering(spark, data_dir, outputs.root)
    )
    cluster_ids = result["cluster_id"].to_numpy()
    assert set(result["k"]) == {k} and set(cluster_ids) == set(range(k))
    assert cluster_quality(points, cluster_ids) == pytest.approx(
        (curve.loc[k, "inertia"], 1), rel=0.01
    )
    assert result["silhouette_score"].unique() == pytest.approx(
        [brute_force_silhouettes(points, cluster_ids).mean()], abs=0.01
    )
    assert outputs.read("inertia").where("is_elbow").first().k == k and outputs.read(
        "clusters"
    ).count() == len(points)


def test_silhouette_chart_values_are_within_error_bounds(spark, data_dir):
    chart = to_sorted_pandas(clustering.elbow_silhouette_chart(spark, data_dir))
    expected = brute_force_silhouettes(
        scaled(resources(data_dir)), chart["cluster_id"].to_numpy()
    )
    assert (
        abs(chart["silhouette"] - expected) <= chart["error"] + 1e-7
    ).all() and chart["error"].mean() <= 0.01
    for _, rows in chart.sort_values("group_position").groupby("cluster_id"):
        assert rows["silhouette"].is_monotonic_increasing


def test_reclustering_after_oversampling(spark, data_dir):
    result = to_sorted_pandas(
        clustering.oversampled_reclustering(spark, data_dir),
        ["is_synthetic", "point_id"],
    )
    points = result[list(MEASURES)].to_numpy()
    cluster_ids = result["cluster_id"].to_numpy()
    assert result.loc[False, "scarce"].tolist() == resources(data_dir)["label"].tolist()
    assert (
        result["scarce"].mean() == 0.5
        and cluster_quality(points, cluster_ids)[1] >= 0.99
    )
    assert result["silhouette_score"].unique() == pytest.approx(
        [brute_force_silhouettes(points, cluster_ids).mean()], abs=0.01
    )


def test_peer_group_refinement_matches_lloyds_algorithm(spark, data_dir):
    records = resources(data_dir)
    result = to_sorted_pandas(clustering.kmeans_refine_groups(spark, data_dir))
    centroids = (
        pd.DataFrame(scaled(records), index=records.index)
        .groupby(records["peer_group"])
        .mean()
    )
    expected = centroids.index[reference_kmeans(scaled(records), centroids.to_numpy())]
    assert result["cluster_id"].tolist() == expected.tolist()
    expected_moved = [
        None if pd.isna(old) else old != new
        for old, new in zip(records["peer_group"], expected)
    ]
    assert result["moved"].tolist() == expected_moved


@pytest.mark.parametrize("iterations", [1, 2, 9, 300])
def test_refine_groups_respects_iteration_limit(spark, iterations):
    points = np.random.default_rng(2).random((3000, 2))
    groups = np.arange(3000) % 3
    result = to_sorted_pandas(
        refine_groups(make_points_df(spark, points, groups), "grp", "xy", iterations)
    )
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(3)])
    assert (
        result["cluster_id"].tolist()
        == reference_kmeans(points, centroids, iterations).tolist()
    )


def test_refine_groups_handles_ties_single_group_and_null_groups(spark):
    tied_df = make_points_df(spark, [[0, 0], [2, 0], [1, 0], [1, 0]], [8, 8, 3, None])
    assert collect_sorted_rows(
        refine_groups(tied_df, "grp", "xy").select("row_id", "cluster_id", "moved")
    ) == [
        (0, 3, True),
        (1, 3, True),
        (2, 3, False),
        (3, 3, None),
    ]
    assert collect_sorted_rows(
        refine_groups(tied_df.where("grp = 8"), "grp", "xy").select("cluster_id")
    ) == [(8,), (8,)]
    assert refine_groups(tied_df.where("grp IS NULL"), "grp", "xy").isEmpty()


def test_basins_are_clustered_independently(spark, data_dir):
    result = to_sorted_pandas(clustering.basin_elbow_clustering(spark, data_dir))
    nearest_count = 0
    basins = resources(data_dir, "basin_id").groupby("basin_id")
    eligible_basins = [
        rows for _, rows in basins if len(rows.drop_duplicates(list(MEASURES))) > 10
    ]
    assert len(result) == sum(map(len, eligible_basins))
    for rows in eligible_basins:
        basin_result = result.loc[rows.index]
        [k] = set(basin_result["k"])
        assert set(basin_result["cluster_id"]) == set(range(k))
        nearest_count += cluster_quality(
            scaled(rows), basin_result["cluster_id"].to_numpy()
        )[1] * len(rows)
    assert nearest_count >= 0.99 * len(result)


def test_distributed_group_clustering_matches_single_task(spark):
    points = np.vstack(
        [
            make_blobs(900) * 1000,
            make_blobs(600, 1),
            make_blobs(60, 2),
            np.ones((300, 2)),
        ]
    )
    df = make_points_df(spark, points, [1] * 900 + [2] * 600 + [3] * 60 + [4] * 300)
    distributed_df = elbow_cluster_groups(df, "grp", "xy", rows_per_task=100)
    assert collect_sorted_rows(distributed_df.select("grp", "k").distinct()) == [
        (1, 3),
        (2, 3),
        (3, 3),
    ]
    assert collect_sorted_rows(distributed_df) == collect_sorted_rows(
        elbow_cluster_groups(df, "grp", "xy")
    )


def test_basin_clustering_is_independent_of_rows_per_task(spark, small):
    df = read_table(spark, small, "water_use")
    distributed_df, single_task_df = (
        elbow_cluster_groups(df, "basin_id", MEASURES, rows_per_task=size)
        for size in (30, 10_000)
    )
    assert collect_sorted_rows(distributed_df) == collect_sorted_rows(single_task_df)


def test_groups_larger_than_seeding_sample_converge_on_all_rows(spark):
    points = np.random.default_rng(3).lognormal(0, 0.5, (3000, 2))
    groups = np.arange(3000) % 3
    clustered_df = elbow_cluster_groups(
        make_points_df(spark, points, groups),
        "grp",
        "xy",
        rows_per_task=400,
        seeding_points=100,
        settled_share=0.02,
    )
    labels = to_sorted_pandas(clustered_df)["cluster_id"].to_numpy()
    for group in range(3):
        group_points = scaled(
            pd.DataFrame(points[groups == group], columns=["x", "y"]), "xy"
        )
        assert cluster_quality(group_points, labels[groups == group])[1] >= 0.98


def test_silhouette_profile_and_approximate_score(spark, data_dir):
    records = resources(data_dir, "peer_group")
    result = to_sorted_pandas(clustering.silhouette_profile(spark, data_dir))
    assert np.allclose(
        result["silhouette"],
        brute_force_silhouettes(scaled(records), records["peer_group"].to_numpy()),
        0,
        1e-12,
    )
    estimates = to_sorted_pandas(
        clustering.approx_silhouette_score(spark, data_dir), "peer_group"
    )
    for group, rows in result.sort_values("group_position").groupby("peer_group"):
        assert rows["group_position"].tolist() == list(range(1, len(rows) + 1))
        assert rows["silhouette"].is_monotonic_increasing and set(
            rows["group_size"]
        ) == {len(rows)}
        expected = [len(rows), rows["silhouette"].mean(), result["silhouette"].mean()]
        assert estimates.loc[group].tolist() == pytest.approx(expected, abs=0.01)


def test_basin_silhouettes_match_brute_force(spark, data_dir):
    expected = []
    for basin_id, rows in resources(data_dir, "basin_id", "peer_group").groupby(
        "basin_id"
    ):
        labels = rows["peer_group"].to_numpy()
        num_groups = rows["peer_group"].nunique()
        score = (
            brute_force_silhouettes(scaled(rows), labels).mean()
            if 1 < num_groups < len(rows)
            else None
        )
        expected.append((int(basin_id), len(rows), num_groups, score))
    assert_rows_equal(clustering.basin_silhouette_scores(spark, data_dir), expected)


@pytest.fixture
def odd_clusters():
    """Return two coincident clusters of duplicate points, a singleton, and two clusters with an extreme outlier each."""
    rng = np.random.default_rng(6)
    points = np.vstack(
        [
            np.zeros((200, 2)),
            [[3, 3]],
            rng.lognormal(0, 1, (300, 2)),
            [[1e5, 0], [0, 1e4]],
        ]
    )
    return points, np.array([1] * 150 + [2] * 50 + [-9] + [3, 4] * 151)
