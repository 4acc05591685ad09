"""DataFrame assertion helpers and simple, unoptimised reference implementations for tests."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aquifold.columns import MEASURES
from aquifold.queries.shared_sql import PARSED_REPORTS
from aquifold.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows([tuple(row) for row in df.collect()])


def _sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_rows_equal(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, comparing doubles to nine significant digits."""
    actual, expected = collect_sorted_rows(df), _sort_rows(
        [tuple(row) for row in expected]
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and expected_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the result of running `sql` in DuckDB."""
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Track the block's Spark job count (`jobs`) and shuffle write size (`shuffled_bytes`), both set on exit."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    sc.addJobTag(tag := uuid.uuid4().hex)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # In long sessions Spark evicts skipped stages first, even recent ones. They write no shuffle data, so ignore them.
    stage_ids = {
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    }
    metrics.jobs = len(job_ids)
    metrics.shuffled_bytes = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def resources(data_dir: str, *required_columns: str) -> pd.DataFrame:
    """Load the base table by row_id, add the scarcity `label` and drop rows with a null measure or required column."""
    table = (
        pd.read_parquet(f"{data_dir}/water_use.parquet")
        .set_index("row_id")
        .sort_index()
    )
    table["label"] = (table["per_capita"] < table["per_capita"].median()).astype(int)
    return table.dropna(subset=[*MEASURES, *required_columns])


def load_report_features(data_dir: str) -> pd.DataFrame:
    """Load annual use and population, indexed by report_id, for reports where both are valid."""
    reports = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT report_id, annual, population FROM {PARSED_REPORTS} ORDER BY 1"
        )
        .df()
    )
    return reports.set_index("report_id").dropna()


def to_sorted_pandas(df: DataFrame, key: str | list[str] = "row_id") -> pd.DataFrame:
    """Convert `df` to pandas, indexed and sorted by `key`, which must be unique."""
    return df.toPandas().set_index(key, verify_integrity=True).sort_index()


def column_ranges(values: np.ndarray) -> np.ndarray:
    """Return the range of each column, or infinity for constant columns."""
    return np.where(np.ptp(values, axis=0) > 0, np.ptp(values, axis=0), np.inf)


def scaled(table: pd.DataFrame, columns: Sequence[str] = MEASURES) -> np.ndarray:
    """Min-max scale the columns to [0, 1], returning one row per point."""
    values = table[list(columns)].to_numpy(float)
    return (values - values.min(axis=0)) / column_ranges(values)


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, spans=None, metric: str = "euclidean"
) -> np.ndarray:
    """Return the distance from every row of `left` to every row of `right`."""
    spans = np.ones(left.shape[1]) if spans is None else spans
    diffs = (
        (left[:, axis, None] - right[:, axis]) / span for axis, span in enumerate(spans)
    )
    return (
        np.sqrt(sum(diff**2 for diff in diffs))
        if metric == "euclidean"
        else sum(abs(diff) for diff in diffs)
    )


def brute_force_knn(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k smallest entries in each row, breaking ties by index."""
    if distances.shape[1] > k:
        # Masking distances greater than the k-th smallest makes the sort much faster.
        distances = np.where(
            distances <= np.partition(distances, k - 1, axis=1)[:, [k - 1]],
            distances,
            np.inf,
        )
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def brute_force_knn_proba(
    labels: np.ndarray, distances: np.ndarray, k: int, weights: str = "uniform"
) -> np.ndarray:
    """Return the probability of label 1 for each row, from the votes of its k nearest neighbours."""
    indices, knn_distances = brute_force_knn(distances, k)
    votes = np.ones_like(knn_distances)
    if weights == "distance":
        votes = np.where(
            knn_distances[:, :1] == 0,
            knn_distances == 0,
            1 / np.where(knn_distances == 0, 1, knn_distances),
        )
    return (votes * labels[indices]).sum(axis=1) / votes.sum(axis=1)


def brute_force_silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient directly from the definition."""
    distances = pairwise_distances(points, points)
    result = np.zeros(len(points))
    masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for row, own_cluster in enumerate(clusters):
        if masks[own_cluster].sum() > 1:
            a = distances[row, masks[own_cluster]].sum() / (
                masks[own_cluster].sum() - 1
            )
            b = min(
                distances[row, mask].mean()
                for cluster, mask in masks.items()
                if cluster != own_cluster
            )
            result[row] = (b - a) / max(a, b) if max(a, b) else 0.0
    return result


def cluster_quality(points: np.ndarray, clusters: np.ndarray) -> tuple[float, float]:
    """Return the inertia and the fraction of points assigned to their nearest centroid."""
    labels, label_indices = np.unique(clusters, return_inverse=True)
    distances = pairwise_distances(
        points, np.array([points[clusters == label].mean(axis=0) for label in labels])
    )
    assigned_distances = distances[np.arange(len(points)), label_indices]
    return float((assigned_distances**2).sum()), float(
        (assigned_distances <= distances.min(axis=1) + 1e-12).mean()
    )


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, iterations: int = 300
) -> np.ndarray:
    """Run Lloyd's algorithm from the given initial centres and return the cluster assignments."""
    centres, clusters = centres.copy(), None
    for _ in range(iterations):
        previous = clusters
        clusters = pairwise_distances(points, centres).argmin(axis=1)
        if np.array_equal(previous, clusters):
            break
        for cluster in np.unique(clusters):
            centres[cluster] = points[clusters == cluster].mean(axis=0)
    return clusters


def best_inertia(points: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the lowest k-means inertia over several random initialisations."""
    rng = np.random.default_rng(1)
    distinct_points = np.unique(points, axis=0)
    initial_centres = (
        distinct_points[rng.choice(len(distinct_points), k, replace=False)]
        for _ in range(restarts)
    )
    return min(
        cluster_quality(points, reference_kmeans(points, centres))[0]
        for centres in initial_centres
    )


def reference_tree_proba(
    x: np.ndarray,
    y: np.ndarray,
    x_test: np.ndarray,
    depth: float,
    min_leaf: int = 1,
    min_split: int = 2,
):
    """Predict the probability of label 1 for `x_test` with a Gini decision tree that tries every threshold."""
    best_split = None
    if depth > 0 and len(y) >= min_split and 0 < y.sum() < len(y):
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature])
            values = x[order, feature]
            left_positives = np.cumsum(y[order])[:-1]
            left_counts = np.arange(1, len(y))
            purity = left_positives**2 / left_counts + (
                y.sum() - left_positives
            ) ** 2 / (len(y) - left_counts)
            purity[
                (values[1:] == values[:-1])
                | (np.minimum(left_counts, len(y) - left_counts) < min_leaf)
            ] = -1
            split_idx = purity.argmax()
            if purity[split_idx] >= 0 and (
                best_split is None or purity[split_idx] > best_split[0]
            ):
                best_split = (
                    purity[split_idx],
                    feature,
                    (values[split_idx] + values[split_idx + 1]) / 2,
                )
    probabilities = np.full(len(x_test), y.mean())
    if best_split:
        _, feature, threshold = best_split
        for compare in (np.less, np.greater_equal):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            probabilities[test_mask] = reference_tree_proba(
                x[train_mask],
                y[train_mask],
                x_test[test_mask],
                depth - 1,
                min_leaf,
                min_split,
            )
    return probabilities


def fit_reference_logistic(
    x: np.ndarray, y: np.ndarray, inverse_reg: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression and return the weights (intercept first) and the objective value."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        proba = sigmoid(design @ weights)
        gradient = inverse_reg * design.T @ (proba - y) + penalty @ weights
        weights -= 0.5 * np.linalg.solve(
            inverse_reg * (design.T * proba * (1 - proba)) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    margin = design @ weights
    return (
        weights,
        0.5 * weights @ penalty @ weights
        + inverse_reg * (np.logaddexp(0, margin) - y * margin).sum(),
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margin))
