"""Tests that fully grown trees and forests are exact, independent of where they are trained, and free of holdout leakage."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aquifold.columns import FEATURES
from aquifold.queries import classification
from tests.support import to_sorted_pandas, resources

UNLIMITED_DEPTH = {"max_depth": None}


def reference_tree_nodes(rows, min_split, min_leaf=1, path=""):
    """Yield the nodes of a decision tree fitted to (annual, population, label) rows using exact arithmetic."""
    positives = sum(row[2] for row in rows)
    candidates = []
    for feature_index in range(2) if 0 < positives < len(rows) >= min_split else ():
        sorted_rows = sorted(rows, key=lambda row: row[feature_index])
        for left_count, left_positives in enumerate(
            accumulate(row[2] for row in sorted_rows[:-1]), 1
        ):
            low = sorted_rows[left_count - 1][feature_index]
            high = sorted_rows[left_count][feature_index]
            if low < high and min(left_count, len(rows) - left_count) >= min_leaf:
                purity = Fraction(left_positives**2, left_count) + Fraction(
                    (positives - left_positives) ** 2, len(rows) - left_count
                )
                candidates.append((-purity, feature_index, (low + high) // 2))
    _, feature_index, threshold = min(candidates, default=(0, None, None))
    yield min_split, path, len(rows), positives, (
        FEATURES[feature_index] if candidates else None
    ), threshold, int(2 * positives > len(rows))
    if candidates:
        yield from reference_tree_nodes(
            [row for row in rows if row[feature_index] <= threshold],
            min_split,
            min_leaf,
            path + "L",
        )
        yield from reference_tree_nodes(
            [row for row in rows if row[feature_index] > threshold],
            min_split,
            min_leaf,
            path + "R",
        )


def make_narrow_margin_df(spark, num_rows):
    """Generate rows so close to a diagonal decision boundary that only a very deep tree can separate them."""
    population = F.exp(13 + 2 * F.randn(1))
    per_capita = 990 + 20 * F.rand(2)
    random_df = spark.range(num_rows, numPartitions=8).withColumns(
        {"population": population, "per_capita": per_capita}
    )
    return random_df.selectExpr(
        "id AS row_id",
        "0.365 * per_capita * population AS annual",
        "population",
        "int(per_capita < 1000) AS label",
    )


def make_noisy_df(spark, num_rows):
    """Generate heavy-tailed rows with a noisy nonlinear decision boundary. A third have identical feature values."""
    random_df = spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS row_id", "randn(1) AS x", "randn(2) AS y"
    )
    feature_exprs = (
        f"if(row_id % 3 = 0, 5e5, floor(exp(13 + 2 * {axis}))) AS {name}"
        for axis, name in zip("xy", FEATURES)
    )
    return random_df.selectExpr(
        "row_id", *feature_exprs, "int(x + randn(3) / 2 > y * y - 1) AS label"
    )


def test_fully_grown_forests_have_near_zero_training_error(spark, small):
    scores = to_sorted_pandas(
        classification.full_forest_scores(spark, small),
        ["min_split", "split_name", "row_id"],
    )
    error_rate = (scores["predicted"] != scores["actual"]).groupby(level=[0, 1]).mean()
    total_abs_error = (
        (scores["probability"] - scores["actual"]).abs().groupby(level=[1, 0]).sum()
    )
    assert (
        len(scores) == 3 * len(resources(small))
        and error_rate[2, "train"] < 0.001
        and error_rate.max() < 0.08
    )
    assert total_abs_error["train"].is_monotonic_increasing
