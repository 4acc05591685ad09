"""Tests that salted joins, small index cells and lost shuffle files do not change query results."""

import pytest

from aquifold.cli import get_query_registry
from tests.support import assert_rows_equal

QUERY_NAMES = [
    "basin_scarcity_label",
    "kmeans_assign",
    "basin_elbow_clustering",
    "basin_silhouette_scores",
    "approx_silhouette_score",
    "crisis_transitions",
    "distinct_entities",
    "measure_medians",
    "stratified_folds",
    "minority_oversample",
    "knn_classify",
    "tree_classify",
    "fact_total_usage",
    "prediction_export",
    "candidate_costs",
    "bound_sweep",
    "custom_constraint_allocation",
    "allocation_run",
    "bounded_allocation",
    "plan_regret",
    "allocation_by_scarcity",
    "network_fill_missing",
    "case_log_likelihood",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_large_table_code_paths_return_same_rows(spark, tiny, request, name):
    query = get_query_registry()[name]
    expected = query(spark, tiny).collect()
    request.getfixturevalue("as_if_large")
    result_df = query(spark, tiny)
    assert_rows_equal(result_df, expected)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)
