"""Tests that compare query results on small synthetic inputs with hand-computed values."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from aquifold.queries import allocation, evaluation, networks, preparation, rules
from aquifold.runtime import create_local_table
from aquifold.sources.tables import SCHEMAS, table_path
from tests.support import assert_rows_equal, to_sorted_pandas


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes an input table, with omitted columns set to null, and returns the data directory."""

    def write_table(table_name: str, columns: str, rows) -> str:
        schema_columns = StructType.fromDDL(SCHEMAS[table_name]).names
        padded_rows = [
            list(map(dict(zip(columns.split(), row, strict=True)).get, schema_columns))
            for row in rows
        ]
        create_local_table(spark, padded_rows, SCHEMAS[table_name]).write.parquet(
            table_path(str(tmp_path), table_name)
        )
        return str(tmp_path)

    return write_table


def test_table_profile_and_preview(spark, given):
    non_null_values = ("", 1, 2, 3, 4, 5, 6, 0)
    rows = [(row_id, *non_null_values) for row_id in (90, 7, 8, 6)]
    rows += [(1, "A", None, 2, 3, 4, 5, 6, 1), (2, "A", 1, 2, 3, 4, 5, 6, None)]
    rows += [(row_id, None, 7, 8, 9, None, None, None, 1) for row_id in (3, 4)]
    columns = "row_id entity annual per_capita population capacity basin_id peer_group shortage"
    data_dir = given("water_use", columns, rows)
    null_counts = zip(columns.split(), (0, 2, 1, 0, 0, 2, 2, 2, 1))
    expected_profile = [
        (name, position, name != "entity", count, 8, 9, 4)
        for position, (name, count) in enumerate(null_counts, 1)
    ]
    assert_rows_equal(preparation.table_profile(spark, data_dir), expected_profile)
    expected_preview = [
        (3, 7, 8, 9, 1),
        (4, 7, 8, 9, 1),
        (6, 1, 2, 3, 0),
        (7, 1, 2, 3, 0),
        (8, 1, 2, 3, 0),
    ]
    assert_rows_equal(preparation.table_preview(spark, data_dir), expected_preview)


def test_distinct_entities(spark, given):
    rows = [(9, "A"), (5, "a"), (5, "a"), (1, None), (7, ""), (3, "A"), (8, "A ")]
    result_df = preparation.distinct_entities(
        spark, given("water_reports", "report_id entity", rows)
    )
    assert_rows_equal(
        result_df, [("A", 3, 1, 2), ("a", 5, 2, 1), ("", 7, 3, 1), ("A ", 8, 4, 1)]
    )


def test_approx_median_preserves_18_digit_precision(spark, given):
    min_value = 123_456_789_012_345_677
    received_at = datetime(2025, 3, 9, tzinfo=UTC)
    rows = [
        (report_id, str(min_value + 2 * report_id), received_at)
        for report_id in range(30_001)
    ]
    result_df = preparation.approx_measure_medians(
        spark, given("water_reports", "report_id annual received_at", rows)
    )
    estimates = to_sorted_pandas(result_df, "period")["median_estimate"].to_dict()
    assert list(estimates) == ["2025-03", "all"]
    assert all(
        estimate in range(min_value + 2 * 14_970, min_value + 2 * 15_031, 2)
        for estimate in estimates.values()
    )


@pytest.fixture
def scenarios(given):
    rows = [(1, Decimal("1.00"), 14), (2, Decimal("1.25"), 13)]
    return given("demand_scenarios", "scenario_id factor crisis_threshold", rows)


def test_demand_forecast(spark, given, scenarios):
    rows = [(1, 10, 2, 3), (2, 10, None, 3), (3, 4, -1, 12), (4, 4, 2**62, 8)]
    given("water_use", "row_id annual per_capita population", rows)
    expected = [(1, 1, 16, 16.0), (1, 2, 16, 20.0), (3, 1, -8, -8.0), (3, 2, -8, -10.0)]
    expected += [(4, 1, 2**65 + 4, 2.0**65), (4, 2, 2**65 + 4, 1.25 * 2**65)]
    assert_rows_equal(rules.demand_forecast(spark, scenarios), expected)


def test_crisis_alerts(spark, given):
    # The first entity has totals of 100,000,000 and 100,000,001; B has only the latter. C is missing per_capita.
    amounts = {"annual": 99_999_995, "per_capita": 2, "population": 3}
    rows = [
        (entity, *fact) for entity in (" d''Or %s", "B") for fact in amounts.items()
    ]
    rows += [
        (" d''Or %s", "annual", 99_999_994),
        ("C", "annual", 1),
        ("C", "population", 1),
    ]
    result_df = rules.crisis_alerts(
        spark, given("water_facts", "entity fact_name amount", rows)
    )
    assert_rows_equal(
        result_df,
        [
            (
                " d''Or %s",
                100_000_000,
                "Water crisis in  d''Or %s. Start emergency actions!",
            )
        ],
    )


def test_model_comparison(spark, given):
    rows = [
        (1, "m", 1, 1),
        (1, "m", 1, 1),
        (2, "m", 0, 1),
        (3, "M", 1, 1),
        (4, "M", 1, 2),
        (5, "z", 0, 0),
    ]
    rows += [(6, "z", None, 1), (7, "unknown", None, 0)]
    data_dir = given(
        "shortage_forecasts", "forecast_id model_name actual predicted", rows
    )
    expected = {
        "accuracy": [("m", 0.5, 2, 1.0), ("M", 0.5, 2, 1.0), ("z", 1.0, 1, 1.0)],
        "precision": [("m", 0.5, 2, 1.0), ("M", 1.0, 1, 1.0), ("z", 0.0, 3, 1.0)],
        "recall": [("m", 1.0, 1, 1.0), ("M", 0.5, 2, 1.0), ("z", 0.0, 3, 1.0)],
        "f1": [("m", 2 / 3, 1, 2 / 3), ("M", 2 / 3, 1, 2 / 3), ("z", 0.0, 3, 2 / 3)],
    }
    assert_rows_equal(
        evaluation.model_comparison(spark, data_dir),
        [(metric, *row) for metric in expected for row in expected[metric]],
    )


@pytest.fixture
def requests(given):
    """Write allocation requests and return the data directory.

    The optimal (use, supply, cost) for requests 1-4 is (5, 5, 0), (2, 3, 15), infeasible, and (1, 1, 2).
    The last is one of two assignments with equal cost.
    """
    columns = "request_id entity use_domain supply_domain min_use overuse_weight underuse_weight"
    rows = [
        (1, "A", *[None] * 5),
        (2, "B", [6, 2, 2, None], [3], None, None, None),
        (3, "A", [], [1], 1, 1, 1),
    ]
    return given(
        "allocation_requests",
        columns,
        [*rows, (4, None, [2, 1], [1], 3, 1, 1), (5, "C", *[None] * 5)],
    )


def test_assignment_cost_with_explicit_and_default_parameters(spark, given, requests):
    rows = [
        (1, 1, 7, 4),
        (2, 99, 3, 1),
        (3, None, 2, None),
        (4, 1, None, 3),
        (5, 4, 2, 1),
    ]
    given("allocation_proposals", "proposal_id request_id use_units supply_units", rows)
    expected = [
        (1, 60, 0, 60, 2),
        (2, 40, 10, 50, 2),
        (3, 0, 15, 15, 1),
        (4, 0, 0, 0, 0),
        (5, 1, 1, 2, 2),
    ]
    assert_rows_equal(allocation.assignment_cost(spark, requests), expected)


def test_plan_consistency_and_regret(spark, given, requests):
    proposals = [(1, 1, 5, 9), (1, 1, 4, 4), (1, 1, 4, 4), (1, 2, None, 3)]
    proposals += [
        (2, 2, 6, 3),
        (2, 3, 1, 1),
        (2, 1, 11, 10),
        (2, 4, 2, 1),
        (3, 99, 50, 60),
        (3, None, None, None),
    ]
    given(
        "allocation_proposals",
        "proposal_id plan_id request_id use_units supply_units",
        zip(range(10), *zip(*proposals)),
    )
    expected_consistency = [(1, 4, 0, 0, True), (2, 4, 3, 2, False), (3, 2, 0, 0, True)]
    assert_rows_equal(
        allocation.plan_consistency(spark, requests), expected_consistency
    )
    expected_regret = [
        (1, 4, 3, 10, 0, 10, 1),
        (2, 4, 2, 62, 17, 45, 1),
        (3, 2, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(allocation.plan_regret(spark, requests), expected_regret)


def test_allocation_by_scarcity(spark, given, requests):
    # B equals the median of 20, so it is not scarce. A is labeled from its row with the lowest row_id.
    given(
        "water_use",
        "row_id entity per_capita",
        [(2, "A", 90), (1, "A", 10), (3, "B", 20), (4, "C", None)],
    )
    expected = [
        ("scarce", 1, 5, 5, 0, 0),
        ("sufficient", 1, 2, 3, 15, 1),
        ("unknown", 2, 6, 6, 2, 1),
    ]
    assert_rows_equal(allocation.allocation_by_scarcity(spark, requests), expected)


def test_case_log_likelihood_and_network_classifier_eval(spark, given):
    # P(rain = 0) is 2/3, irrigation equals rain, and P(shortage) is 3/4 without rain and 1/2 with it.
    nodes = "annual per_capita population rain irrigation shortage"
    responses = [(0, 0, 1)] * 3 + [(0, 0, 0), (1, 1, 0), (1, 1, 1), (1, 0, None)]
    given(
        "band_surveys",
        f"survey_id {nodes}",
        [
            (survey_id, 0, 0, 0, *response)
            for survey_id, response in enumerate(responses)
        ],
    )
    cases = [(0, 0, 0, 0, 0, 1)] * 2 + [
        (0, 0, 0, 1, 1, 1),
        (0, 0, 0, 1, 0, 0),
        (9, 0, 0, 0, 0, 0),
    ]
    cases += [(*[None] * 5, 0), (0, 0, 0, 0, 0, None)]
    data_dir = given(
        "evidence_cases",
        f"case_id {nodes}",
        [(case_id, *case) for case_id, case in enumerate(cases)],
    )

    expected_scored = [
        (0, "ok", math.log(1 / 2)),
        (1, "ok", math.log(1 / 2)),
        (2, "ok", math.log(1 / 6)),
    ]
    expected_unscored = [(3, "impossible", None), (4, "unseen_state", None)]
    assert_rows_equal(
        networks.case_log_likelihood(spark, data_dir),
        expected_scored + expected_unscored,
    )
    expected_metrics = [
        (5, 5, 3, 2, 2 / 3, (1 / 16 + 1 / 16 + 1 / 4) / 3),
        (0, 1, 1, 0, 0.0, 4 / 9),
    ]
    assert_rows_equal(
        networks.network_classifier_eval(spark, data_dir), expected_metrics
    )


def test_report_scoring_uses_saved_bins(spark, given):
    # The per_capita bin width is 10. Only the rows in bin 0, a third of the total, are below the median of 60.
    given(
        "water_use",
        "row_id annual per_capita population",
        [(row_id, 5, 60 * (row_id % 3), 7) for row_id in range(30)],
    )
    reports = [
        (1, "1.000", "9.000", "7"),
        (1, "1.000", "9.000", "7"),
        (2, None, "1.200", "x"),
        (3, "5", "10", None),
    ]
    reports += [(4, "n/a", None, ""), (5, None, "-3", None)]
    data_dir = given("water_reports", "report_id annual per_capita population", reports)
    expected = [
        (1, 0, 0, 0, "ok", 1.0),
        (2, None, 11, None, "ok", 0.0),
        (3, 0, 1, None, "unseen_state", None),
    ]
    expected += [(4, None, None, None, "ok", 1 / 3), (5, None, 0, None, "ok", 1.0)]
    assert_rows_equal(networks.network_report_scoring(spark, data_dir), expected)
