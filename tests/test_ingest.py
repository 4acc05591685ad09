"""Tests for ingesting CSV lines and reports and upserting into stored tables. All names and figures are fictional."""

from datetime import UTC, datetime

import pytest
from aquifold.plans.upserts import ResourceSnapshot, UsageTotals
from aquifold.runtime import create_local_table
from aquifold.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, collect_sorted_rows

CSV_LINES = [
    "Arvia;2.000.000.000;2.740;2.000.000",
    '"Borea; ""North""";"36.500.000";100; 1.000.000 ;extra',
    "Côte d''Est;73.000.000;400.000;500.000",
    ";700.000.000.000;1.598;1.200.000.000",
    # The remaining lines are intentionally malformed.
    "",
    '"Short;1;2";1.000',
    "Text;n/a;2;x",
    "Empty;1.000;;3",
    "Cut;1;2;",
]


def utc_day(day):
    return datetime(2025, 1, day, tzinfo=UTC)


def report(report_id, entity, annual, reported_day):
    return (
        report_id,
        entity,
        annual,
        "2.000",
        "3",
        reported_day and utc_day(reported_day),
        utc_day(28),
    )


@pytest.fixture
def lines(spark):
    return create_local_table(
        spark, enumerate(CSV_LINES), "row_id bigint, line_text string"
    )


@pytest.mark.parametrize("order", [["first", "second"], ["second", "first", "second"]])
def test_snapshot_merge_is_order_independent_and_idempotent(spark, outputs, order):
    initial_rows = [
        (2, "A", 20, 20, 20),
        (1, "A", 10, 10, 10),
        (3, "B", None, 5, 5),
        (4, "B", 6, 6, 6),
        (5, None, 1, 1, 1),
    ]
    null_entity_report = report(16, None, "6", 1)
    batches = {
        "first": [
            report(10, "A", "1", 5),
            report(11, "a", "2", None),
            report(12, "B", "n/a", 9),
            null_entity_report,
        ],
        "second": [
            report(13, "A", "3", 5),
            report(14, "A", "4", 4),
            report(15, "A", "5", None),
        ],
    }
    snapshot = ResourceSnapshot(outputs)
    schema = "row_id long, entity string, annual long, per_capita long, population long"
    snapshot.start(create_local_table(spark, initial_rows, schema))
    for name in order:
        ResourceSnapshot(outputs).merge(
            name, create_local_table(spark, batches[name] * 2, SCHEMAS["water_reports"])
        )
    assert_rows_equal(
        snapshot.read(),
        [
            ("A", 3, 2, 3, 13, "updated"),
            ("B", None, 5, 5, None, "kept"),
            ("a", 2, 2, 3, 11, "inserted"),
        ],
    )
    quarantined_df = snapshot.quarantined().select("report_id", "annual", "bad_fields")
    assert_rows_equal(quarantined_df, [(12, "n/a", "annual"), (16, "6", "entity")])


def test_totals_apply_newer_facts_and_ignore_stale_late_arrivals(spark, outputs):
    def make_facts_df(*rows):
        return create_local_table(spark, rows, SCHEMAS["water_facts"])

    wrong_case_fact = (3, "B", "Annual", 1, utc_day(1))
    batches = {
        "1": make_facts_df(
            (1, "A", "annual", 5, utc_day(2)),
            (2, "A", "per_capita", 2**62, utc_day(2)),
            wrong_case_fact,
        )
    }
    totals = UsageTotals(outputs)
    totals.refresh(batches)
    assert collect_sorted_rows(totals.read()) == [("A", 5, 2**62, None, None)]
    stale_fact = (5, "A", "annual", 9, utc_day(1))
    null_fact = (6, "A", "annual", None, utc_day(9))
    batches["2"] = make_facts_df(
        (4, "A", "population", 8, utc_day(1)), stale_fact, null_fact
    )
    totals.refresh(batches)
    assert collect_sorted_rows(totals.read()) == [("A", 5, 2**62, 8, 5 + 2**65)]
    totals.refresh({"3": make_facts_df((7, "A", "annual", 6, utc_day(2)))})
    assert collect_sorted_rows(totals.read()) == [("A", 6, 2**62, 8, 6 + 2**65)]
