"""Tests for incremental runs: rerunning into the same directory after the input grows must match a fresh run."""

import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from aquifold.cli import get_query_registry
from aquifold.runtime import create_local_table
from aquifold.sources.deliveries import find_undelivered_rows, unmerged_deliveries
from aquifold.streaming.files import FileIngest
from aquifold.streaming.replay import replay_files
from tests.support import collect_sorted_rows


def make_initial_snapshot(table):
    """Drop the first, last and some middle keys, so that new rows arrive before, after and between existing ones."""
    key_col = table["file_name" if "file_name" in table.column_names else 0]
    keys = pc.unique(key_col).sort()
    positions = np.arange(len(keys))
    return table.filter(
        pc.is_in(
            key_col, keys.filter((positions % 7 > 0) & (positions < 0.8 * len(keys)))
        )
    )


def test_merges_only_new_or_grown_ranges_and_raises_on_deleted_rows(spark):
    def get_pending_batches(ids, merged_batches):
        return list(
            unmerged_deliveries(
                create_local_table(spark, zip(ids), "id bigint"),
                "id",
                merged_batches,
                2,
            )
        )

    assert get_pending_batches([-1, 0, 2], ["start-3"]) == (
        initial_batches := ["-1_0_2", "1_2_1"]
    )
    assert (
        get_pending_batches([-1, 0, 2], initial_batches)
        == get_pending_batches([], [])
        == []
    )
    assert get_pending_batches([-5, -1, 0, 1, 2, 9], initial_batches) == [
        "-5_-2_1",
        "1_2_2",
        "6_9_1",
    ]
    with pytest.raises(ValueError, match="lost rows"):
        get_pending_batches([0, 2], initial_batches)


def test_delivers_new_duplicates_and_raises_on_modified_rows(spark):
    def get_new_rows(rows):
        source_df, delivered_df = (
            create_local_table(spark, data, "id bigint, a int")
            for data in (rows, [(1, 1), (2, None)])
        )
        return collect_sorted_rows(find_undelivered_rows(source_df, "id", delivered_df))

    assert get_new_rows([(1, 1), (2, None), (3, 3)]) == [(3, 3)]
    assert get_new_rows([(1, 1), (2, None), (2, None)]) == [(2, None)]
    with pytest.raises(ValueError, match="changed or gone"):
        get_new_rows([(1, 1), (2, 2)])


def test_replay_raises_when_landed_file_changes(spark, outputs):
    def replay(*texts):
        lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts, 1)]
        replay_files(
            FileIngest(outputs),
            create_local_table(
                spark, lines, "file_name string, line_no int, line_text string"
            ),
        )

    replay("header")
    with pytest.raises(ValueError, match="a.csv has changed"):
        replay("header", "A;1;2;3")
