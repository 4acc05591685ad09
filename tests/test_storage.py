"""Tests for the checkpoint directory, versioned outputs, incremental tables and direct file reads."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aquifold.queries import evaluation
from aquifold.runtime import (
    CHECKPOINT_DIR_KEY,
    collect_at_most,
    create_local_table,
    scratch_path,
    get_checkpoint_dir,
)
from aquifold.sources import shelves
from aquifold.sources.deliveries import split_by_arrival
from aquifold.sources.incremental import IncrementalTable
from tests.support import get_physical_plan, collect_sorted_rows


def make_failing_df(spark):
    return spark.range(3).select(
        F.lit("a").alias("key"), F.raise_error("stopped").cast("long").alias("n")
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_scratch_files_and_checkpoints_use_configured_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert scratch_path(session, "work").startswith(
        "hdfs:///shared/work-"
    ) and checkpoint_dirs == ["hdfs:///shared/"]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")


def test_write_replaces_output_only_on_success(spark, outputs):
    assert not outputs.has("result")
    outputs.write("result", spark.range(3))
    outputs.write("result", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        outputs.write("result", make_failing_df(spark))
    assert collect_sorted_rows(outputs.read("result")) == [(0,), (1,)]
    assert collect_sorted_rows(outputs.write("result", spark.range(1))) == [(0,)]


def test_write_preserves_unrelated_files(spark, outputs):
    unrelated_file = Path(outputs.path("result")) / "note.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    outputs.write("result", spark.range(1))
    assert unrelated_file.read_text() == "kept"


def test_write_csv_preserves_special_partition_values_nulls_and_duplicates(
    spark, outputs
):
    model_names = [
        "pilot 7/b",
        "Model",
        "model",
        "007",
        "1.50",
        "a=b%20c",
        "",
        " padded ",
        "é水",
        "_hidden",
        "*",
    ]
    rows = [(name, value, 1) for name in model_names for value in (None, 5, 5)]
    df = create_local_table(
        spark, rows, "model_name string, annual bigint, predicted int"
    )
    assert collect_sorted_rows(
        outputs.write_csv("export", df, "model_name")
    ) == collect_sorted_rows(df)
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(outputs.path("export")).glob("*/*.csv")
    }
    assert headers == {"annual,predicted"}


def test_plain_csv_reader_sees_only_latest_export(spark, tiny, outputs):
    first_count, second_count = (
        evaluation.prediction_export(spark, tiny, outputs.root).count()
        for _ in range(2)
    )
    assert (
        spark.read.csv(
            outputs.path("predictions"), header=True, recursiveFileLookup=True
        ).count()
        == first_count
        == second_count
    )


def test_publish_preserves_output_on_failure_and_rejects_unmanaged_directory(
    spark, outputs
):
    outputs.publish("table", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        outputs.publish("table", make_failing_df(spark))
    assert collect_sorted_rows(spark.read.parquet(outputs.path("table"))) == [
        (0,),
        (1,),
    ]
    Path(outputs.path("foreign")).mkdir()
    with pytest.raises(FileExistsError):
        outputs.publish("foreign", spark.range(2))


def test_loads_are_idempotent_across_snapshots(spark, outputs):
    table = IncrementalTable(
        spark,
        outputs.path("sums"),
        "key string, n bigint",
        add_up,
        loads_per_snapshot=2,
    )
    assert table.read().count() == 0
    for load_id in [1, 2, 1, 3, 4, 2, 5, 5]:
        table.apply(
            load_id,
            create_local_table(
                spark, [("all", load_id), (f"only {load_id}", 1)], table.schema
            ),
        )
    assert collect_sorted_rows(table.read()) == [
        ("all", 15),
        *[(f"only {load_id}", 1) for load_id in range(1, 6)],
    ]
    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) <= 2
    assert collect_sorted_rows(table.read(before=3)) == [
        ("all", 3),
        ("only 1", 1),
        ("only 2", 1),
    ]
    assert collect_sorted_rows(table.read_load(3)) == [("all", 3), ("only 3", 1)]


def test_key_filter_and_semi_join_are_pushed_below_load_aggregation(spark, outputs):
    table = IncrementalTable(
        spark, outputs.path("sums"), "key string, n bigint", add_up
    )
    rows = create_local_table(spark, [("a", 1), ("b", 2)], table.schema)
    for load_id in (1, 2):
        table.apply(load_id, rows)
    plan = get_physical_plan(
        table.read().filter("key > 'a'").join(rows, "key", "left_semi")
    )
    assert "GreaterThan(key,a)" in plan and plan.index("LeftSemi") > plan.rindex(
        "HashAggregate"
    )


def test_uncommitted_load_is_ignored_and_can_be_retried(spark, outputs):
    table = IncrementalTable(
        spark, outputs.path("sums"), "key string, n bigint", add_up
    )
    load_df = create_local_table(spark, [("a", 1)], table.schema)
    table.apply("first", load_df)
    with pytest.raises(Exception, match="stopped"):
        table.apply("second", make_failing_df(spark))
    load_df.write.parquet(f"{table.path}/000000007-load-second")
    assert collect_sorted_rows(table.read()) == [("a", 1)] and not table.has("second")
    table.apply("second", load_df)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_apply_rejects_path_traversal_in_load_name(spark, outputs):
    with pytest.raises(ValueError, match="name"):
        IncrementalTable(spark, outputs.path("log"), "id bigint").apply(
            "../elsewhere", spark.range(1)
        )


@pytest.mark.parametrize("ids", [[], [7], [-(2**63), 0, 2**63 - 1], list(range(10))])
def test_split_by_arrival_assigns_each_row_to_exactly_one_batch(spark, ids):
    batches = split_by_arrival(
        create_local_table(spark, [(row_id,) for row_id in ids], "id bigint"), "id", 3
    )
    assert [
        row[0] for batch_df in batches.values() for row in collect_sorted_rows(batch_df)
    ] == ids


def test_range_index_skips_data_outside_requested_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        shelves, "scratch_path", lambda spark, purpose: f"{tmp_path}/50% of a {purpose}"
    )
    monkeypatch.setattr(shelves, "ROW_GROUP_BYTES", 2000)
    df, range_index = shelves.write_with_range_index(
        spark.range(-(2**62), 4000 - 2**62, numPartitions=4), ["id"]
    )
    # Corrupt the last file so that the read fails unless it is skipped.
    sorted(tmp_path.glob("*/part-*"))[-1].write_bytes(b"made-up damage")
    batches = list(range_index.read({"id": (500 - 2**62, 2000 - 2**62)}))
    assert [
        value + 2**62 for batch in batches for value in batch["id"].to_pylist()
    ] == list(range(500, 2001))
    assert max(map(len, batches)) < 500 and df.columns == ["id"]


def test_tasks_can_read_is_false_for_jvm_only_filesystem(spark, monkeypatch):
    monkeypatch.setattr(shelves, "_readable_folders", {})
    monkeypatch.setattr(
        shelves.files, "qualified", lambda spark, path: f"viewless://cluster{path}"
    )
    assert not shelves.tasks_can_read(spark)
