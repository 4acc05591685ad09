"""Tests for joins, row numbering and medians on data with skewed keys or values."""

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aquifold.operators import joins, ordering
from aquifold.operators.joins import lookup_join, measure_table_bytes
from aquifold.operators.medians import (
    exact_median,
    exact_medians,
    with_group_scarcity_label,
    with_scarcity_label,
)
from aquifold.operators.ranks import values_at_ranks
from aquifold.runtime import create_local_table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 41)
    value = F.when(F.col("id") % 5 > 0, F.xxhash64("id") % 9)
    return spark.range(4000).select(
        F.col("id").alias("row_id"), key.alias("key"), value.alias("value")
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join_and_reduces_skew(
    spark, skewed, as_if_large, how
):
    df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    lookup_df = spark.range(30).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("payload")
    )
    salted_df = lookup_join(df, lookup_df, "key", "row_id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert (
        max_partition_fraction(salted_df)
        < 0.4
        < max_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("text")
    )
    assert 10_000 < measure_table_bytes(lookup_df) < 11_000
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(skewed, lookup_df, "key", "row_id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, lookup_df, "key", "row_id")
    )


@pytest.mark.parametrize("broadcast_runs", [0, 1000])
def test_with_position_and_with_previous_match_window_functions(
    skewed, many_slices, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_RUNS", broadcast_runs)
    order_by = [F.desc("value"), "row_id"]
    window = Window.partitionBy("key")
    numbered_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy(*order_by)) - 1,
        F.count("*").over(window),
    )
    assert collect_sorted_rows(
        ordering.with_position(skewed, order_by, ["key"])
    ) == collect_sorted_rows(numbered_df)
    lagged_df = skewed.select("*", F.lag("value").over(window.orderBy("row_id")))
    assert collect_sorted_rows(
        ordering.with_previous(skewed, "value", ["row_id"], ["key"])
    ) == collect_sorted_rows(lagged_df)


def test_with_position_on_presorted_input_gives_same_result_without_skew(
    skewed, many_slices
):
    presorted_df = ordering.with_previous(
        skewed, F.col("value") > 0, ["row_id"], ["key"]
    ).filter("previous")
    numbered_df = ordering.with_position(
        presorted_df, ["row_id"], ["key"], in_order=True
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        ordering.with_position(presorted_df, ["row_id"], ["key"])
    )
    assert max_partition_fraction(numbered_df) < 0.25


def test_with_position_spreads_hot_key_across_partitions(skewed, many_slices):
    assert (
        max_partition_fraction(ordering.with_position(skewed, ["row_id"], ["key"]))
        < 0.25
    )


def test_ordering_handles_ungrouped_and_empty_input(skewed, many_slices):
    assert (
        ordering.with_position(skewed, ["row_id"])
        .filter("position != row_id OR group_size != 4000")
        .isEmpty()
    )
    assert ordering.with_position(skewed.limit(0), ["row_id"]).isEmpty()
    assert ordering.with_position(skewed.limit(0), ["row_id"], ["key"]).isEmpty()
    assert ordering.with_previous(
        skewed.limit(0), "value", ["row_id"], ["key"]
    ).isEmpty()


def test_exact_medians_handle_edge_case_distributions(spark):
    rng = random.Random(5)
    columns = {
        "anything": [rng.randrange(-(2**63), 2**63) for _ in range(3000)],
        "crowded": [
            2**62 + rng.randrange(10**5) * rng.randrange(10**5) for _ in range(3001)
        ],
        "adjacent": [-(2**62) - offset for offset in range(3000)],
        "two_ends": [-(2**63), 2**63 - 1] * 100,
        "copies": [5] * 2000 + list(range(-500, 500)),
        "single": [-3],
        "empty": [],
    }
    rows = [
        [values[i] if i < len(values) else None for values in columns.values()]
        for i in range(3001)
    ]
    medians = exact_medians(
        create_local_table(
            spark, rows, ", ".join(f"{name} bigint" for name in columns)
        ),
        list(columns),
    )
    assert medians.pop("empty").value is None
    for name, median in medians.items():
        values = columns[name]
        assert (median.count, median.minimum, median.maximum) == (
            len(values),
            min(values),
            max(values),
        )
        assert Fraction(median.lower + median.upper, 2) == statistics.median(
            map(Fraction, values)
        )


def test_values_at_ranks_match_sorted_values_per_group(skewed):
    df = skewed.withColumn("value", F.xxhash64(F.col("row_id") % 1500))
    sorted_values = dict(
        df.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    )
    actual = values_at_ranks(
        df,
        "key",
        "value",
        lambda counts: {key: range(0, n, 7) for key, n in counts.items()},
    )
    expected = {key: values[::7] for key, values in sorted_values.items()}
    assert {key: ranked.values for key, ranked in actual.items()} == expected


def test_exact_median_rejects_non_integer_column(spark):
    with pytest.raises(TypeError):
        exact_median(create_local_table(spark, [(0.5,)], "x double"), "x")


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        ([1, 2, 2, 3, None], [1, 0, 0, 0, None]),
        ([-2, -1], [1, 0]),
        ([2**62, 2**62 + 1], [1, 0]),
        ([None, None], [None, None]),
    ],
)
def test_scarcity_label_flags_values_strictly_below_median(spark, values, labels):
    df = create_local_table(
        spark, enumerate(values), "row_id bigint, per_capita bigint"
    )
    assert [row[-1] for row in collect_sorted_rows(with_scarcity_label(df))] == labels
    assert [
        row[-1]
        for row in collect_sorted_rows(
            with_group_scarcity_label(df.withColumn("basin", F.lit(1)), "basin")
        )
    ] == labels


def test_group_medians_match_builtin_median(skewed, many_slices):
    df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    median = F.when(
        F.col("key").isNotNull(), F.median("value").over(Window.partitionBy("key"))
    )
    expected_df = df.select("*", median, (F.col("value") < median).cast("int"))
    assert collect_sorted_rows(
        with_group_scarcity_label(df, "key", "value")
    ) == collect_sorted_rows(expected_df)
