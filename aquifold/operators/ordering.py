"""Skew-resistant row numbering and lag within groups of any size.

A window function sends a whole group to one task. Here the rows are range-partitioned by group and order instead, so
a large group spans many partitions (identified by `_slice`), and only a summary of each is passed on to the next.
Group columns must not be null, and the sort order must have no ties between distinct rows.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import nested_literal
from aquifold.runtime import (
    try_as_local_table,
    computed,
    pin,
    schema_ddl,
    choose_partition_count,
)

MAX_BROADCAST_RUNS = 20_000


def _materialize_partitions(sorted_df: DataFrame) -> DataFrame:
    """Add partition and row ids and materialize, because Spark resamples the range bounds on every execution."""
    return pin(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[Column | str], count: int | None = None
) -> DataFrame:
    """Range-partition and sort by `keys`.

    Without a partition `count`, Spark coalesces partitions by compressed size, regardless of their row counts.
    """
    partitioned = (
        df.repartitionByRange(count, *keys) if count else df.repartitionByRange(*keys)
    )
    return _materialize_partitions(partitioned.sortWithinPartitions(*keys))


def _add_global_offsets(slices: DataFrame) -> DataFrame:
    partition_stats = sorted(
        slices.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, row_count, first_serial in partition_stats:
        offsets[partition_id], total_rows = (
            total_rows - first_serial,
            total_rows + row_count,
        )
    offset = nested_literal(offsets, "array<bigint>")[F.col("_slice")]
    return slices.withColumns(
        {"_offset": offset, "group_size": F.lit(total_rows).cast("long")}
    )


def _add_group_offsets(
    slices: DataFrame, group: Sequence[str], only: DataFrame | None = None
) -> DataFrame:
    """Add `_offset` and `group_size` to each row. If `only` is given, return just the groups that it lists.

    Offsets are computed per run (a group's rows within one partition), so neither the window nor the join has hot keys.
    """
    selected = slices if only is None else slices.join(only, list(group), "left_semi")
    runs = selected.groupBy(*group, "_slice").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    group_window = Window.partitionBy(*group)
    offsets = runs.select(
        *group,
        "_slice",
        (F.sum("rows").over(group_window.orderBy("_slice")) - F.col("last") - 1).alias(
            "_offset"
        ),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    local_offsets = try_as_local_table(offsets, MAX_BROADCAST_RUNS)
    return slices.join(
        offsets if local_offsets is None else F.broadcast(local_offsets),
        [*group, "_slice"],
    )


def _add_high_cardinality_offsets(slices: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add `_offset` and `group_size` when there are many groups.

    Only a group that starts a partition can span several and need per-run offsets. The rest are small enough for a
    window.
    """
    first_rows = slices.groupBy("_slice").agg(
        F.min_by(F.struct(*group), "_serial").alias("_first")
    )
    boundary_groups = F.broadcast(computed(first_rows.select("_first.*")))
    group_window = Window.partitionBy(*group)
    offset_columns = {
        "_offset": -F.min("_serial").over(group_window),
        "group_size": F.count("*").over(group_window),
    }
    interior_rows = slices.join(boundary_groups, list(group), "left_anti").withColumns(
        offset_columns
    )
    return _add_group_offsets(slices, group, only=boundary_groups).unionByName(
        interior_rows
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Add `position`, the zero-based row number within the group, and `group_size`.

    Set `in_order` to skip the sort if rows are already sorted within and across partitions, as after `with_previous`.
    """
    if in_order:
        partitioned = _materialize_partitions(df)
        add_offsets = _add_high_cardinality_offsets
    else:
        partitioned = _range_partition_and_sort(df, [*group, *order])
        add_offsets = _add_group_offsets
    with_offsets = (
        add_offsets(partitioned, group) if group else _add_global_offsets(partitioned)
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "group_size",
    )


def _lag_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shift the last column down by one row within a partition. `lag` would need another shuffle and sort."""
    previous_value = None
    for batch in batches:
        if batch.num_rows:
            last_idx = batch.num_columns - 1
            values = batch.columns[-1]
            shifted = pa.concat_arrays(
                [
                    (
                        pa.nulls(1, values.type)
                        if previous_value is None
                        else previous_value
                    ),
                    values[:-1],
                ]
            )
            previous_value = values[-1:]
            yield batch.set_column(last_idx, batch.schema.names[last_idx], shifted)


def with_previous(
    df: DataFrame,
    column: Column | str,
    order: Sequence[Column | str],
    group: Sequence[str],
) -> DataFrame:
    """Add `previous`, the value of `column` in the preceding row of the group; null in a group's first row.

    The result is sorted by group and order, within and across partitions.
    """
    value = F.col(column) if isinstance(column, str) else column
    partitioned = _range_partition_and_sort(
        df, [*group, *order], choose_partition_count(df.sparkSession)
    ).withColumn("_value", value)
    row = F.struct(*group, "_value").cast(
        partitioned.select(*group, "_value").schema.toNullable()
    )
    last_rows = partitioned.groupBy("_slice").agg(
        F.max_by(row, "_serial").alias("_handed_on")
    )
    tails = last_rows.toArrow().sort_by("_slice")
    # Map each partition to the last row of the preceding partition.
    carryover = df.sparkSession.createDataFrame(
        tails[:-1].set_column(0, "_slice", tails["_slice"][1:]), last_rows.schema
    )

    lag_input = partitioned.select(*df.columns, "_slice", row.alias("_before"))
    shifted = lag_input.mapInArrow(_lag_within_partition, schema_ddl(lag_input)).join(
        F.broadcast(carryover), "_slice", "left"
    )
    previous_row = F.coalesce("_before", "_handed_on")
    same_group = reduce(
        operator.and_, [previous_row[name] == F.col(name) for name in group]
    )
    return shifted.select(
        *df.columns, F.when(same_group, previous_row["_value"]).alias("previous")
    )
