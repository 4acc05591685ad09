"""Split a stored table into deliveries (batches by arrival order) to backfill an incremental job.

The source table must be append-only: it may gain rows between runs, including late-arriving ones, but existing rows
must not be updated or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from aquifold.functions.arithmetic import to_wide_decimal
from aquifold.runtime import pin, schema_ddl
from aquifold.sources.incremental import IncrementalTable

DEFAULT_DELIVERY_COUNT = 3

_DELIVERY_NAME_PATTERN = re.compile(r"(-?\d+)_(-?\d+)_(\d+)")

ArrivalRange = tuple[int, int]


def _is_timestamp_column(table: DataFrame, arrival: str) -> bool:
    return isinstance(table.schema[arrival].dataType, TimestampType)


def _range_filter(table: DataFrame, arrival: str, bounds: ArrivalRange) -> Column:
    """Build a range predicate on the raw column, so it can be pushed down to the scan."""
    limits = [
        (
            F.timestamp_micros(F.lit(bound))
            if _is_timestamp_column(table, arrival)
            else bound
        )
        for bound in bounds
    ]
    return F.col(arrival).between(*limits)


def _compute_arrival_ranges(
    table: DataFrame, arrival: str, count: int, existing: list[ArrivalRange]
) -> list[ArrivalRange]:
    """Return the sorted `existing` ranges, plus one range for earlier rows and up to `count` for later rows."""
    arrival_value = (
        F.unix_micros(arrival)
        if _is_timestamp_column(table, arrival)
        else F.col(arrival)
    )
    first, last = table.agg(F.min(arrival_value), F.max(arrival_value)).first()
    if first is None:
        return existing
    splits = sorted({bound for low, high in existing for bound in (low, high + 1)}) or [
        first
    ]
    new_splits = {
        splits[-1] + max(last + 1 - splits[-1], 0) * step // count
        for step in range(count + 1)
    }
    return [
        (start, stop - 1)
        for start, stop in pairwise(
            sorted({min(first, splits[0]), *splits, *new_splits})
        )
    ]


def split_by_arrival(
    table: DataFrame, arrival: str, count: int = DEFAULT_DELIVERY_COUNT
) -> dict[str, DataFrame]:
    """Split `table` into up to `count` consecutive ranges of a non-null integer or timestamp column.

    The result is ordered oldest first and keyed by the range bounds.
    """
    ranges = _compute_arrival_ranges(table, arrival, count, [])
    return {
        f"{low}_{high}": table.filter(_range_filter(table, arrival, (low, high)))
        for low, high in ranges
    }


def unmerged_deliveries(
    table: DataFrame,
    arrival: str,
    merged: Iterable[str],
    count: int = DEFAULT_DELIVERY_COUNT,
) -> dict[str, DataFrame]:
    """Return the deliveries still to be merged, given the names of those already `merged`.

    A delivery is named after its range and row count. Existing ranges are preserved, so only new ranges and those that
    have gained rows are returned. The latter are returned in full, so the job must ignore duplicate rows. Raises
    ValueError if a range has lost rows.
    """
    parsed = sorted(
        tuple(map(int, match.groups()))
        for match in map(_DELIVERY_NAME_PATTERN.fullmatch, merged)
        if match
    )
    merged_counts = {(low, high): row_count for low, high, row_count in parsed}
    ranges = _compute_arrival_ranges(table, arrival, count, list(merged_counts))
    counts = table.agg(
        F.array(
            *[F.count_if(_range_filter(table, arrival, bounds)) for bounds in ranges]
        )
    ).first()[0]
    if any(
        row_count < merged_counts.get(bounds, 0)
        for bounds, row_count in zip(ranges, counts)
    ):
        raise ValueError(
            "the table has lost rows that were already merged; use a new output folder"
        )
    return {
        f"{bounds[0]}_{bounds[1]}_{row_count}": table.filter(
            _range_filter(table, arrival, bounds)
        )
        for bounds, row_count in zip(ranges, counts)
        if row_count > merged_counts.get(bounds, 0)
    }


def _row_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))


def checksum(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent checksum over `columns`."""
    return F.sum(to_wide_decimal(_row_hash(columns)))


def find_undelivered_rows(
    table: DataFrame, arrival: str, delivered_df: DataFrame
) -> DataFrame:
    """Return the rows of `table` that are not in `delivered_df`, preserving duplicates.

    If all new rows arrived after the delivered ones, a checksum comparison detects this and avoids shuffling the rows.
    Raises ValueError if a delivered row was updated or deleted.
    """

    def compute_checksum(df: DataFrame) -> Row:
        return df.agg(checksum(*table.columns)).first()

    is_later = F.col(arrival) > delivered_df.agg(F.max(arrival)).scalar()
    if compute_checksum(table.filter(~is_later)) == compute_checksum(delivered_df):
        return table.filter(is_later)
    if not delivered_df.exceptAll(table).isEmpty():
        raise ValueError(
            "rows that were already delivered have changed or gone; use a new output folder"
        )
    return pin(table.exceptAll(delivered_df))


def refuse_changed_rows(table: DataFrame, arrival: str, ledger_path: str) -> None:
    """Fail if a row that an earlier call has seen is changed or gone, and else note a digest of each new row.

    A job that keeps only each key's winning row could not take back a value that has since been corrected.
    """
    hashes_df = table.select(arrival, _row_hash(table.columns).alias("digest"))
    ledger = IncrementalTable(table.sparkSession, ledger_path, schema_ddl(hashes_df))
    if not (load_count := len(ledger.loads())) or ledger.read().isEmpty():
        ledger.apply(load_count, hashes_df)
    elif not (
        new_hashes_df := find_undelivered_rows(hashes_df, arrival, ledger.read())
    ).isEmpty():
        ledger.apply(load_count, new_hashes_df)
