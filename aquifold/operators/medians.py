"""Exact medians of integer columns, and the scarcity label derived from them.

Spark's `median` collects all distinct values of a group in one task. Instead, `exact_medians` aggregates only
fixed-size histograms, each narrowing the range that contains the median, and `group_medians` uses a distributed sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.operators.joins import lookup_join
from aquifold.operators.ordering import with_position
from aquifold.operators.ranks import values_at_ranks
from aquifold.runtime import pin


@dataclass(frozen=True)
class Median:
    """The count, range and two middle values of a column's non-null values. If there are none, only `count` is set."""

    count: int = 0
    minimum: int | None = None
    maximum: int | None = None
    lower: int | None = None
    upper: int | None = None

    @property
    def value(self) -> float | None:
        """The mean of the two middle values."""
        return (self.lower + self.upper) / 2 if self.count else None

    def label(self, column: str) -> Column:
        """Return 1 for values strictly below the median, 0 for others and null for nulls, using integer comparison."""
        cutoff = -(-(self.lower + self.upper) // 2) if self.count else None
        return (F.col(column) < F.lit(cutoff).cast("long")).cast("int")


def _middle_ranks(counts: Mapping[str, int]) -> dict[str, tuple[int, int]]:
    return {column: ((count - 1) // 2, count // 2) for column, count in counts.items()}


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Median]:
    """Compute the exact median of each column, optionally using the `weight` column as row frequencies.

    A median within +-2000 takes one scan and others take a few more, so `pin` `df` if it is expensive to compute.
    """
    unpivoted = df.unpivot(
        [weight] if weight else [], list(columns), "_column", "_value"
    )
    rank_stats = values_at_ranks(
        unpivoted,
        "_column",
        "_value",
        _middle_ranks,
        weight,
        by_magnitude=len(columns) <= 5,
    )
    medians = {
        column: Median(count, low, high, *middle)
        for column, (count, low, high, middle) in rank_stats.items()
    }
    return dict.fromkeys(columns, Median()) | medians


def exact_median(df: DataFrame, column: str) -> Median:
    """Compute the exact median of one column."""
    return exact_medians(df, [column])[column]


def with_scarcity_label(
    df: DataFrame,
    label: str = "scarce",
    column: str = "per_capita",
    median: Median | None = None,
) -> DataFrame:
    """Add a label that is 1 where `column` is strictly below its global median. Pass `median` if it is precomputed."""
    return df.withColumn(label, (median or exact_median(df, column)).label(column))


def group_medians(
    df: DataFrame, group: str, column: str, row_id: str = "row_id"
) -> DataFrame:
    """Return `median` and `upper_middle`, the greater of the two middle values, for each non-null group with values."""
    ranked = with_position(
        df.select(group, column, row_id).dropna(), [column, row_id], [group]
    )
    middle_rows = ranked.filter(
        F.abs(2 * F.col("position") + 1 - F.col("group_size")) <= 1
    )
    return middle_rows.groupBy(group).agg(
        F.avg(column).alias("median"), F.max(column).alias("upper_middle")
    )


def with_group_scarcity_label(
    df: DataFrame, group: str, column: str = "per_capita", row_id: str = "row_id"
) -> DataFrame:
    """Add the `median` of each row's group and a `scarce` label that is 1 where `column` is strictly below it."""
    with_medians = lookup_join(
        df, pin(group_medians(df, group, column, row_id)), group, row_id
    )
    # No value in a group lies between its two middle values, so this comparison is exact.
    is_scarce = (F.col(column) < F.col("upper_middle")).cast("int")
    return with_medians.select(*df.columns, "median", is_scarce.alias("scarce"))
