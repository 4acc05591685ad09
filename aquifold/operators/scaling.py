"""Min-max scaling and equal-width bins. Fitting is one aggregate; applying is a projection with constants."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import bucketize, safe_subtract, ratio_or_zero
from aquifold.operators.joins import lookup_join
from aquifold.runtime import pin

DEFAULT_BINS = 12


@dataclass(frozen=True)
class Scaling:
    """The (minimum, maximum) of some numeric columns."""

    ranges: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """The ranges of each column's non-null values. A column without any counts as constant."""
        ends = df.agg(
            *[end(column) for column in columns for end in (F.min, F.max)]
        ).first()
        return cls(
            {
                column: (ends[2 * at] or 0, ends[2 * at + 1] or 0)
                for at, column in enumerate(columns)
            }
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns, in the order in which they were given."""
        return tuple(self.ranges)

    @property
    def lows(self) -> tuple[float, ...]:
        """The minimum of each column."""
        return tuple(float(low) for low, _ in self.ranges.values())

    @property
    def spans(self) -> tuple[float, ...]:
        """What each column's differences are divided by. A constant column's is infinite, which makes them 0."""
        return tuple(
            float(high - low) or math.inf for low, high in self.ranges.values()
        )

    def scaled(self, column: str) -> Column:
        """(x - min) / (max - min), never clipped; 0 for a constant column and null for null."""
        low, high = self.ranges[column]
        value = F.col(column)
        if low == high:
            return F.when(value.isNotNull(), 0.0)
        return safe_subtract(value, F.lit(low)) / float(high - low)

    def binned(self, column: str, bins: int = DEFAULT_BINS) -> Column:
        """The equal-width bin, from 0. A value on an edge goes up, and the maximum falls in the last bin."""
        low, high = self.ranges[column]
        exact_edges = [
            Fraction(low) + Fraction(high - low) * step / bins
            for step in range(1, bins)
            if low < high
        ]
        edges = [
            math.ceil(edge) if isinstance(low + high, int) else float(edge)
            for edge in exact_edges
        ]
        return bucketize(column, edges)

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace the columns by their scaled values."""
        return df.withColumns({column: self.scaled(column) for column in self.columns})

    def discretise(self, df: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
        """Replace the columns by their bins."""
        return df.withColumns(
            {column: self.binned(column, bins) for column in self.columns}
        )


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale `columns` to [0, 1] by their own ranges."""
    return Scaling.fit(df, columns).scale(df)


def scale_within_groups(
    df: DataFrame, group: str, columns: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Scale complete rows to [0, 1] by the ranges of their own group."""
    ends = [
        end(column).alias(f"_{end.__name__}_{column}")
        for column in columns
        for end in (F.min, F.max)
    ]
    ranged = lookup_join(df, pin(df.groupBy(group).agg(*ends)), group, row_id)

    def scaled(column: str) -> Column:
        low = F.col(f"_min_{column}")
        high = F.col(f"_max_{column}")
        return ratio_or_zero(
            safe_subtract(F.col(column), low), safe_subtract(high, low)
        )

    return ranged.withColumns({column: scaled(column) for column in columns}).select(
        *df.columns
    )


def uniform_bins(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Cut `columns` into equal-width bins over their own ranges; other columns, such as labels, stay as they are."""
    return Scaling.fit(df, columns).discretise(df, bins)
