"""Small DataFrame helpers shared by many operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(
        reduce(operator.and_, [F.col(column).isNotNull() for column in columns])
    )


def complete_rows(
    df: DataFrame, columns: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Select the row id and `columns`, dropping rows with a null in any of `columns`."""
    return drop_null_rows(df, columns).select(row_id, *columns)


def first_rows(df: DataFrame, count: int = 5, row_id: str = "row_id") -> DataFrame:
    """Return the `count` rows with the smallest row ids."""
    return df.orderBy(row_id).limit(count)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def summed_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def to_struct_of_arrays(array_column: str, field_names: Sequence[str]) -> Column:
    """Convert an array of structs to a struct of arrays, which is smaller and compresses better in a shuffle."""
    return F.struct(*[F.col(array_column)[name].alias(name) for name in field_names])


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through their expensive expressions.

    Spark would otherwise inline them into a later filter and evaluate them twice; a one-row generator prevents this.
    """
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], F.inline(F.array(row))
    )
