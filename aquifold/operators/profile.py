"""Data profiling: table shape, distinct keys and consistency checks between measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aquifold.functions.arithmetic import sum_columns, clamp_decimal, to_wide_decimal
from aquifold.operators.ordering import with_position

_LITRES_PER_CUBIC_METRE = 1000
_DAYS_PER_YEAR = 365


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, the table's dimensions and the number of rows without nulls."""
    numeric_names = numeric_columns(df)
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(
            sum_columns(df[name].isNull().cast("int") for name in df.columns) == 0
        ).alias("complete_rows"),
        F.array(*[F.count_if(df[name].isNull()) for name in df.columns]).alias("nulls"),
    )
    column_name = F.lit(df.columns)[F.col("index")]
    return counts.select("*", F.posexplode("nulls").alias("index", "null_rows")).select(
        column_name.alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        column_name.isin(numeric_names).alias("is_numeric"),
        "null_rows",
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "complete_rows",
    )


def distinct_keys_by_first_seen(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return each non-null key with its `first_id`, one-based `seen_order` and count of distinct `rows`."""
    distinct_rows = df.filter(F.col(key).isNotNull()).select(key, row_id).distinct()
    key_stats = distinct_rows.groupBy(key).agg(
        F.min(row_id).alias("first_id"), F.count("*").alias("rows")
    )
    ranked = with_position(key_stats, ["first_id", key])
    return ranked.select(
        key, "first_id", (F.col("position") + 1).alias("seen_order"), "rows"
    )


def find_inconsistent_per_capita(
    df: DataFrame, tolerance_percent: int = 2
) -> DataFrame:
    """Return rows whose per_capita is out of tolerance of the value `implied` by annual and population.

    Also adds the `ratio` of the two. The comparison is cross-multiplied so that it is exact at the boundary.
    """
    litres = to_wide_decimal(F.col("annual")) * _LITRES_PER_CUBIC_METRE
    reported_litres = (
        clamp_decimal(
            to_wide_decimal(F.col("per_capita")) * to_wide_decimal(F.col("population"))
        )
        * _DAYS_PER_YEAR
    )
    exceeds_tolerance = (
        F.abs(reported_litres - litres) * 100 > F.abs(litres) * tolerance_percent
    )
    implied = litres.cast("double") / (
        F.col("population").cast("double") * _DAYS_PER_YEAR
    )
    inconsistent = df.filter((F.col("population") > 0) & exceeds_tolerance).withColumn(
        "implied", implied
    )
    return inconsistent.withColumn("ratio", F.try_divide("per_capita", "implied"))
