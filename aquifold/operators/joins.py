"""A lookup join that handles skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aquifold.functions.arithmetic import sum_columns, sum_or_zero
from aquifold.functions.draws import random_index
from aquifold.runtime import pin, choose_partition_count

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000

_WORD = 8


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum_columns(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.array_size(value) * _estimate_value_bytes(
            F.get(value, 0), kind.elementType
        )
    else:
        return F.lit(_WORD)
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD


def measure_table_bytes(table: DataFrame) -> int:
    """Return a table's approximate in-memory size in bytes, based on a scan rather than optimizer estimates."""
    row_bytes = sum_columns(
        _estimate_value_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    return table.agg(sum_or_zero(row_bytes)).first()[0]


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key; `how` is "left" or "inner".

    The table is scanned first to measure its size, so `pin` it if it is expensive to compute. Small tables and local
    relations are broadcast. Otherwise hot keys are salted by `row_id` to spread their rows across tasks, and only the
    lookup rows for those keys are replicated.
    """
    if table.isLocal() or measure_table_bytes(table) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, how)

    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(choose_partition_count(rows.sparkSession)),
    ).cast("int")
    frequent_keys = (
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
    )
    # Any key beyond the limit has under 1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
    hot_keys = pin(
        frequent_keys.limit(MAX_SALTED_KEYS).select(
            F.col(key).alias("_hot"), num_salts.alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot")), "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    salted_rows = add_salt(rows, random_index("salt", F.col("_salts"), row_id))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")
