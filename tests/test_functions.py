"""Boundary-value tests for column expressions."""

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import safe_subtract, log_factorial
from aquifold.functions.draws import random_fraction
from aquifold.functions.parsing import (
    INTEGER_PARSERS,
    delimited_fields,
    grouped_integer,
    single_apostrophes,
)
from aquifold.functions.periods import utc_day, utc_month
from aquifold.runtime import create_local_table


def apply(spark, function, values, data_type="string"):
    df = create_local_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        ("truncate", [2, 100, 400, None, -7]),
        ("strip", [2740, 100, 400000, 1000000, -7500]),
        ("repair", [2740, 100, 400, 1000, -7500]),
    ],
)
def test_integer_parsing_modes(spark, reading, expected):
    assert (
        apply(
            spark,
            INTEGER_PARSERS[reading],
            ["2.740", "100", " 400.000 ", "1.000.000", "-7.500"],
        )
        == expected
    )


@pytest.mark.parametrize("reading", INTEGER_PARSERS)
def test_invalid_integers_parse_to_null(spark, reading):
    # These inputs are intentionally malformed.
    texts = [
        None,
        "",
        " ",
        ".",
        "-",
        "n/a",
        "12,5",
        "4e6",
        "1 000",
        "１２３",
        "1" * 19,
        "5\n",
        "\t5",
        "+-5",
    ]
    assert apply(spark, INTEGER_PARSERS[reading], texts) == [None] * len(texts)


def test_grouped_integer_accepts_eighteen_digits_and_signs(spark):
    assert apply(
        spark, grouped_integer, ["999.999.999.999.999.999", "+5", "-0", "007"]
    ) == [10**18 - 1, 5, 0, 7]


def test_delimited_fields_matches_csv_module(spark):
    rng = random.Random(3)

    def make_random_field() -> str:
        text = "".join(rng.choices('ab ;"\\é', k=rng.randrange(5)))
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.3 or set(text) & set(';"')
            else text
        )

    lines = [
        ";".join(make_random_field() for _ in range(rng.randrange(2, 7)))
        for _ in range(500)
    ]
    assert apply(spark, delimited_fields, lines) == list(
        csv.reader(lines, delimiter=";")
    )


def test_delimited_fields_handles_empty_malformed_and_long_lines(spark):
    long_name = 'a""' * 100_000
    result = apply(
        spark, delimited_fields, ["", '"open;1', 'in"side;2', f'"{long_name}";3']
    )
    assert result == [
        [""],
        ['"open', "1"],
        ['in"side', "2"],
        [long_name.replace('""', '"'), "3"],
    ]


@pytest.mark.parametrize("separator", ",|\t^]\\")
def test_delimited_fields_supports_custom_separators(spark, separator):
    lines = [f'"a{separator}b"{separator}c', f"d{separator}"]
    assert apply(spark, lambda x: delimited_fields(x, separator), lines) == [
        [f"a{separator}b", "c"],
        ["d", ""],
    ]


def test_doubled_apostrophes_are_unescaped_left_to_right(spark):
    assert apply(spark, single_apostrophes, ["d''Est", "'''", "''''", "'"]) == [
        "d'Est",
        "''",
        "''",
        "'",
    ]


def test_log_factorial(spark):
    numbers = [*range(40), 1000, 10**6, 10**13]
    assert apply(spark, log_factorial, numbers, "bigint") == pytest.approx(
        [math.lgamma(n + 1) for n in numbers], 1e-14
    )


def test_safe_subtract_avoids_cancellation_and_overflow(spark):
    result = apply(
        spark,
        lambda x: safe_subtract(x, F.lit(2**62 + 1)),
        [2**62 + 3, -(2**63)],
        "bigint",
    )
    assert result == [2.0, -1.5 * 2**63]


def test_days_and_months_are_in_utc(spark):
    micros = [-1, 0, 31 * 86_400_000_000 - 1, 31 * 86_400_000_000]
    days = apply(spark, lambda x: utc_day(F.timestamp_micros(x)), micros, "bigint")
    months = apply(spark, lambda x: utc_month(F.timestamp_micros(x)), micros, "bigint")
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 31),
        date(1970, 2, 1),
    ]
    assert months == [day.replace(day=1) for day in days]


def test_random_fraction_is_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(50_000).select(
        "id", *[random_fraction(name, "id").alias(name) for name in ("a", "b")]
    )
    low, high, mean, corr_with_id, corr_across_salts = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "id"), F.corr("a", "b")
    ).first()
    assert 0 <= low < high < 1
    assert (mean, corr_with_id, corr_across_salts) == pytest.approx(
        (0.5, 0, 0), abs=0.02
    )
