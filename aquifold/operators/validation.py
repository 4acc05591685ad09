"""Parse and validate raw lines and reports, recording rejection reasons. Also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.functions.arithmetic import WIDE_DECIMAL_TYPE, sum_or_zero
from aquifold.functions.parsing import (
    INTEGER_PARSERS,
    delimited_fields,
    grouped_integer,
)
from aquifold.operators.rows import with_columns_no_pushdown

TOO_FEW_FIELDS = "too_few_fields"
NOT_NUMERIC = "not_numeric"


def _parse_measures(
    raw_columns: Mapping[str, Column], parse_mode: str
) -> dict[str, Column]:
    parsers = {"per_capita": INTEGER_PARSERS[parse_mode]}
    return {
        name: parsers.get(name, grouped_integer)(column)
        for name, column in raw_columns.items()
    }


def _invalid_measure_names() -> list[Column]:
    return [F.when(F.col(name).isNull(), name) for name in MEASURES]


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line (`line_no` 1) of each file."""
    return lines.filter(F.col("line_no") != 1)


def validate_lines(
    lines: DataFrame, separator: str = ";", parse_mode: str = "repair"
) -> DataFrame:
    """Parse `line_text` into `entity` and the three measures, ignoring any extra fields.

    Adds `reason` (null for accepted lines) and `bad_field` (the first non-numeric measure, if the line has enough
    fields). `parse_mode` selects the parser for the per-capita field.
    """
    split_df = with_columns_no_pushdown(
        lines, {"_fields": delimited_fields(F.col("line_text"), separator)}
    )
    raw_columns = {
        name: F.get("_fields", i) for i, name in enumerate(MEASURES, start=1)
    }
    parsed_df = with_columns_no_pushdown(
        split_df,
        {
            "entity": F.nullif(F.get("_fields", 0), F.lit("")),
            **_parse_measures(raw_columns, parse_mode),
        },
    )
    has_too_few_fields = F.size("_fields") <= len(MEASURES)
    first_invalid = F.coalesce(*_invalid_measure_names())
    error_columns = {
        "reason": F.when(has_too_few_fields, TOO_FEW_FIELDS).when(
            first_invalid.isNotNull(), NOT_NUMERIC
        ),
        "bad_field": F.when(~has_too_few_fields, first_invalid),
    }
    return parsed_df.withColumns(error_columns).drop("_fields")


def summarise_line_outcomes(validated_lines: DataFrame) -> DataFrame:
    """For each file, count lines by validation outcome and sum annual usage over the accepted lines."""
    is_accepted = F.col("reason").isNull()
    return validated_lines.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("accepted"),
        *[
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in (TOO_FEW_FIELDS, NOT_NUMERIC)
        ],
        sum_or_zero(F.when(is_accepted, F.col("annual").cast(WIDE_DECIMAL_TYPE))).alias(
            "annual_sum"
        ),
    )


def parse_reports(reports: DataFrame, parse_mode: str = "repair") -> DataFrame:
    """Parse the measure columns present in `reports` from strings to integers. Invalid values become null."""
    raw_columns = {name: F.col(name) for name in MEASURES if name in reports.columns}
    return with_columns_no_pushdown(
        reports, _parse_measures(raw_columns, parse_mode)
    ).select(*reports.columns)


def validate_reports(reports: DataFrame, parse_mode: str = "repair") -> DataFrame:
    """Parse reports and add `accepted`, the comma-separated `bad_fields` and a `raw` struct of unparsed measures."""
    parsed_df = parse_reports(
        reports.withColumn("raw", F.struct(*MEASURES)), parse_mode
    )
    bad_fields = F.concat_ws(",", *_invalid_measure_names())
    return parsed_df.withColumns(
        {"accepted": bad_fields == "", "bad_fields": bad_fields}
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return parsed reports with a non-null entity and three valid measures. Does not deduplicate."""
    return parse_reports(reports.filter(F.col("entity").isNotNull())).dropna(
        subset=list(MEASURES)
    )


def filter_scorable_reports(reports: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `report_id` and the parsed `features` where all features are valid. Other measures are not read."""
    return parse_reports(reports.select("report_id", *features)).dropna(
        subset=list(features)
    )
