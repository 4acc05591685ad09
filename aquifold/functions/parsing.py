"""Parse delimited lines and numbers with dot thousands separators. Malformed input yields null instead of an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A([+-]?[0-9]{1,18})(?:\.[0-9]+)?\z"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_ZERO_PADDING = ".000"


def _parse_without_dots(trimmed: Column) -> Column:
    digits = F.replace(trimmed, F.lit("."), F.lit(""))
    return F.when(digits.rlike(_INTEGER_PATTERN), digits.try_cast("long"))


def grouped_integer(text: Column) -> Column:
    """Parse an integer with dots as thousands separators: '1.204.500' is 1204500."""
    return _parse_without_dots(F.trim(text))


def padded_integer(text: Column) -> Column:
    """Like `grouped_integer`, for sources that pad values below 1000: '431.000' is 431, '2.843' is 2843."""
    trimmed = F.trim(text)
    unpadded = F.left(trimmed, F.length(trimmed) - len(_ZERO_PADDING))
    return _parse_without_dots(
        F.when(trimmed.endswith(_ZERO_PADDING), unpadded).otherwise(trimmed)
    )


def truncated_integer(text: Column) -> Column:
    """Parse the dot as a decimal point and truncate to an integer: '2.843' is 2."""
    return F.regexp_extract(F.trim(text), _DECIMAL_PATTERN, 1).try_cast("long")


# Parsing modes for the ambiguously formatted per-capita field.
INTEGER_PARSERS = {
    "truncate": truncated_integer,
    "strip": grouped_integer,
    "repair": padded_integer,
}


def delimited_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into fields, honouring and removing CSV double quotes. Unmatched quotes are kept as literal text."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character other than a double quote, not {separator!r}"
        )
    sep_pattern = re.escape(separator)
    field_pattern = (
        f"({_QUOTED_FIELD_PATTERN}(?={sep_pattern})|[^{sep_pattern}]*+){sep_pattern}"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, sep_pattern)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def single_apostrophes(name: Column) -> Column:
    """Unescape apostrophes, which some sources escape by doubling."""
    return F.replace(name, F.lit("''"), F.lit("'"))
