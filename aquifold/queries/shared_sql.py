"""DuckDB SQL fragments shared by the reference queries."""

from aquifold.columns import MEASURES


def parse_measure_sql(measure: str, raw_expr: str | None = None) -> str:
    """Build a SQL expression that parses a measure's raw string as a BIGINT, yielding null if it is invalid."""
    trimmed = f"trim({raw_expr or measure}, ' ')"
    unpadded = (
        f"regexp_replace({trimmed}, '[.]000$', '')"
        if measure == "per_capita"
        else trimmed
    )
    digits = f"replace({unpadded}, '.', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]{{1,18}}') THEN TRY_CAST({digits} AS BIGINT) END"


def ratio(numerator: str, denominator: str) -> str:
    """Build a safe division expression that yields 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


MEASURES_NOT_NULL = (
    "annual IS NOT NULL AND per_capita IS NOT NULL AND population IS NOT NULL"
)
TOTAL_USAGE = "(annual::HUGEINT + per_capita::HUGEINT * population)::DECIMAL(38, 0)"
SCARCITY_LABEL = "(per_capita < (SELECT median(per_capita) FROM water_use))::INT"
ALERT_MESSAGE = "'Water crisis in ' || entity || '. Start emergency actions!'"

PARSED_REPORTS = f"""(
    SELECT report_id, entity, {", ".join(f"{parse_measure_sql(name)} AS {name}" for name in MEASURES)}, reported_at, received_at
    FROM (SELECT DISTINCT * FROM water_reports)
)"""

VALID_REPORTS = f"(SELECT *, {TOTAL_USAGE} AS total FROM {PARSED_REPORTS} WHERE entity IS NOT NULL AND {MEASURES_NOT_NULL})"
ORDER_BY_LATEST = "ORDER BY reported_at DESC NULLS LAST, report_id DESC"

VALID_FACTS = """(
    SELECT * FROM water_facts
    WHERE entity IS NOT NULL AND amount IS NOT NULL AND fact_name IN ('annual', 'per_capita', 'population')
)"""

PIVOTED_MEASURES = ", ".join(
    f"max(amount) FILTER (fact_name = '{name}') AS {name}" for name in MEASURES
)
