"""DuckDB SQL reference implementations of the preparation queries."""

from aquifold.columns import MEASURES
from aquifold.queries.shared_sql import (
    MEASURES_NOT_NULL,
    PARSED_REPORTS,
    SCARCITY_LABEL,
    ratio,
)

_BASE_COLUMNS = (
    "row_id",
    "entity",
    *MEASURES,
    "capacity",
    "basin_id",
    "peer_group",
    "shortage",
)


def _offset(measure: str) -> str:
    return f"({measure}::HUGEINT - min({measure}) OVER ())"


def _span(measure: str) -> str:
    return f"(max({measure}::HUGEINT) OVER () - min({measure}) OVER ())"


def _scaled(measure: str) -> str:
    return f"{_offset(measure)} / greatest({_span(measure)}, 1) AS {measure}"


def _bin_sql(measure: str) -> str:
    bin_index = (
        f"least(12 * {_offset(measure)} // greatest({_span(measure)}, 1), 11)::INT"
    )
    return f"CASE WHEN {measure} IS NOT NULL THEN {bin_index} END AS {measure}_bin"


TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, {name != "entity"} AS is_numeric,
        count(*) - count({name}) AS null_rows, count(*) AS row_count, {len(_BASE_COLUMNS)} AS column_count,
        count(*) FILTER ({" AND ".join(f"{column} IS NOT NULL" for column in _BASE_COLUMNS)}) AS complete_rows
    FROM water_use
    """ for position, name in enumerate(_BASE_COLUMNS, start=1))

TABLE_PREVIEW = f"""
SELECT row_id, annual, per_capita, population, shortage FROM water_use
WHERE {MEASURES_NOT_NULL} AND shortage IS NOT NULL ORDER BY row_id LIMIT 5
"""

PER_CAPITA_CONSISTENCY = """
SELECT row_id, entity, per_capita, litres / person_days AS implied,
    per_capita / nullif(litres / person_days, 0) AS ratio
FROM (SELECT *, annual::HUGEINT * 1000 AS litres, population::HUGEINT * 365 AS person_days FROM water_use)
WHERE population > 0 AND abs(per_capita * person_days - litres) * 50 > abs(litres)
"""

DISTINCT_ENTITIES = """
SELECT entity, min(report_id) AS first_report_id, row_number() OVER (ORDER BY min(report_id)) AS seen_order,
    count(DISTINCT report_id) AS reports
FROM water_reports WHERE entity IS NOT NULL GROUP BY entity
"""

MEASURE_MEDIANS = f"WITH reports AS {PARSED_REPORTS}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS measure_name, count({name}) AS valid_values, min({name}) AS min_value,
        max({name}) AS max_value, median({name}) AS median_value
    FROM reports
    """ for name in MEASURES)

MEDIAN_LABEL = f"SELECT row_id, per_capita, {SCARCITY_LABEL} AS scarce FROM water_use"

BASIN_SCARCITY_LABEL = """
SELECT row_id, basin_id, basin_median, (per_capita < basin_median)::INT AS scarce
FROM water_use
LEFT JOIN (SELECT basin_id, median(per_capita) AS basin_median FROM water_use GROUP BY 1) USING (basin_id)
"""

MINMAX_SCALE = f"SELECT row_id, {', '.join(map(_scaled, MEASURES))} FROM water_use"

UNIFORM_BINS = (
    f"SELECT row_id, {', '.join(map(_bin_sql, MEASURES))}, shortage FROM water_use"
)

SAME_CLASS_NEIGHBOURS = f"""
WITH used AS (
    SELECT row_id, shortage, {", ".join(f"{name}, {_span(name)}::DOUBLE AS {name}_span" for name in MEASURES)}
    FROM water_use WHERE {MEASURES_NOT_NULL} AND shortage IS NOT NULL
), pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_id,
        sqrt({" + ".join(f"pow({ratio(f'a.{name} - b.{name}', f'a.{name}_span')}, 2)" for name in MEASURES)})
            AS distance
    FROM used a JOIN used b ON a.shortage = b.shortage AND a.row_id <> b.row_id
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
