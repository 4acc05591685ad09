"""DuckDB SQL reference implementations of the ingest queries."""

from aquifold.queries.shared_sql import (
    ALERT_MESSAGE,
    MEASURES_NOT_NULL,
    ORDER_BY_LATEST,
    PARSED_REPORTS,
    TOTAL_USAGE,
    VALID_REPORTS,
    parse_measure_sql,
    ratio,
)

VALIDATED_LINES = f"""(
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        ) AS fields
        FROM water_lines WHERE line_no <> 1
    ), typed AS (
        SELECT *, nullif(fields[1], '') AS entity, {parse_measure_sql("annual", "fields[2]")} AS annual,
            {parse_measure_sql("per_capita", "fields[3]")} AS per_capita, {parse_measure_sql("population", "fields[4]")} AS population
        FROM split
    )
    SELECT *, CASE WHEN len(fields) < 4 THEN 'too_few_fields' WHEN NOT ({MEASURES_NOT_NULL}) THEN 'not_numeric' END AS reason
    FROM typed
)"""

_ACCEPTED_LINES = f"(SELECT * FROM {VALIDATED_LINES} WHERE reason IS NULL)"


def _scaled(measure: str) -> str:
    min_expr = f"min({measure}) OVER ()"
    max_expr = f"max({measure}) OVER ()"
    return (
        f"{ratio(f'{measure} - {min_expr}', f'{max_expr} - {min_expr}')} AS {measure}"
    )


RESOURCE_FILE_INGEST = (
    f"SELECT file_name, entity, annual, per_capita, population FROM {_ACCEPTED_LINES}"
)

FACT_BASE_LOAD = f"""
SELECT replace(entity, '''''', '''') AS entity, unnest(['annual', 'per_capita', 'population']) AS fact_name,
    unnest([annual, per_capita, population]) AS amount
FROM {_ACCEPTED_LINES}
"""

KNOWLEDGE_BASE_RUN = f"""
WITH facts AS ({FACT_BASE_LOAD}), combinations AS (
    SELECT entity, {TOTAL_USAGE} AS total
    FROM (SELECT entity, amount AS annual FROM facts WHERE fact_name = 'annual')
    JOIN (SELECT entity, amount AS per_capita FROM facts WHERE fact_name = 'per_capita') USING (entity)
    JOIN (SELECT entity, amount AS population FROM facts WHERE fact_name = 'population') USING (entity)
)
SELECT scenario_id, entity, total, total::DOUBLE * factor AS demand, sign(total) * (1 - factor) >= 0 AS can_meet,
    total <= crisis_threshold AS in_crisis, if(in_crisis, {ALERT_MESSAGE}, NULL) AS alert,
    if(in_crisis,
        'Reduce waste. Invest in water conservation infrastructure. Promote sustainable use of resources.',
        'Resource management in ' || entity || ' is satisfactory at present.') AS advice,
    (SELECT sum(total) FROM combinations) AS global_total
FROM (SELECT entity, min(total) AS total FROM combinations GROUP BY entity), demand_scenarios
"""

FEATURE_TABLE_BUILD = f"""
SELECT line_id, {_scaled("annual")}, {_scaled("per_capita")}, {_scaled("population")}, scarce
FROM (SELECT *, (per_capita < median(per_capita) OVER ())::INT AS scarce FROM {_ACCEPTED_LINES})
"""

RESOURCE_LINE_REJECTS = f"""
SELECT line_id, file_name, line_no, line_text, reason,
    CASE WHEN reason = 'too_few_fields' THEN NULL WHEN annual IS NULL THEN 'annual'
        WHEN per_capita IS NULL THEN 'per_capita' ELSE 'population' END AS bad_field
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

REPORT_VALIDATION = f"""
SELECT report_id, entity, annual, per_capita, population, {MEASURES_NOT_NULL} AS accepted,
    concat_ws(',', if(annual IS NULL, 'annual', NULL), if(per_capita IS NULL, 'per_capita', NULL),
        if(population IS NULL, 'population', NULL)) AS bad_fields
FROM {PARSED_REPORTS}
"""

PER_CAPITA_READING_AUDIT = """
WITH texts AS (
    SELECT DISTINCT report_id, trim(per_capita, ' ') AS figure FROM water_reports
    WHERE regexp_full_match(trim(per_capita, ' '), '[0-9]{1,9}([.][0-9]{1,9})?')
), readings AS (
    SELECT report_id, unnest(['truncate', 'strip', 'repair']) AS reading_mode,
        unnest([split_part(figure, '.', 1), replace(figure, '.', ''),
            replace(regexp_replace(figure, '[.]000$', ''), '.', '')])::BIGINT AS amount
    FROM texts
), labels AS (
    SELECT *, amount < middle AS scarce
    FROM (SELECT *, median(amount) OVER (PARTITION BY reading_mode) AS middle FROM readings)
)
SELECT own.reading_mode, count(*) AS reports, min(own.middle) AS median_value,
    count(*) FILTER (own.scarce) AS scarce_reports, count(*) FILTER (own.scarce <> trusted.scarce) AS flipped_reports
FROM labels own JOIN labels trusted ON own.report_id = trusted.report_id AND trusted.reading_mode = 'repair'
GROUP BY 1
"""

RESOURCE_SNAPSHOT_UPSERT = f"""
WITH started AS (
    SELECT * FROM water_use WHERE entity IS NOT NULL QUALIFY row_number() OVER (PARTITION BY entity ORDER BY row_id) = 1
), reported AS (
    SELECT * FROM {VALID_REPORTS} QUALIFY row_number() OVER (PARTITION BY entity {ORDER_BY_LATEST}) = 1
)
SELECT entity, annual, per_capita, population, report_id,
    if(entity IN (SELECT entity FROM started), 'updated', 'inserted') AS outcome
FROM reported
UNION ALL
SELECT entity, annual, per_capita, population, NULL, 'kept' FROM started ANTI JOIN reported USING (entity)
"""
