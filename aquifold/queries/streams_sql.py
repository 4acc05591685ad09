"""Expected results of the streaming jobs, as batch DuckDB SQL queries over the full table."""

from aquifold.queries.evaluation_sql import COUNTS_AND_SCORES, LABELLED_FORECASTS
from aquifold.queries.ingest_sql import VALIDATED_LINES
from aquifold.queries.networks_sql import NETWORK_CPDS
from aquifold.queries.shared_sql import (
    ALERT_MESSAGE,
    PIVOTED_MEASURES,
    ORDER_BY_LATEST,
    TOTAL_USAGE,
    VALID_FACTS,
    VALID_REPORTS,
)


def _utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


STREAM_FILE_INGEST = f"""
SELECT file_name, count(line_id) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (reason = 'not_numeric') AS not_numeric,
    coalesce(sum(annual) FILTER (reason IS NULL), 0)::DECIMAL(38, 0) AS annual_sum
FROM (SELECT DISTINCT file_name FROM water_lines) LEFT JOIN {VALIDATED_LINES} USING (file_name) GROUP BY 1
"""

STREAM_LATEST_FIGURES = f"""
SELECT entity, report_id, annual, per_capita, population, total, total <= 100000000 AS in_crisis
FROM {VALID_REPORTS} QUALIFY row_number() OVER (PARTITION BY entity {ORDER_BY_LATEST}) = 1
"""

STREAM_CRISIS_ALERTS = f"""
SELECT report_id, entity, total, {ALERT_MESSAGE} AS message FROM {VALID_REPORTS} WHERE total <= 100000000
"""

STREAM_DAILY_USAGE = f"""
SELECT report_day, count(*) AS entities, sum(total) AS total_use,
    count(*) FILTER (total <= 100000000) AS crisis_entities
FROM (
    SELECT *, {_utc_day("reported_at")} AS report_day FROM {VALID_REPORTS} WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, report_day {ORDER_BY_LATEST}) = 1
)
GROUP BY 1
"""

STREAM_FACT_TOTALS = f"""
WITH firsts AS (
    SELECT * FROM {VALID_FACTS} QUALIFY row_number() OVER (PARTITION BY entity, fact_name ORDER BY fact_id) = 1
)
SELECT entity, {TOTAL_USAGE} AS total, completed_by
FROM (SELECT entity, {PIVOTED_MEASURES}, max(fact_id) AS completed_by FROM firsts GROUP BY 1 HAVING count(*) = 3)
"""

STREAM_MODEL_METRICS = f"""
SELECT model_name, {_utc_day("issued_at")} AS issue_day, {COUNTS_AND_SCORES} FROM {LABELLED_FORECASTS} GROUP BY 1, 2
"""

STREAM_NETWORK_UPDATE = f"SELECT * FROM ({NETWORK_CPDS}) WHERE row_count > 0"
