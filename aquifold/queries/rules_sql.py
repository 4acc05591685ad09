"""DuckDB SQL reference implementations of the rule queries."""

from aquifold.columns import MEASURES
from aquifold.queries.shared_sql import (
    ALERT_MESSAGE,
    PIVOTED_MEASURES,
    MEASURES_NOT_NULL,
    SCARCITY_LABEL,
    TOTAL_USAGE,
    VALID_FACTS,
    VALID_REPORTS,
)

_TOTALS = f"(SELECT *, {TOTAL_USAGE} AS total, coalesce(capacity, {TOTAL_USAGE}) AS supply FROM water_use)"
_SCENARIO_DEMAND = f"(SELECT *, total * factor AS demand FROM {_TOTALS}, demand_scenarios WHERE {MEASURES_NOT_NULL})"

CRISIS_ASSESSMENT = f"""
SELECT row_id, entity, {SCARCITY_LABEL} AS scarce, total, (total * 1.1)::DOUBLE AS demand,
    supply::HUGEINT * 10 >= total::HUGEINT * 11 AS can_meet, total <= 100000000 AS in_crisis
FROM {_TOTALS}
"""

DEMAND_FORECAST = f"SELECT row_id, scenario_id, total, demand::DOUBLE AS demand FROM {_SCENARIO_DEMAND}"

CAN_MEET_DEMAND = f"""
SELECT row_id, entity, supply, count(*)::INT AS scenarios_met, max(factor) AS highest_factor
FROM {_SCENARIO_DEMAND} WHERE supply::DECIMAL(38, 2) >= demand GROUP BY 1, 2, 3
"""

SCENARIO_SUMMARY = f"""
SELECT scenario_id, basin_id, count(*) AS row_count, sum(total) AS total_use, sum(demand)::DOUBLE AS total_demand,
    count(*) FILTER (lacking > 0) AS unmet_rows, sum(greatest(lacking, 0))::DOUBLE AS shortfall,
    count(*) FILTER (total <= crisis_threshold) AS crisis_rows
FROM (SELECT *, demand - supply::DECIMAL(36, 0) AS lacking FROM {_SCENARIO_DEMAND})
WHERE basin_id IS NOT NULL GROUP BY 1, 2
"""

RECOMMENDATIONS = f"""
SELECT row_id, entity, in_crisis, generate_subscripts(lines, 1)::INT AS advice_no, unnest(lines) AS advice
FROM (
    SELECT row_id, entity, coalesce(total <= 100000000, false) AS in_crisis,
        if(in_crisis,
            ['Reduce waste.', 'Invest in water conservation infrastructure.', 'Promote sustainable use of resources.'],
            ['Resource management in ' || entity || ' is satisfactory at present.']) AS lines
    FROM {_TOTALS} WHERE entity IS NOT NULL
)
"""

FACT_TOTAL_USAGE = f"""
WITH facts AS {VALID_FACTS}
SELECT entity, annual, per_capita, population, {TOTAL_USAGE} AS total
FROM (SELECT entity, amount AS annual FROM facts WHERE fact_name = 'annual')
JOIN (SELECT entity, amount AS per_capita FROM facts WHERE fact_name = 'per_capita') USING (entity)
JOIN (SELECT entity, amount AS population FROM facts WHERE fact_name = 'population') USING (entity)
"""

FACT_GAPS = f"""
SELECT entity, annual_facts, per_capita_facts, population_facts,
    CASE WHEN annual_facts * per_capita_facts * population_facts = 0 THEN 'missing'
        WHEN different > 3 THEN 'conflicting' ELSE 'repeated' END AS problem
FROM (
    SELECT entity, {", ".join(f"count(amount) FILTER (fact_name = '{name}') AS {name}_facts" for name in MEASURES)},
        {" + ".join(f"count(DISTINCT amount) FILTER (fact_name = '{name}')" for name in MEASURES)} AS different
    FROM water_facts WHERE entity IS NOT NULL GROUP BY entity
)
WHERE annual_facts * per_capita_facts * population_facts <> 1
"""

GLOBAL_USAGE = f"""
SELECT count(DISTINCT entity) AS entities, count(*) AS combinations, coalesce(sum(total), 0) AS global_total
FROM ({FACT_TOTAL_USAGE})
"""

CRISIS_ALERTS = f"""
SELECT entity, min(total) AS total, {ALERT_MESSAGE} AS message
FROM ({FACT_TOTAL_USAGE}) WHERE total <= 100000000 GROUP BY entity
"""

CRISIS_TRANSITIONS = f"""
WITH changes AS (
    SELECT *, total <= 100000000 AS crisis FROM {VALID_REPORTS} WHERE reported_at IS NOT NULL
    QUALIFY crisis <> lag(crisis, 1, false) OVER (PARTITION BY entity ORDER BY reported_at, report_id)
)
SELECT report_id, entity, total, if(crisis, 'entered', 'left') AS change,
    sum(crisis::INT) OVER (PARTITION BY entity ORDER BY reported_at, report_id)::BIGINT AS episode
FROM changes
"""

USAGE_TOTALS_REFRESH = f"""
WITH newest AS (
    SELECT * FROM {VALID_FACTS}
    QUALIFY row_number() OVER (PARTITION BY entity, fact_name ORDER BY asserted_at DESC, fact_id DESC) = 1
)
SELECT *, {TOTAL_USAGE} AS total FROM (SELECT entity, {PIVOTED_MEASURES} FROM newest GROUP BY entity)
"""
