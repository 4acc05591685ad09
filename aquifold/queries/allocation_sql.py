"""DuckDB reference SQL for the allocation queries, using brute-force enumeration of all candidates."""

from aquifold.queries.shared_sql import SCARCITY_LABEL

_OVERUSE_COST = (
    "coalesce(overuse_weight, 20) * greatest(use_units::BIGINT - supply_units, 0)"
)
_UNDERUSE_COST = "coalesce(underuse_weight, 5) * greatest(coalesce(min_use, 5) - use_units::BIGINT, 0)"
_QUALIFY_LOWEST_COST = "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY cost, use_units, supply_units) = 1"


def _domain_sql(column: str) -> str:
    return f"list_distinct(coalesce({column}, range(1, 11)::INT[]))"


CANDIDATE_COSTS = f"""
SELECT request_id, use_units, supply_units, {_OVERUSE_COST} AS overuse_cost, {_UNDERUSE_COST} AS underuse_cost,
    overuse_cost + underuse_cost AS cost
FROM (
    SELECT *, unnest({_domain_sql("supply_domain")}) AS supply_units
    FROM (SELECT *, unnest({_domain_sql("use_domain")}) AS use_units FROM allocation_requests)
)
"""

BEST_ALLOCATION = f"""
SELECT request_id, use_units, supply_units, cost, coalesce(optima, 0) AS optima
FROM allocation_requests LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY request_id, cost) AS optima FROM ({CANDIDATE_COSTS}) {_QUALIFY_LOWEST_COST}
) USING (request_id)
"""

_SOLVED_REQUESTS = (
    f"(SELECT * FROM allocation_requests JOIN ({BEST_ALLOCATION}) USING (request_id))"
)

_PROBLEM_COSTS = f"""(
    SELECT problem_id, CASE WHEN count(cost) = count(*) THEN sum(cost)::BIGINT END AS problem_cost
    FROM {_SOLVED_REQUESTS} GROUP BY 1
)"""

BOUNDED_ALLOCATION = f"""
SELECT request_id, problem_id, use_units, supply_units, cost, problem_cost
FROM {_SOLVED_REQUESTS} JOIN {_PROBLEM_COSTS} USING (problem_id) WHERE problem_cost < 100
"""

BOUND_SWEEP = f"""
WITH counted AS (
    SELECT problem_id, cost_bound, problem_cost, count(*) FILTER (cost < cost_bound) AS surviving
    FROM (SELECT *, unnest(range(40, 101, 10))::INT AS cost_bound FROM {_PROBLEM_COSTS})
    JOIN allocation_requests USING (problem_id) LEFT JOIN ({CANDIDATE_COSTS}) USING (request_id)
    GROUP BY 1, 2, 3
)
SELECT problem_id, cost_bound, coalesce(problem_cost < cost_bound, false) AS feasible,
    CASE WHEN problem_cost < cost_bound THEN problem_cost END AS best_cost, surviving,
    coalesce(100 * (1 - surviving / nullif(max(surviving) OVER (PARTITION BY problem_id), 0)), 0) AS efficiency
FROM counted
"""

CUSTOM_CONSTRAINT_ALLOCATION = f"""
WITH permitted AS (
    SELECT request_id, use_units, supply_units,
        cost + 3 * pow(greatest(use_units + 2 - supply_units, 0), 2)::BIGINT AS cost
    FROM ({CANDIDATE_COSTS}) WHERE use_units + supply_units <= 12
)
SELECT request_id, coalesce(allowed, 0) AS allowed, use_units, supply_units, cost
FROM allocation_requests
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY request_id) AS allowed FROM permitted {_QUALIFY_LOWEST_COST}) USING (request_id)
"""

ALLOCATION_BY_SCARCITY = f"""
WITH entities AS (
    SELECT entity, {SCARCITY_LABEL} AS scarce FROM water_use QUALIFY row_number() OVER (PARTITION BY entity ORDER BY row_id) = 1
)
SELECT CASE scarce WHEN 1 THEN 'scarce' WHEN 0 THEN 'sufficient' ELSE 'unknown' END AS scarcity, count(*) AS requests,
    sum(use_units)::BIGINT AS total_use, sum(supply_units)::BIGINT AS total_supply, sum(cost)::BIGINT AS total_cost,
    count(*) FILTER (use_units < coalesce(min_use, 5)) AS below_minimum
FROM {_SOLVED_REQUESTS} LEFT JOIN entities USING (entity) WHERE cost IS NOT NULL GROUP BY 1
"""

ALLOCATION_RUN = """
WITH best AS (
    SELECT u::INT AS u, s::INT AS s, 20 * greatest(u - s, 0) + 5 * greatest(5 - u, 0) AS cost
    FROM range(1, 11) uses(u), range(1, 11) supplies(s) ORDER BY 3, 1, 2 LIMIT 1
)
SELECT unnest(['use_', 'supply_']) || entity AS variable_name, unnest([u, s]) AS units, cost AS entity_cost
FROM (SELECT DISTINCT entity FROM water_use WHERE entity IS NOT NULL), best
"""

ASSIGNMENT_COST = f"""
SELECT proposal_id, {_OVERUSE_COST} AS overuse_cost, {_UNDERUSE_COST} AS underuse_cost,
    overuse_cost + underuse_cost AS cost,
    CASE WHEN use_units IS NULL THEN 0 WHEN supply_units IS NULL THEN 1 ELSE 2 END AS evaluated
FROM allocation_proposals LEFT JOIN allocation_requests USING (request_id)
"""

PLAN_CONSISTENCY = f"""
SELECT plan_id, count(*) AS proposals, count(*) FILTER (use_units > supply_units) AS overuse_rows,
    count(*) FILTER (problem_id IS NOT NULL AND NOT (
        list_contains({_domain_sql("use_domain")}, use_units) AND list_contains({_domain_sql("supply_domain")}, supply_units)
    )) AS outside_domain_rows,
    overuse_rows + outside_domain_rows = 0 AS is_consistent
FROM allocation_proposals LEFT JOIN allocation_requests USING (request_id) GROUP BY 1
"""

PLAN_REGRET = f"""
WITH priced AS (SELECT *, min(cost) OVER (PARTITION BY request_id) AS lowest FROM ({CANDIDATE_COSTS}))
SELECT plan_id, count(*) AS proposals, count(cost) AS comparable, coalesce(sum(cost), 0)::BIGINT AS proposed_cost,
    coalesce(sum(lowest), 0)::BIGINT AS optimal_cost, proposed_cost - optimal_cost AS regret,
    count(*) FILTER (cost = lowest) AS optimal_rows
FROM allocation_proposals LEFT JOIN priced USING (request_id, use_units, supply_units) GROUP BY 1
"""
