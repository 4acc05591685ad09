"""DuckDB SQL reference implementations of the network queries. Inference sums over the full joint distribution."""

from aquifold.bayes.scores import subsets
from aquifold.queries.networks import NODES, SHORTAGE_STRUCTURE

_COMPLETE_SURVEYS_CTE = f"answers AS (SELECT * FROM band_surveys WHERE {' AND '.join(f'{node} IS NOT NULL' for node in NODES)})"
_EVIDENCE_NODES = tuple(node for node in NODES if node != "shortage")


def _k2_score_sql(node: str, parents: tuple[str, ...]) -> str:
    return f"""
    SELECT '{node}' AS node, '{",".join(parents)}' AS parents, count(*) AS seen_combinations,
        sum(lgamma(r) - lgamma(n + r) + inner_sum) AS k2_score
    FROM (
        SELECT sum(nk) AS n, sum(lgamma(nk + 1)) AS inner_sum, (SELECT count(DISTINCT {node}) FROM answers) AS r
        FROM (SELECT [{", ".join(("0", *parents))}] AS given, {node}, count(*) AS nk FROM answers GROUP BY 1, 2)
        GROUP BY given
    )"""


def _cpd_cte(node: str, parents: tuple[str, ...]) -> str:
    family_cols = ", ".join((*parents, node))
    parent_window = f"(PARTITION BY {', '.join(parents)})" if parents else "()"
    return f"""table_{node} AS (
        SELECT {family_cols}, coalesce(n, 0) AS n_{node},
            coalesce(coalesce(n, 0) / sum(n) OVER {parent_window}, 1 / count(*) OVER {parent_window}) AS p_{node}
        FROM (SELECT * FROM {", ".join(f"(SELECT DISTINCT {column} FROM answers)" for column in (*parents, node))})
        LEFT JOIN (SELECT {family_cols}, count(*) AS n FROM answers GROUP BY {family_cols}) USING ({family_cols})
    )"""


def _cpd_rows_sql(node: str, parents: tuple[str, ...]) -> str:
    parent_states_expr = (
        " || ',' || ".join(f"'{parent}=' || {parent}" for parent in parents) or "''"
    )
    return f"""
    SELECT '{node}' AS node, {parent_states_expr} AS parent_states, {node} AS node_state, n_{node} AS row_count,
        p_{node} AS probability
    FROM table_{node}"""


def _null_safe_join_condition(left: str, right: str, nodes: tuple[str, ...]) -> str:
    return " AND ".join(
        f"{left}.{node} IS NOT DISTINCT FROM {right}.{node}" for node in nodes
    )


def _status_sql(nodes: tuple[str, ...], likelihood: str) -> str:
    has_unseen_state = " OR ".join(
        f"c.{node} NOT IN (SELECT {node} FROM answers)" for node in nodes
    )
    return f"CASE WHEN {has_unseen_state} THEN 'unseen_state' WHEN {likelihood} > 0 THEN 'ok' ELSE 'impossible' END"


def _state_probabilities_sql(node: str) -> str:
    return f"""
    SELECT case_id, '{node}' AS node, m.{node} AS state, p / nullif(sum(p) OVER (PARTITION BY case_id), 0) AS chance
    FROM (SELECT * FROM evidence_cases WHERE {node} IS NULL) c
    LEFT JOIN (SELECT * FROM margins WHERE {node} IS NOT NULL) m
        ON {_null_safe_join_condition("c", "m", tuple(other for other in NODES if other != node))}"""


_CPD_CTES = ", ".join(
    (
        _COMPLETE_SURVEYS_CTE,
        *(_cpd_cte(*family) for family in SHORTAGE_STRUCTURE.items()),
    )
)

# Marginal probability of every partial assignment; a null means that node is marginalised out.
_MARGINAL_CTES = f"""{_CPD_CTES}, margins AS MATERIALIZED (
    SELECT {", ".join(NODES)}, sum({" * ".join(f"p_{node}" for node in NODES)}) AS p
    FROM table_rain JOIN table_irrigation USING (rain) JOIN table_per_capita USING (irrigation)
    JOIN table_shortage USING (per_capita, rain) JOIN table_annual USING (per_capita)
    JOIN table_population USING (population)
    GROUP BY CUBE ({", ".join(NODES)})
)"""

NETWORK_K2_SCORES = f"WITH {_COMPLETE_SURVEYS_CTE}" + " UNION ALL ".join(
    _k2_score_sql(node, parents)
    for node in NODES
    for parents in subsets(set(NODES) - {node})
)

NETWORK_CPDS = f"WITH {_CPD_CTES}" + " UNION ALL ".join(
    _cpd_rows_sql(*family) for family in SHORTAGE_STRUCTURE.items()
)

CASE_LOG_LIKELIHOOD = f"""
WITH {_MARGINAL_CTES}
SELECT case_id, {_status_sql(NODES, "p")} AS status, ln(nullif(p, 0)) AS log_likelihood
FROM evidence_cases c LEFT JOIN margins m ON {_null_safe_join_condition("c", "m", NODES)}
WHERE {" AND ".join(f"c.{node} IS NOT NULL" for node in NODES)}
"""

NETWORK_POSTERIOR = f"""
WITH {_MARGINAL_CTES}
SELECT case_id, c.shortage AS shortage_state, {_status_sql(_EVIDENCE_NODES, "sum(p) OVER (PARTITION BY case_id)")} AS status,
    p / nullif(sum(p) OVER (PARTITION BY case_id), 0) AS probability
FROM (SELECT e.* EXCLUDE (shortage), s.shortage FROM evidence_cases e, (SELECT DISTINCT shortage FROM answers) s) c
LEFT JOIN margins m ON {_null_safe_join_condition("c", "m", NODES)}
"""

NETWORK_FILL_MISSING = f"""
WITH {_MARGINAL_CTES}, states AS ({" UNION ALL ".join(map(_state_probabilities_sql, NODES))})
SELECT case_id, node, min(state) FILTER (is_best) AS node_state, min_by(chance, state) FILTER (is_best) AS probability
FROM (SELECT *, chance >= max(chance) OVER (PARTITION BY case_id, node) - 1e-9 AS is_best FROM states)
GROUP BY 1, 2
"""

NETWORK_CLASSIFIER_EVAL = f"""
SELECT {" + ".join(f"({node} IS NOT NULL)::INT" for node in _EVIDENCE_NODES)} AS observed_nodes, count(*) AS cases,
    count(probability) AS answered, count(*) FILTER ((probability > 0.500000001)::INT = shortage) AS correct,
    correct / nullif(answered, 0) AS accuracy, avg(pow(probability - shortage, 2)) AS squared_error
FROM evidence_cases JOIN (SELECT * FROM ({NETWORK_POSTERIOR}) WHERE shortage_state = 1) USING (case_id)
WHERE shortage IN (0, 1) GROUP BY 1
"""
