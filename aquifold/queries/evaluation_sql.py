"""DuckDB SQL reference implementations of the evaluation queries."""

from aquifold.queries.shared_sql import ratio

LABELLED_FORECASTS = "(SELECT DISTINCT * FROM shortage_forecasts WHERE actual IS NOT NULL AND predicted IS NOT NULL)"

COUNTS_AND_SCORES = f"""
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual <> 1 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted <> 1) AS fn, count(*) FILTER (actual <> 1 AND predicted <> 1) AS tn,
    avg((actual = predicted)::INT) AS accuracy, {ratio("tp", "tp + fp")} AS "precision",
    {ratio("tp", "tp + fn")} AS recall, {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
"""

BINARY_METRICS = f"SELECT model_name, count(*) AS forecasts, {COUNTS_AND_SCORES} FROM {LABELLED_FORECASTS} GROUP BY 1"

CONFUSION_MATRIX = f"""
WITH decided AS {LABELLED_FORECASTS},
classes AS (SELECT model_name, actual AS class FROM decided UNION SELECT model_name, predicted FROM decided),
cells AS (
    SELECT a.model_name, a.class AS actual, p.class AS predicted, count(forecast_id) AS forecasts
    FROM classes a JOIN classes p USING (model_name)
    LEFT JOIN decided d ON d.model_name = a.model_name AND d.actual = a.class AND d.predicted = p.class
    GROUP BY 1, 2, 3
)
SELECT *, {ratio("forecasts", "sum(forecasts) OVER (PARTITION BY model_name, actual)")} AS share FROM cells
"""

CLASS_REPORT = f"""
WITH cells AS ({CONFUSION_MATRIX}), sums AS (
    SELECT *, sum(forecasts) OVER (PARTITION BY model_name, actual)::BIGINT AS n,
        sum(forecasts) OVER (PARTITION BY model_name, predicted) AS calls
    FROM cells QUALIFY actual = predicted
), classes AS (
    SELECT *, {ratio("2 * p * r", "p + r")} AS f
    FROM (SELECT *, {ratio("forecasts", "calls")} AS p, {ratio("forecasts", "n")} AS r FROM sums)
)
SELECT model_name, actual::VARCHAR AS report_line, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', accuracy, accuracy, accuracy, forecasts FROM ({BINARY_METRICS})
"""

MODEL_COMPARISON = f"""
SELECT metric, model_name, score, rank() OVER (PARTITION BY metric ORDER BY score DESC)::INT AS model_rank,
    max(score) OVER (PARTITION BY metric) AS best_score
FROM (
    SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
        unnest([accuracy, "precision", recall, f1]) AS score
    FROM ({BINARY_METRICS})
)
"""

PREDICTION_EXPORT = """
SELECT model_name, annual, population, actual, predicted
FROM (SELECT DISTINCT * FROM shortage_forecasts WHERE predicted IS NOT NULL) JOIN water_use USING (row_id)
"""
