"""Classification metrics for any number of models at once.

`count_outcomes` aggregates predictions to one row per (keys, actual, predicted) with a `count`. All metrics are
derived from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import ratio_or_zero, sum_or_zero
from aquifold.operators.rows import drop_null_rows

COUNTS = ("tp", "fp", "fn", "tn")
SCORES = ("accuracy", "precision", "recall", "f1")

_CLASS_SCORES = ("precision", "recall", "f1")


def count_outcomes(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each pair of non-null `actual` and `predicted` labels per key."""
    return (
        drop_null_rows(predictions, ["actual", "predicted"])
        .groupBy(*keys, "actual", "predicted")
        .count()
    )


def _count_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("count")))


def binary_metrics(
    outcomes: DataFrame, keys: Sequence[str], positive: int = 1
) -> DataFrame:
    """Compute `rows`, `correct`, confusion counts, accuracy, and positive-class precision, recall and F1 per key.

    A zero denominator gives 0. This is a single aggregation, so it also works on a streaming DataFrame.
    """
    actual_positive = F.col("actual") == positive
    predicted_positive = F.col("predicted") == positive
    counts = outcomes.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        _count_where(F.col("actual") == F.col("predicted")).alias("correct"),
        _count_where(actual_positive & predicted_positive).alias("tp"),
        _count_where(~actual_positive & predicted_positive).alias("fp"),
        _count_where(actual_positive & ~predicted_positive).alias("fn"),
        _count_where(~actual_positive & ~predicted_positive).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    scores = {
        "accuracy": ratio_or_zero(F.col("correct"), F.col("rows")),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(scores)


def _classes(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `support`, prediction count (`called`) and true positives (`hit`) for each actual or predicted `label`."""
    is_actual = F.col("label") == F.col("actual")
    is_predicted = F.col("label") == F.col("predicted")
    exploded = outcomes.withColumn(
        "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    return exploded.groupBy(*keys, "label").agg(
        _count_where(is_actual).alias("support"),
        _count_where(is_predicted).alias("called"),
        _count_where(is_actual & is_predicted).alias("hit"),
    )


def confusion_matrix(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every confusion matrix cell per key, including zeros, as a `count` and a `share` of the actual class."""
    classes = _classes(outcomes, keys)
    actual = classes.select(*keys, F.col("label").alias("actual"), "support")
    cells = actual.join(
        classes.select(*keys, F.col("label").alias("predicted")), list(keys)
    )
    filled = cells.join(outcomes, [*keys, "actual", "predicted"], "left").fillna(
        {"count": 0}
    )
    return filled.withColumn(
        "share", ratio_or_zero(F.col("count"), F.col("support"))
    ).drop("support")


def class_report(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus 'macro', 'weighted' and 'accuracy' summary rows."""
    tp = F.col("hit")
    support = F.col("support")
    num_predicted = F.col("called")
    class_scores = [
        ratio_or_zero(tp, num_predicted),
        ratio_or_zero(tp, support),
        ratio_or_zero(2 * tp, num_predicted + support),
    ]
    per_class = _classes(outcomes, keys).withColumns(
        dict(zip(_CLASS_SCORES, class_scores))
    )

    summaries = {
        "macro": [F.avg(score) for score in _CLASS_SCORES],
        "weighted": [
            F.sum(F.col(score) * support) / F.sum(support) for score in _CLASS_SCORES
        ],
        "accuracy": [F.sum(tp) / F.sum(support)] * len(_CLASS_SCORES),
    }
    columns = ["report_line", *_CLASS_SCORES, "support"]
    summary_structs = [
        F.struct(
            *[
                value.alias(name)
                for value, name in zip(
                    [F.lit(summary_name), *scores, F.sum(support)], columns
                )
            ]
        )
        for summary_name, scores in summaries.items()
    ]
    overall = (
        per_class.groupBy(*keys)
        .agg(F.array(*summary_structs).alias("lines"))
        .select(*keys, F.inline("lines"))
    )
    return (
        per_class.withColumn("report_line", F.col("label").cast("string"))
        .select(*keys, *columns)
        .union(overall)
    )


def rank_models(metrics: DataFrame, model: str = "model_name") -> DataFrame:
    """Return each model's `score` and rank on each metric, given one row of metrics per model. Ties share a rank."""
    rank_window = Window.partitionBy("metric").orderBy(F.desc("score"))
    return metrics.unpivot(model, list(SCORES), "metric", "score").select(
        "metric",
        model,
        "score",
        F.rank().over(rank_window).alias("model_rank"),
        F.first("score").over(rank_window).alias("best_score"),
    )
