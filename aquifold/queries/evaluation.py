"""Evaluation queries for shortage forecasts from external models. Forecasts are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifold.columns import FEATURES
from aquifold.operators import metrics
from aquifold.operators.joins import lookup_join
from aquifold.operators.rows import drop_null_rows
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table

_MODEL = ("model_name",)


def _read_forecasts(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "shortage_forecasts")
    return forecasts.select(
        "forecast_id", *_MODEL, "actual", "predicted", *keep
    ).distinct()


def _count_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(_read_forecasts(spark, data_dir), _MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1, with shortage as the positive class."""
    scores = metrics.binary_metrics(_count_forecast_outcomes(spark, data_dir), _MODEL)
    return scores.withColumnRenamed("rows", "forecasts").drop("correct")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix, as raw counts and normalised by actual class."""
    matrix = metrics.confusion_matrix(
        _count_forecast_outcomes(spark, data_dir), _MODEL
    ).withColumnRenamed("count", "forecasts")
    return matrix.select(*_MODEL, "actual", "predicted", "forecasts", "share")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus macro, weighted and accuracy rows."""
    return metrics.class_report(_count_forecast_outcomes(spark, data_dir), _MODEL)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on each of accuracy, precision, recall and F1."""
    return metrics.rank_models(
        metrics.binary_metrics(_count_forecast_outcomes(spark, data_dir), _MODEL)
    )


def prediction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export predictions with their features and actual labels as CSV under `predictions`, partitioned by model."""
    forecasts = drop_null_rows(
        _read_forecasts(spark, data_dir, "row_id"), ["predicted"]
    )
    features = read_table(spark, data_dir, "water_use").select("row_id", *FEATURES)
    joined = lookup_join(forecasts, features, "row_id", "forecast_id", "inner")
    predictions = joined.select(*_MODEL, *FEATURES, "actual", "predicted")
    return Outputs.at(spark, output_dir).write_csv(
        "predictions", predictions, "model_name"
    )
