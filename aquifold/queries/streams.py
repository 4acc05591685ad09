"""Backfill the streaming jobs from the stored tables in several micro-batches; reruns process only new data.

To run a job on a live feed, pass a streaming DataFrame to its `start` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifold.classifiers.experiment import build_scarcity_examples
from aquifold.classifiers.logistic import Logistic
from aquifold.plans.training import fit_and_save, load_model
from aquifold.queries.networks import SHORTAGE_STRUCTURE
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table
from aquifold.streaming.facts import FactTotals
from aquifold.streaming.files import FileIngest
from aquifold.streaming.job import StreamJob
from aquifold.streaming.models import ModelMetrics, NetworkUpdate
from aquifold.streaming.replay import replay_files, replay_table
from aquifold.streaming.reports import (
    CrisisAlerts,
    DailyUsage,
    LatestFigures,
    ScarcityScoring,
)


def _replay_reports(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_table(
        job, read_table(job.outputs.spark, data_dir, "water_reports"), "received_at"
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest resource files as they arrive and count the accepted and rejected lines per file."""
    return replay_files(
        FileIngest(Outputs.at(spark, output_dir)),
        read_table(spark, data_dir, "water_lines"),
    )


def stream_latest_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each entity's latest measures and crisis flag from the report feed."""
    return _replay_reports(LatestFigures(Outputs.at(spark, output_dir)), data_dir)


def stream_crisis_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit exactly one alert for each incoming report that indicates a crisis."""
    return _replay_reports(CrisisAlerts(Outputs.at(spark, output_dir)), data_dir)


def stream_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate total usage and crises by day, updating the results for late-arriving reports and corrections."""
    return _replay_reports(DailyUsage(Outputs.at(spark, output_dir)), data_dir)


def stream_scarcity_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a logistic regression model, then predict each incoming report's scarcity probability."""
    outputs = Outputs.at(spark, output_dir)
    fit_and_save(
        build_scarcity_examples(read_table(spark, data_dir, "water_use")),
        outputs,
        [Logistic.name],
    )
    return _replay_reports(
        ScarcityScoring(outputs, load_model(Logistic.name, outputs)), data_dir
    )


def stream_fact_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each entity's total usage from its first fact for each measure, as soon as all three have arrived."""
    job = FactTotals(Outputs.at(spark, output_dir))
    return replay_table(job, read_table(spark, data_dir, "water_facts"), "fact_id")


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each forecasting model's daily accuracy, precision, recall and F1 as forecasts arrive."""
    job = ModelMetrics(Outputs.at(spark, output_dir))
    return replay_table(
        job, read_table(spark, data_dir, "shortage_forecasts"), "forecast_id"
    )


def stream_network_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the saved shortage network after each micro-batch and return the observed entries of its CPDs."""
    job = NetworkUpdate(Outputs.at(spark, output_dir), SHORTAGE_STRUCTURE)
    return replay_table(job, read_table(spark, data_dir, "band_surveys"), "survey_id")
