"""Rule-based queries for total usage, demand forecasts and crises over the base table, fact log and report feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifold.operators import facts, reports, rules
from aquifold.plans.upserts import UsageTotals
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table


def _read_resources_and_scenarios(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "water_use"), read_table(
        spark, data_dir, "demand_scenarios"
    )


def crisis_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all rules per row: scarcity, total usage, demand at 10% growth, whether supply meets it, and crisis."""
    assessed = rules.assess_resources(read_table(spark, data_dir, "water_use"))
    return assessed.select(
        "row_id", "entity", "scarce", "total", "demand", "can_meet", "in_crisis"
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for each complete row under each growth scenario."""
    forecast = rules.forecast_demand(*_read_resources_and_scenarios(spark, data_dir))
    return forecast.select("row_id", "scenario_id", "total", "demand")


def can_meet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose supply meets demand in at least one scenario, with the highest supported growth factor."""
    supported_growth = rules.max_supported_growth(
        *_read_resources_and_scenarios(spark, data_dir)
    )
    return supported_growth.select(
        "row_id", "entity", "supply", "scenarios_met", "highest_factor"
    )


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage, demand, shortfall and crisis counts by scenario and river basin."""
    return rules.summarise_scenarios(*_read_resources_and_scenarios(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advice for each row with a non-null entity: three recommendations in a crisis, else a status message."""
    advice = rules.build_recommendations(read_table(spark, data_dir, "water_use"))
    return advice.select("row_id", "entity", "in_crisis", "advice_no", "advice")


def fact_total_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total usage for every combination of an entity's annual, per-capita and population facts."""
    return facts.combine_facts(read_table(spark, data_dir, "water_facts"))


def fact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that the rules would drop or overcount because of missing, duplicate or conflicting facts."""
    return facts.fact_gaps(read_table(spark, data_dir, "water_facts"))


def global_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total usage over all fact combinations in the fact base."""
    return facts.global_usage(read_table(spark, data_dir, "water_facts"))


def crisis_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per entity in the fact base whose minimum total is at or below the crisis threshold."""
    return rules.crisis_alerts(
        facts.lowest_totals(read_table(spark, data_dir, "water_facts"))
    )


def crisis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports at which each entity entered or left a crisis, numbered by episode."""
    return reports.crisis_transitions(read_table(spark, data_dir, "water_reports"))


def usage_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert each entity's latest amounts and total usage into a stored table, one load at a time."""
    totals = UsageTotals(Outputs.at(spark, output_dir))
    totals.catch_up(read_table(spark, data_dir, "water_facts"))
    return totals.publish()
