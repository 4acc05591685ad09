"""Usage, demand and crisis rules applied to each row of a resource table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aquifold.columns import MEASURES
from aquifold.functions import usage
from aquifold.functions.arithmetic import sum_columns, sum_or_zero
from aquifold.functions.usage import CRISIS_THRESHOLD
from aquifold.operators.medians import with_scarcity_label
from aquifold.operators.rows import with_columns_no_pushdown, drop_null_rows
from aquifold.runtime import collect_at_most

GROWTH_FACTOR = Decimal("1.1")
MAX_SCENARIOS = 1_000

_SCENARIO_COLUMNS = ("scenario_id", "factor", "crisis_threshold")


def with_total_usage(resources: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the three measures and add the `total` usage column."""
    return drop_null_rows(resources, MEASURES).withColumn("total", usage.total_use())


def _settings(scenarios: DataFrame) -> list[Row]:
    """Collect the scenarios to the driver. The table is small, so it can be inlined as literals to avoid a join."""
    return collect_at_most(
        scenarios.select(*_SCENARIO_COLUMNS), MAX_SCENARIOS, "demand scenarios"
    )


def assess_resources(
    resources: DataFrame,
    factor: Decimal = GROWTH_FACTOR,
    threshold: int = CRISIS_THRESHOLD,
) -> DataFrame:
    """Add `scarce`, `total`, `demand`, `can_meet` and `in_crisis`. Each is null if a measure it depends on is null."""
    total = F.col("total")
    rule_columns = {
        "demand": usage.future_demand(total, F.lit(factor)),
        "can_meet": usage.meets_demand(total, F.col("capacity"), F.lit(factor)),
        "in_crisis": usage.in_crisis(total, threshold),
    }
    return (
        with_scarcity_label(resources)
        .withColumn("total", usage.total_use())
        .withColumns(rule_columns)
    )


def _apply_scenarios(totals: DataFrame, scenarios: DataFrame) -> DataFrame:
    scenario_array = F.array(
        *[F.struct(*map(F.lit, scenario)) for scenario in _settings(scenarios)]
    )
    exploded_df = totals.select(
        "*",
        F.inline(
            scenario_array.cast(ArrayType(scenarios.select(*_SCENARIO_COLUMNS).schema))
        ),
    )
    return exploded_df.withColumn(
        "demand", usage.future_demand(F.col("total"), F.col("factor"))
    )


def forecast_demand(resources: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per complete input row and scenario, with the scenario columns, `total` and `demand`."""
    return _apply_scenarios(with_total_usage(resources), scenarios)


def evaluate_scenarios(totals: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute `demand`, `can_meet`, `in_crisis`, `alert` and `advice` for each (entity, total) and scenario.

    `alert` is null unless the entity is in crisis. Capacity is unknown, so supply is assumed to equal current usage.
    """
    entity, total = F.col("entity"), F.col("total")
    in_crisis = usage.in_crisis(total, F.col("crisis_threshold"))
    return _apply_scenarios(totals, scenarios).select(
        "scenario_id",
        entity,
        total,
        "demand",
        usage.meets_demand(total, F.lit(None), F.col("factor")).alias("can_meet"),
        in_crisis.alias("in_crisis"),
        F.when(in_crisis, usage.alert_message(entity)).alias("alert"),
        F.array_join(usage.advice_lines(entity, in_crisis), " ").alias("advice"),
    )


def max_supported_growth(resources: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return rows whose `supply` meets demand in at least one scenario, with `scenarios_met` and `highest_factor`."""
    total = F.col("total")
    capacity = F.col("capacity")
    factor_type = scenarios.schema["factor"].dataType
    factors = [
        F.lit(scenario.factor).cast(factor_type) for scenario in _settings(scenarios)
    ]
    met_factors = F.array(
        *[
            F.when(usage.meets_demand(total, capacity, factor), factor)
            for factor in factors
        ]
    )
    evaluated_df = with_columns_no_pushdown(
        with_total_usage(resources), {"_met": met_factors.cast(ArrayType(factor_type))}
    )
    summary_columns = {
        "supply": usage.supply(total, capacity),
        "scenarios_met": sum_columns(
            F.get("_met", i).isNotNull().cast("int") for i in range(len(factors))
        ),
        "highest_factor": F.array_max("_met"),
    }
    return (
        evaluated_df.withColumns(summary_columns)
        .filter(F.col("scenarios_met") > 0)
        .drop("_met")
    )


def summarise_scenarios(
    resources: DataFrame, scenarios: DataFrame, group_col: str = "basin_id"
) -> DataFrame:
    """Aggregate usage, demand, shortfall and crisis counts by scenario and group.

    Shortfall is computed per row, so a surplus in one row never offsets a deficit in another.
    """
    demand_args = F.col("total"), F.col("capacity"), F.col("factor")
    is_unmet = ~usage.meets_demand(*demand_args)
    forecast_df = forecast_demand(drop_null_rows(resources, [group_col]), scenarios)
    summary_df = forecast_df.groupBy("scenario_id", "factor", group_col).agg(
        F.count("*").alias("row_count"),
        F.sum("total").alias("total_use"),
        usage.future_demand(F.sum("total"), F.col("factor")).alias("total_demand"),
        F.count_if(is_unmet).alias("unmet_rows"),
        sum_or_zero(F.when(is_unmet, usage.shortfall(*demand_args))).alias("shortfall"),
        F.count_if(usage.in_crisis(F.col("total"), F.col("crisis_threshold"))).alias(
            "crisis_rows"
        ),
    )
    return summary_df.drop("factor")


def crisis_alerts(totals: DataFrame, threshold: int = CRISIS_THRESHOLD) -> DataFrame:
    """Filter to rows whose `total` indicates a crisis and add an alert `message`."""
    crisis_df = totals.filter(usage.in_crisis(F.col("total"), threshold))
    return crisis_df.withColumn("message", usage.alert_message(F.col("entity")))


def build_recommendations(
    resources: DataFrame, threshold: int = CRISIS_THRESHOLD
) -> DataFrame:
    """Explode each row with a non-null entity into one row per `advice` line.

    Rows with a null measure are treated as not in crisis.
    """
    in_crisis = F.coalesce(usage.in_crisis(usage.total_use(), threshold), F.lit(False))
    assessed_df = drop_null_rows(resources, ["entity"]).withColumn(
        "in_crisis", in_crisis
    )
    exploded_advice = F.posexplode(
        usage.advice_lines(F.col("entity"), F.col("in_crisis"))
    ).alias("advice_no", "advice")
    return assessed_df.select("*", exploded_advice).withColumn(
        "advice_no", F.col("advice_no") + 1
    )
