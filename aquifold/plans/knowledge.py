"""Evaluate all rules against a stored fact base for every scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import WIDE_DECIMAL_TYPE, sum_or_zero
from aquifold.operators.facts import entity_totals
from aquifold.operators.rules import evaluate_scenarios
from aquifold.sources.outputs import Outputs


def write_rule_results(
    facts: DataFrame, scenarios: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the per-entity `totals` table and the derived `answers` table, partitioned by scenario.

    Rules are evaluated on each entity's minimum total. Each result also includes `global_total`, the sum over all
    fact combinations of all entities. Facts are shuffled once, after map-side aggregation, and the combinations are
    never materialised.
    """
    totals_df = outputs.write("totals", entity_totals(facts))
    global_total = F.lit(
        totals_df.agg(sum_or_zero(F.col("summed_totals"))).first()[0]
    ).cast(WIDE_DECIMAL_TYPE)
    results_df = evaluate_scenarios(
        totals_df.select("entity", "total"), scenarios
    ).withColumn("global_total", global_total)
    return outputs.write("answers", results_df, ["scenario_id"])
