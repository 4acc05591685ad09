"""Queries that optimise use and supply for allocation requests and validate manual plans against those requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from aquifold.operators import allocation
from aquifold.operators.allocation import VARIABLES, Constraint
from aquifold.plans.allocation import allocate_entities, release_within_bound
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table

COST_BOUND = 100


def _low_reserve_penalty(use: Column, supply: Column) -> Column:
    reserve_shortfall = allocation.excess(use.cast("long") + 2, supply)
    return 3 * reserve_shortfall * reserve_shortfall


# Custom planner constraints: keep 2 units in reserve (soft) and cap use plus supply at 12 units (hard).
RESERVE_RULES = (
    Constraint("thin_reserve", VARIABLES, _low_reserve_penalty, "soft"),
    Constraint(
        "shared_limit",
        VARIABLES,
        lambda use, supply: use.cast("long") + supply <= 12,
        "hard",
    ),
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allocation_requests")


def _read_proposals_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "allocation_proposals"), _read_requests(
        spark, data_dir
    )


def allocation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Solve the default problem for all entities in the base table under each cost bound and return the solution."""
    return allocate_entities(
        read_table(spark, data_dir, "water_use"), Outputs.at(spark, output_dir)
    )


def candidate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate (use, supply) pair for each request, with its overuse and underuse penalties."""
    candidates_df = allocation.candidates(_read_requests(spark, data_dir))
    return candidates_df.select(
        "request_id", *VARIABLES, "overuse_cost", "underuse_cost", "cost"
    )


def best_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost (use, supply) pair for each request and the number of candidates tied at that cost."""
    return allocation.cheapest(_read_requests(spark, data_dir)).select(
        "request_id", *VARIABLES, "cost", "optima"
    )


def bounded_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return assignments for problems solvable at a cost below 100. The rest are written with a rejection reason."""
    return release_within_bound(
        _read_requests(spark, data_dir), COST_BOUND, Outputs.at(spark, output_dir)
    )


def bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feasibility and pruning efficiency for each problem and each cost bound from 40 to 100."""
    return allocation.sweep_bounds(_read_requests(spark, data_dir))


def custom_constraint_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost candidate for each request under the two default penalties plus `RESERVE_RULES`."""
    return allocation.cheapest_under(
        _read_requests(spark, data_dir), (*allocation.PENALTIES, *RESERVE_RULES)
    )


def allocation_by_scarcity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often the optimal allocation falls below minimum use for scarce entities versus the others."""
    return allocation.compare_by_scarcity(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "water_use")
    )


def assignment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial cost of each proposal, counting only penalties whose variables are assigned."""
    costs_df = allocation.price_proposals(
        *_read_proposals_and_requests(spark, data_dir)
    )
    return costs_df.select(
        "proposal_id", "overuse_cost", "underuse_cost", "cost", "evaluated"
    )


def plan_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each plan has use <= supply and both within their domains. Unassigned variables are ignored."""
    return allocation.check_plans(*_read_proposals_and_requests(spark, data_dir))


def plan_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's regret: its cost minus the optimal cost for the same requests."""
    return allocation.plan_regret(*_read_proposals_and_requests(spark, data_dir))
