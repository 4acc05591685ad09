"""Business rules for water use, future demand and crisis detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import (
    WIDE_DECIMAL_TYPE,
    clamp_decimal,
    to_wide_decimal,
)

CRISIS_THRESHOLD = 100_000_000

# Recommendations for an entity in crisis, in output order.
CRISIS_TIPS = (
    "Reduce waste.",
    "Invest in water conservation infrastructure.",
    "Promote sustainable use of resources.",
)


def total_use(
    annual: str = "annual",
    per_capita: str = "per_capita",
    population: str = "population",
) -> Column:
    """Compute annual + per_capita * population without 64-bit overflow; null if any measure is null."""
    return (
        to_wide_decimal(F.col(annual))
        + to_wide_decimal(F.col(per_capita)) * to_wide_decimal(F.col(population))
    ).cast(WIDE_DECIMAL_TYPE)


def future_demand(total: Column, growth_factor: Column) -> Column:
    """Multiply the total by a decimal growth factor and return the double nearest to the exact product."""
    clamped = clamp_decimal(total)
    return F.when(clamped == total, (clamped * growth_factor).cast("double")).otherwise(
        total.cast("double") * growth_factor
    )


def supply(total: Column, capacity: Column) -> Column:
    """Return an entity's capacity, falling back to its current total use if the capacity is null."""
    return F.coalesce(capacity.cast(WIDE_DECIMAL_TYPE), total)


def meets_demand(total: Column, capacity: Column, growth_factor: Column) -> Column:
    """Return whether supply covers future demand, using exact decimal arithmetic."""
    clamped = clamp_decimal(total)
    return F.coalesce(to_wide_decimal(capacity), clamped) >= clamped * growth_factor


def shortfall(total: Column, capacity: Column, growth_factor: Column) -> Column:
    """Return future demand minus supply, subtracting as decimals where they fit to avoid cancellation error."""
    clamped = clamp_decimal(total)
    exact_diff = (
        clamped * growth_factor - F.coalesce(to_wide_decimal(capacity), clamped)
    ).cast("double")
    return F.when(clamped == total, exact_diff).otherwise(
        total.cast("double") * growth_factor - supply(total, capacity)
    )


def in_crisis(total: Column, threshold: Column | int = CRISIS_THRESHOLD) -> Column:
    """Return whether an entity's total is at or below the crisis threshold."""
    return total <= threshold


def alert_message(entity: Column) -> Column:
    """Build the crisis alert message for an entity."""
    return F.concat(
        F.lit("Water crisis in "), entity, F.lit(". Start emergency actions!")
    )


def advice_lines(entity: Column, is_crisis: Column) -> Column:
    """Return an array of the crisis tips, or of a single "satisfactory" message if the entity is not in crisis."""
    satisfactory_msg = F.concat(
        F.lit("Resource management in "), entity, F.lit(" is satisfactory at present.")
    )
    return F.when(is_crisis, F.lit(list(CRISIS_TIPS))).otherwise(
        F.array(satisfactory_msg)
    )
