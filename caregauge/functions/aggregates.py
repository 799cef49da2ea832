"""Aggregate functions that ignore nulls and do not depend on partitioning.

Floating-point sums depend on summation order, which can change how a mean such as 12.35 rounds when
it is published with one decimal. To avoid this, each value is split into whole units and billionths.
Both are integers, which doubles add exactly, so partial aggregates can be combined in any order and
over any number of stages without the cost of decimal arithmetic on every row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_agg_terms(value: Column) -> dict[str, Column]:
    """Split a value into named additive terms. Sum each term to get a group's partial aggregate."""
    units = F.rint(value)
    return {
        "units": units,
        "billionths": F.rint((value - units) * 1e9),
        "n_values": value.isNotNull().cast("bigint"),
    }


def finalize_sum(partial_agg: Column) -> Column:
    """Return the double nearest to the decimal sum in a partial aggregate struct."""
    units, billionths = (
        partial_agg[field].try_cast("decimal(24,0)")
        for field in ("units", "billionths")
    )
    return F.coalesce(
        (units + billionths * Decimal("1e-9")).cast("double"), partial_agg["units"]
    )


def finalize_mean(partial_agg: Column) -> Column:
    """Return the mean of a partial aggregate struct, or null if it has no values."""
    return F.try_divide(finalize_sum(partial_agg), partial_agg["n_values"])


def _sum_partial_agg_terms(value: Column) -> Column:
    return F.struct(
        *(F.sum(term).alias(name) for name, term in partial_agg_terms(value).items())
    )


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the unweighted mean of the non-null values, or null if there are none."""
    return finalize_mean(_sum_partial_agg_terms(value))


def sum_or_zero(value: Column) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def first_non_null(value: Column, position: Column) -> Column:
    """Aggregate function: return the non-null value with the lowest position."""
    return F.min_by(value, F.when(value.isNotNull(), position))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of non-null values with a positive weight, or null if there are none."""
    weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.sum(value * weight) / F.sum(weight)
