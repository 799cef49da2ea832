"""Shrinkage estimation that stabilizes the noisy rates of small places using their state's pooled mean.

The between-place variance is estimated for each state, measure and year by the method of Paule and
Mandel (1982): it is the value at which the generalized Q statistic equals its degrees of freedom.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.plans.observations import CRUDE_FIGURE_KEY, get_valid_rates
from caregauge.plans.place_statistics import STATE_FIGURE_KEY
from caregauge.sources.folders import materialize

STANDARD_ERRORS_IN_INTERVAL = 3.92

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 60


def shrunken_rates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Shrink each rate that has a confidence interval toward ``pooled_mean`` by its ratio of sampling to total variance."""
    value = F.col("data_value")
    sampling_var = F.col("noise")
    between_var = F.col("between")
    pooled_mean = F.col("pooled_mean")
    standard_error = (
        F.col("high_limit") - F.col("low_limit")
    ) / STANDARD_ERRORS_IN_INTERVAL
    rates = materialize(
        get_valid_rates(observations, catalog, "low_limit", "high_limit")
        .filter(F.col("high_limit") > F.col("low_limit"))
        .select(
            *CRUDE_FIGURE_KEY,
            "data_value",
            (standard_error * standard_error).alias("noise"),
        )
    )
    return rates.join(_fit_groups(rates), list(STATE_FIGURE_KEY)).select(
        *CRUDE_FIGURE_KEY,
        value,
        pooled_mean,
        (
            pooled_mean
            + (value - pooled_mean) * between_var / (between_var + sampling_var)
        ).alias("shrunken_value"),
    )


def _fit_groups(rates: DataFrame) -> DataFrame:
    """Estimate ``between`` and ``pooled_mean`` per group. Each Newton step updates all groups in one aggregation."""
    # Places with the same interval width have the same weight in every iteration, so pre-aggregate them once.
    bucket_stats = materialize(
        rates.groupBy(*STATE_FIGURE_KEY, "noise").agg(
            F.count("*").alias("n"),
            F.avg("data_value").alias("mean"),
            F.var_pop("data_value").alias("variance"),
        )
    )
    n, mean = F.col("n"), F.col("mean")
    unweighted_mean = F.sum(n * mean) / F.sum(n)
    excess_variance = (
        F.sum(n * (mean * mean + F.col("variance") - F.col("noise"))) / F.sum(n)
        - unweighted_mean * unweighted_mean
    )
    estimates = bucket_stats.groupBy(*STATE_FIGURE_KEY).agg(
        unweighted_mean.alias("pooled_mean"),
        F.greatest(excess_variance, F.lit(0.0)).alias("between"),
    )
    step = _newton_step().alias("next")
    for _ in range(_MAX_ITERATIONS):
        grouped = bucket_stats.join(estimates, list(STATE_FIGURE_KEY)).groupBy(
            *STATE_FIGURE_KEY, "between", "pooled_mean"
        )
        estimates = materialize(grouped.agg(step).select(*STATE_FIGURE_KEY, "next.*"))
        if estimates.filter(~F.col("settled")).isEmpty():
            return estimates
    raise RuntimeError(
        f"the variance between places did not settle in {_MAX_ITERATIONS} passes"
    )


def _newton_step() -> Column:
    """Build the aggregate for a group's next ``between`` and ``pooled_mean``, with the convergence flag ``settled``.

    Newton's method is applied to 1/Q, which is concave and nearly linear, so it converges quickly and cannot diverge.
    """
    n = F.col("n")
    between_var = F.col("between")
    previous_mean = F.col("pooled_mean")
    weight = 1 / (F.col("noise") + between_var)
    # Centering on the previous mean keeps the sums small, which limits floating-point cancellation.
    offset = F.col("mean") - previous_mean
    moments = (n, n * offset, n * (offset * offset + F.col("variance")))
    w0, w1, w2 = (F.sum(weight * moment) for moment in moments)
    v0, v1, v2 = (F.sum(weight * weight * moment) for moment in moments)
    shift, dof = w1 / w0, F.sum(n) - 1
    q_stat = w2 - shift * w1
    slope = v2 - 2 * shift * v1 + shift * shift * v0
    unclamped_var = F.when(
        (dof > 0) & (slope > 0), between_var + q_stat / dof * (q_stat - dof) / slope
    )
    next_var = F.greatest(unclamped_var, F.lit(0.0))
    converged = F.abs(next_var - between_var) <= _TOLERANCE * (
        between_var + F.min("noise")
    )
    return F.struct(
        next_var.alias("between"),
        (previous_mean + shift).alias("pooled_mean"),
        converged.alias("settled"),
    )
