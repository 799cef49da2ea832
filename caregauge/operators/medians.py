"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.ordered import (
    has_large_group,
    with_running_columns,
    running_total,
)
from caregauge.sources.folders import materialize


def median_and_mad(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``n``, ``median`` and ``median_deviation`` (the median absolute deviation).

    Rows are first aggregated to a count per distinct value, and both medians are derived from
    running totals of those counts. ``column`` must not contain nulls.
    """
    counts = materialize(df.groupBy(*keys, column).count())
    split = has_large_group(counts, keys)
    counts_with_size = join_group_aggregates(
        counts, counts.groupBy(*keys).agg(F.sum("count").alias("n")), keys
    )

    def weighted_median(
        counts_df: DataFrame,
        order_by: Sequence[str],
        name: str,
        extra_keys: Sequence[str],
    ) -> DataFrame:
        twice_cum_count = 2 * F.col("seen")
        n = F.col("n")
        value = F.col(order_by[0])
        lower, upper = (
            F.min(F.when(condition, value))
            for condition in (twice_cum_count >= n, twice_cum_count > n)
        )
        running = with_running_columns(
            counts_df, keys, order_by, split=split, seen=running_total(F.col("count"))
        )
        return running.groupBy(*keys, *extra_keys).agg(
            ((lower + upper) / 2).alias(name)
        )

    medians = weighted_median(counts_with_size, [column], "median", ["n"])
    deviations = join_group_aggregates(counts, medians, keys).withColumn(
        "distance", F.abs(F.col(column) - F.col("median"))
    )
    return weighted_median(
        deviations, ["distance", column], "median_deviation", ["n", "median"]
    )
