"""Compare counties with their state, with each other and with earlier years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.aggregates import partial_agg_terms, finalize_mean
from caregauge.functions.numbers import is_percent
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.picks import top_per_group
from caregauge.plans.benchmarks import SCOPES, compute_local_averages, place_tallies
from caregauge.plans.observations import (
    filter_catalogued,
    get_current_values,
    get_valid_rates,
)
from caregauge.plans.scopes import scope_totals
from caregauge.sources.folders import materialize

_MEASURE_YEAR_KEY = ("measure_name", "data_year")


def weighted_rates(
    observations: DataFrame, catalog: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute yearly population-weighted local, state and national rates, and estimated cases per county."""
    place_rows = (
        get_valid_rates(observations, catalog, "population")
        .filter(F.col("population") > 0)
        .withColumn("weighted", F.col("population") * F.col("data_value"))
        .drop("data_value")
    )
    return scope_totals(place_rows, members, _MEASURE_YEAR_KEY).select(
        "county_id",
        *_MEASURE_YEAR_KEY,
        *(
            (F.col(f"{scope}.weighted") / F.col(f"{scope}.population")).alias(
                f"{scope}_rate"
            )
            for scope in SCOPES
        ),
        F.col("local.population").alias("local_population"),
        (F.col("local.weighted") / 100).alias("estimated_cases"),
    )


def yearly_trends(
    observations: DataFrame, catalog: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each county's yearly ``excess`` over the state mean, ``gap`` to the target and change in excess."""
    place_rows = (
        get_valid_rates(observations, catalog)
        .withColumns(partial_agg_terms(F.col("data_value")))
        .drop("data_value")
    )
    local_mean = F.col("local_mean")
    state_mean = F.col("state_mean")
    excess = local_mean - state_mean
    year_window = Window.partitionBy("county_id", "measure_name").orderBy("data_year")
    return (
        scope_totals(place_rows, members, _MEASURE_YEAR_KEY)
        .withColumns(
            {
                "local_mean": finalize_mean(F.col("local")),
                "state_mean": finalize_mean(F.col("state")),
            }
        )
        .join(catalog, "measure_name")
        .select(
            "county_id",
            *_MEASURE_YEAR_KEY,
            local_mean,
            state_mean,
            excess.alias("excess"),
            (F.col("target_value") - local_mean).alias("gap"),
            F.lag("data_year").over(year_window).alias("previous_year"),
            (excess - F.lag(excess).over(year_window)).alias("excess_change"),
        )
    )


def find_distorted_averages(
    observations: DataFrame, catalog: DataFrame, members: DataFrame
) -> DataFrame:
    """Find published local averages that change when duplicate, superseded and out-of-range values are removed."""
    valid_rows = get_current_values(filter_catalogued(observations, catalog)).filter(
        is_percent(F.col("data_value"))
    )
    published_avgs, clean_avgs = (
        compute_local_averages(place_tallies(df, catalog), members)
        .withColumnRenamed("local_avg", name)
        .drop("state_name")
        for df, name in ((observations, "local_avg"), (valid_rows, "clean_avg"))
    )
    return (
        published_avgs.join(clean_avgs, ["county_id", "measure_name"], "left")
        .filter(~F.col("local_avg").eqNullSafe(F.col("clean_avg")))
        .withColumn("distortion", F.col("local_avg") - F.col("clean_avg"))
    )


def rank_counties_by_measure(averages: DataFrame) -> DataFrame:
    """Rank counties by descending ``local_avg`` within their state and nationally. Ties share a rank.

    Rounded percentages have only about a thousand distinct values, so ranks are computed from the
    county count per value, which avoids sorting the county rows.
    """
    averages = materialize(averages)
    group_keys = ["state_name", "measure_name", "local_avg"]
    county_count = F.sum("count")

    def count_counties(*partition_cols: str) -> tuple[Column, Column]:
        """Return the partition's total county count and its cumulative count up to and including the current value."""
        window = Window.partitionBy(*partition_cols)
        return county_count.over(window), county_count.over(window.orderBy("local_avg"))

    state_total, state_cumulative = count_counties("measure_name", "state_name")
    national_total, national_cumulative = count_counties("measure_name")
    value_counts = averages.groupBy(*group_keys).count()
    ranks = value_counts.select(
        *group_keys,
        (1 + national_total - national_cumulative).cast("int").alias("national_rank"),
        (1 + state_total - state_cumulative).cast("int").alias("state_rank"),
        (100 * national_cumulative / national_total).alias("national_percentile"),
    )
    return join_group_aggregates(averages, ranks, group_keys).select(
        "county_id", *group_keys, "state_rank", "national_rank", "national_percentile"
    )


def top_disparities(averages: DataFrame, k: int = 3) -> DataFrame:
    """Return each county's top ``k`` measures by absolute relative difference from the state average."""
    local_avg = F.col("local_avg")
    state_avg = F.col("state_avg")
    gaps = averages.withColumn(
        "relative_gap", F.when(state_avg > 0, F.try_divide(local_avg, state_avg) - 1)
    )
    order_by = [F.abs("relative_gap").desc_nulls_last(), "measure_name"]
    return (
        top_per_group(gaps, ["county_id"], order_by, k, "disparity_rank")
        .filter(F.col("relative_gap").isNotNull())
        .select(
            "county_id",
            "disparity_rank",
            "category",
            "measure_name",
            local_avg,
            state_avg,
            "relative_gap",
        )
    )
