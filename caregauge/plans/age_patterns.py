"""Aggregations of the age band profile across states, years and age bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.aggregates import sum_or_zero, weighted_mean
from caregauge.operators.columns import unpivot_groups
from caregauge.plans.exports import REPORT_KEY
from caregauge.plans.recipes import BANDS, KINDS
from caregauge.sources.folders import materialize


def state_profile(profile: DataFrame, counties: DataFrame) -> DataFrame:
    """Roll up the profile to state and national level, summing counts and weighting percents by population."""
    total_pop = F.col("total_pop")
    agg_exprs = [
        F.count("*").alias("n_counties"),
        sum_or_zero(total_pop).alias("total_pop"),
    ]
    for kind in KINDS:
        agg_exprs.append(sum_or_zero(F.col(f"{kind}_count")).alias(f"{kind}_count"))
        agg_exprs.append(
            weighted_mean(F.col(f"{kind}_percent"), total_pop).alias(f"{kind}_percent")
        )
    state_keys = ["state_name", "survey_year", "band"]
    scope = F.when(F.grouping("state_name") == 0, "state").otherwise("national")
    totals = (
        profile.join(counties, "county_id")
        .groupingSets([state_keys, ["survey_year", "band"]], *state_keys)
        .agg(*agg_exprs, scope.alias("scope"))
    )
    return totals.select("scope", *totals.columns[:-1])


def standardized_rates(profile: DataFrame) -> DataFrame:
    """Compute each county's age-standardized rates, using that year's overall age distribution as weights."""
    profile = materialize(profile)
    band_pop = F.col("people")
    weights = (
        profile.groupBy("survey_year", "band")
        .agg(sum_or_zero(F.col("total_pop")).alias("people"))
        .withColumn(
            "weight",
            F.try_divide(
                band_pop, F.sum(band_pop).over(Window.partitionBy("survey_year"))
            ),
        )
    )
    return (
        _non_null_rates(profile.join(weights, ["survey_year", "band"]))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum(F.col("weight") * F.col("band_percent")).alias(
                "standardized_percent"
            ),
            F.count("*").alias("n_bands"),
        )
        .filter(F.col("n_bands") == len(BANDS))
        .drop("n_bands")
    )


def year_over_year_changes(profile: DataFrame) -> DataFrame:
    """Compute the change in each band's rate and count since the last year with a non-null rate."""
    series_keys = ("county_id", "band", "report_kind")
    previous = F.lag(F.struct("survey_year", "band_percent", "band_count"))
    return (
        _non_null_rates(profile)
        .withColumn(
            "previous",
            previous.over(Window.partitionBy(*series_keys).orderBy("survey_year")),
        )
        .filter(F.col("previous").isNotNull())
        .select(
            *series_keys,
            "survey_year",
            F.col("previous.survey_year").alias("previous_year"),
            "band_percent",
            F.col("previous.band_percent").alias("previous_percent"),
            (F.col("band_percent") - F.col("previous.band_percent")).alias(
                "point_change"
            ),
            (F.col("band_count") - F.col("previous.band_count")).alias("count_change"),
        )
    )


def find_extreme_bands(profile: DataFrame) -> DataFrame:
    """Return the bands with the highest and lowest rate in each report, breaking ties by the younger band."""
    highest = F.col("highest")
    lowest = F.col("lowest")
    return (
        _non_null_rates(profile)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").cast("int").alias("n_bands"),
            F.max(F.struct("band_percent", -F.col("band_rank"), "band")).alias(
                "highest"
            ),
            F.min(F.struct("band_percent", "band_rank", "band")).alias("lowest"),
        )
        .filter(F.col("n_bands") >= 2)
        .select(
            *REPORT_KEY,
            "n_bands",
            highest["band"].alias("highest_band"),
            highest["band_percent"].alias("highest_percent"),
            lowest["band"].alias("lowest_band"),
            lowest["band_percent"].alias("lowest_percent"),
            F.try_divide(highest["band_percent"], lowest["band_percent"]).alias(
                "rate_ratio"
            ),
        )
    )


def _non_null_rates(profile: DataFrame) -> DataFrame:
    groups = {
        kind: {"band_percent": f"{kind}_percent", "band_count": f"{kind}_count"}
        for kind in KINDS
    }
    return unpivot_groups(profile, "report_kind", groups).filter(
        F.col("band_percent").isNotNull()
    )
