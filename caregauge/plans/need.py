"""Relate poverty and insurance rates to health outcomes to support funding decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.picks import top_per_group
from caregauge.plans.edits import Dashboard
from caregauge.plans.exports import filter_by_recipe_kinds
from caregauge.plans.headlines import get_latest_rates
from caregauge.plans.profile import band_profile
from caregauge.plans.recipes import BANDS, POVERTY, UNINSURED
from caregauge.plans.scorecards import shared_sheets
from caregauge.plans.sheets import SCORED_COLUMNS, score
from caregauge.sources.folders import materialize

_NEED_KINDS = (POVERTY.kind, UNINSURED.kind)
# Predictors whose squared correlation is within this tolerance of 1 are collinear, up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def rank_counties_by_need(
    exports: DataFrame,
    counties: DataFrame,
    averages: DataFrame,
    dashboard: Dashboard,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` counties per state by poverty rate plus uninsured rate, with supporting metrics.

    The metrics are child poverty, the number of measures in ``averages`` above the state average, and the number
    of goals with ``danger`` status on the shared sheet. They are computed for the top counties only.
    """
    # Add as decimals so that floating-point error does not break ties.
    need_score = F.col("poverty_percent").cast("decimal(18,15)") + F.col(
        "uninsured_percent"
    ).cast("decimal(18,15)")
    scored = (
        get_latest_rates(exports, _NEED_KINDS)
        .join(counties, "county_id")
        .withColumn("need_score", need_score)
    )
    top_counties = materialize(
        top_per_group(
            scored, ["state_name"], [F.desc("need_score"), "county_id"], k, "need_rank"
        )
    )

    county_year_key = ["county_id", "survey_year"]
    poverty_exports = filter_by_recipe_kinds(exports, [POVERTY]).join(
        top_counties, county_year_key, "semi"
    )
    child_poverty = (
        band_profile(poverty_exports, [POVERTY])
        .filter(F.col("band") == BANDS[0])
        .select(
            *county_year_key, F.col("poverty_percent").alias("child_poverty_percent")
        )
    )

    above_state_counts = (
        averages.join(top_counties, "county_id", "semi")
        .groupBy("county_id")
        .agg(
            F.count_if(F.col("local_avg") > F.col("state_avg")).alias(
                "measures_above_state"
            )
        )
    )
    danger_counts = (
        score(shared_sheets(dashboard.of_counties(top_counties), SCORED_COLUMNS))
        .groupBy("county_id")
        .agg(F.count_if(F.col("status") == "danger").alias("goals_in_danger"))
    )
    return (
        top_counties.join(child_poverty, county_year_key, "left")
        .join(above_state_counts, "county_id", "left")
        .join(danger_counts, "county_id", "left")
        .select(
            "state_name",
            "need_rank",
            *county_year_key,
            F.col("need_score").cast("double"),
            "child_poverty_percent",
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("measures_above_state", "goals_in_danger")
            ),
        )
    )


def fit_poverty_regression(
    exports: DataFrame, local_averages: DataFrame, min_counties: int = 4
) -> DataFrame:
    """Fit a least squares regression of county averages on poverty and uninsured rates for each measure.

    With two predictors, the covariances give a closed-form solution, so one aggregation fits all measures.
    """
    samples = materialize(
        local_averages.join(get_latest_rates(exports, _NEED_KINDS), "county_id")
    )
    poverty = F.col("poverty_percent")
    uninsured = F.col("uninsured_percent")
    outcome = F.col("local_avg")
    var_poverty = F.var_pop(poverty)
    var_uninsured = F.var_pop(uninsured)
    cov_predictors = F.covar_pop(poverty, uninsured)
    cov_poverty_outcome = F.covar_pop(poverty, outcome)
    cov_uninsured_outcome = F.covar_pop(uninsured, outcome)
    determinant = var_poverty * var_uninsured - cov_predictors * cov_predictors
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_poverty * var_uninsured, determinant
    )
    poverty_slope = (
        cov_poverty_outcome * var_uninsured - cov_uninsured_outcome * cov_predictors
    ) / determinant
    uninsured_slope = (
        cov_uninsured_outcome * var_poverty - cov_poverty_outcome * cov_predictors
    ) / determinant
    models = samples.groupBy("measure_name").agg(
        (
            F.avg(outcome)
            - poverty_slope * F.avg(poverty)
            - uninsured_slope * F.avg(uninsured)
        ).alias("intercept"),
        poverty_slope.alias("poverty_slope"),
        uninsured_slope.alias("uninsured_slope"),
        F.count("*").alias("n_counties"),
    )
    valid_models = materialize(
        models.filter(
            (F.col("n_counties") >= min_counties) & F.col("intercept").isNotNull()
        )
    )
    prediction = (
        F.col("intercept")
        + F.col("poverty_slope") * poverty
        + F.col("uninsured_slope") * uninsured
    )
    return samples.join(valid_models, "measure_name").select(
        "county_id",
        "measure_name",
        outcome,
        prediction.alias("expected_avg"),
        "poverty_slope",
        "uninsured_slope",
        "n_counties",
    )
