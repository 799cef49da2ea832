"""Statistics across places: quantiles, outliers, correlations and a PCA-based health index."""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.medians import median_and_mad
from caregauge.operators.moments import pairwise_moments
from caregauge.plans.observations import (
    CRUDE_FIGURE_KEY,
    PLACE_KEY,
    filter_catalogued,
    get_crude_figures,
    number_measures,
    get_valid_rates,
)
from caregauge.sources.folders import materialize

STATE_FIGURE_KEY = ("state_name", "measure_name", "data_year")

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
_MIN_DEVIATION = 1e-9
# A variance below this fraction of the mean square is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


def measure_quantiles(
    observations: DataFrame, catalog: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles of each measure's crude values, by state and nationally."""
    crude = filter_catalogued(observations, catalog).filter(
        (F.col("value_type") == "Crude") & F.col("data_value").isNotNull()
    )
    state_key = ["measure_name", "state_name"]
    percentiles = (10, 50, 90)
    return (
        crude.groupingSets([state_key, ["measure_name"]], *state_key)
        .agg(
            F.when(F.grouping("state_name") == 0, "state")
            .otherwise("national")
            .alias("scope"),
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "data_value", [p / 100 for p in percentiles], round(1 / rank_error)
            ).alias("found"),
        )
        .filter(F.col("state_name").isNotNull() | (F.col("scope") == "national"))
        .select(
            "measure_name",
            "scope",
            "state_name",
            "n_values",
            *(
                F.col("found")[index].alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def place_outliers(
    observations: DataFrame, min_places: int = 5, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outliers by modified z-score within each state, measure and year. These may be hot spots or typos."""
    figures = materialize(
        get_crude_figures(observations).filter(F.col("data_value").isNotNull())
    )
    state_stats = median_and_mad(figures, STATE_FIGURE_KEY, "data_value").filter(
        (F.col("n") >= min_places) & (F.col("median_deviation") >= _MIN_DEVIATION)
    )
    deviation = F.col("data_value") - F.col("state_median")
    z_score = F.try_divide(_MAD_SCALE * deviation, F.col("median_deviation"))
    return (
        join_group_aggregates(figures, materialize(state_stats), STATE_FIGURE_KEY)
        .withColumnRenamed("median", "state_median")
        .select(
            *CRUDE_FIGURE_KEY,
            "data_value",
            "state_median",
            "median_deviation",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def measure_correlations(
    observations: DataFrame, catalog: DataFrame, min_places: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each pair of catalog measures by year, over the places that have both."""
    measures, n = number_measures(catalog), F.col("n")
    place_values = _latest_values(
        get_valid_rates(observations, catalog), [*PLACE_KEY, "data_year"], measures
    )

    def scaled_cov(x: str, y: str) -> Column:
        return n * F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}")

    has_variance = reduce(
        operator.and_,
        (scaled_cov(x, x) > _NOISE_TOLERANCE * n * F.col(f"sum_{x}{x}") for x in "ab"),
    )
    return (
        pairwise_moments(place_values, "values", ["data_year"])
        .filter((F.col("a") < F.col("b")) & (n >= min_places))
        .join(measures.toDF("measure_a", "a"), "a")
        .join(measures.toDF("measure_b", "b"), "b")
        .select(
            "data_year",
            "measure_a",
            "measure_b",
            n.cast("bigint").alias("n_places"),
            F.when(
                has_variance,
                scaled_cov("a", "b")
                / F.sqrt(scaled_cov("a", "a") * scaled_cov("b", "b")),
            ).alias("correlation"),
        )
    )


def health_index(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score each place on the first principal component of the latest standardized measure values.

    Missing measures are imputed with the mean. Only the measure-by-measure matrix is collected to the driver.
    """
    place_values = materialize(
        _latest_values(
            get_valid_rates(observations, catalog), PLACE_KEY, number_measures(catalog)
        )
    )
    component = place_values.sparkSession.createDataFrame(
        _first_principal_component(pairwise_moments(place_values, "values").toArrow())
    )
    contribution = ((F.col("value") - F.col("mean")) * F.col("weight")).cast(
        "decimal(28, 14)"
    )
    return (
        place_values.select(*PLACE_KEY, F.inline("values"))
        .join(component, "number")
        .groupBy(*PLACE_KEY)
        .agg(
            F.count("*").cast("int").alias("n_measures"),
            F.sum(contribution).cast("double").alias("health_index"),
        )
    )


def _latest_values(
    rates: DataFrame, group_keys: Sequence[str], measures: DataFrame
) -> DataFrame:
    """Return one row per group with ``values``, an array of each available measure's number and latest value.

    Values are scaled by 10, which makes published values whole numbers that sum without rounding error.
    """
    entry = F.struct(
        F.col("measure_no").alias("number"),
        "data_year",
        (10 * F.col("data_value")).alias("value"),
    )
    grouped = (
        rates.join(measures, "measure_name")
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
    )
    latest = F.filter(
        "all", lambda x, i: ~x["number"].eqNullSafe(F.get("all", i + 1)["number"])
    )
    return grouped.select(
        *group_keys,
        F.transform(latest, lambda x: x.dropFields("data_year")).alias("values"),
    )


def _first_principal_component(moments: pa.Table) -> pa.Table:
    """Return each variable's ``number``, ``mean`` and ``weight`` (its loading divided by its standard deviation)."""
    variable_ids = np.unique(moments["a"])
    a, b = (np.searchsorted(variable_ids, moments[name]) for name in "ab")
    n, sum_a, sum_b, sum_ab = (
        moments[name].to_numpy() for name in ("n", "sum_a", "sum_b", "sum_ab")
    )
    diagonal = np.flatnonzero(a == b)[np.argsort(a[a == b])]
    means = sum_a[diagonal] / n[diagonal]
    mean_squares = sum_ab[diagonal] / n[diagonal]
    variances = mean_squares - means**2
    weights = (
        np.where(variances > _NOISE_TOLERANCE * mean_squares, variances, np.inf) ** -0.5
    )
    if weights.any():
        scatter_matrix = np.zeros((len(variable_ids), len(variable_ids)))
        scatter_matrix[a, b] = (
            sum_ab - means[b] * sum_a - means[a] * sum_b + n * means[a] * means[b]
        )
        loadings = np.linalg.eigh(
            scatter_matrix * np.outer(weights, weights), UPLO="U"
        ).eigenvectors[:, -1]
        weights *= loadings if loadings.sum() >= 0 else -loadings
    return pa.table({"number": variable_ids, "mean": means, "weight": weights})
