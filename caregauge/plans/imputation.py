"""Impute suppressed figures so that small places are not excluded from local averages.

An estimate has three parts: a baseline for the state, measure and year computed from other places; the
place's own deviation from that baseline in other years; and a ridge regression correction based on its
deviations on all measures.

No estimate depends on its own target value, so observed figures can be used to validate the model. Places are
hashed into cyclically ordered folds. Each fold takes its baselines from the next few folds. To prevent leakage,
its regression is trained only on folds close enough that their own baselines do not wrap around to include it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.numbers import is_percent
from caregauge.operators.moments import pairwise_moments
from caregauge.plans.observations import (
    CRUDE_FIGURE_KEY,
    PLACE_KEY,
    filter_catalogued,
    get_crude_figures,
    number_measures,
)
from caregauge.sources.folders import materialize

_BASELINE_FOLDS = 4
_TRAINING_FOLDS = 3
_FOLDS = _BASELINE_FOLDS + _TRAINING_FOLDS + 1

# Values are scaled to whole hundredths so that sums do not depend on summation order.
_SCALE = 100
_DEFAULT_ESTIMATE = 50 * _SCALE
# Prior weights, in number of observations, that shrink state effects and coefficients toward zero.
_STATE_PRIOR = 10
_RIDGE_PRIOR = 30

_BASELINE_KEY = ["fold", "state_name", "measure_name", "data_year"]
_MODEL_KEY = ["fold", "measure_no", "has_history"]
_MODEL_SCHEMA = "fold bigint, measure_no int, has_history boolean, numbers array<int>, values array<double>"
# Measures are numbered from 1, which leaves 0 for the target variable.
_RESIDUAL_VARIABLE_NO = 0


def impute_figures(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every current crude figure of a catalogued measure, suppressed or not, with an ``estimate`` in [0, 100]."""
    value = F.col("data_value")
    figures = materialize(
        get_crude_figures(filter_catalogued(observations, catalog)).withColumns(
            {
                "fold": F.pmod(F.xxhash64(*PLACE_KEY), _FOLDS),
                "known": F.when(is_percent(value), F.rint(value * _SCALE)),
            }
        )
    )
    deviations = figures.join(_compute_baselines(figures), _BASELINE_KEY).withColumn(
        "departure", F.col("known") - F.col("baseline")
    )
    examples = _build_examples(
        materialize(
            _build_place_features(
                deviations.join(number_measures(catalog), "measure_name")
            )
        )
    )
    terms = F.map_zip_with(
        F.map_from_entries("features"),
        "coefficients",
        lambda _, x, c: F.zeroifnull(x * c),
    )
    correction = F.aggregate(F.map_values(terms), F.lit(0.0), lambda acc, x: acc + x)
    estimate = (F.col("expected") + F.coalesce(correction, F.lit(0.0))) / _SCALE
    return examples.join(
        materialize(_fit_ridge_models(examples)), _MODEL_KEY, "left"
    ).select(
        *CRUDE_FIGURE_KEY,
        value,
        F.round(F.least(F.greatest(estimate, F.lit(0.0)), F.lit(100.0)), 4).alias(
            "estimate"
        )
    )


def _replicate_to_earlier_folds(df: DataFrame, n_folds: int) -> DataFrame:
    target_folds = F.array(
        *(F.pmod(F.col("fold") - offset, _FOLDS) for offset in range(1, n_folds + 1))
    )
    return df.withColumn("fold", F.explode(target_folds))


def _compute_baselines(figures: DataFrame) -> DataFrame:
    """Compute the baseline for each fold, state, measure and year: the national mean plus the state effect."""
    fold_stats = materialize(
        figures.groupBy(*_BASELINE_KEY).agg(
            F.sum("known").alias("total"), F.count("known").alias("n")
        )
    )
    out_of_fold_stats = _replicate_to_earlier_folds(
        fold_stats.where(F.col("n") > 0), _BASELINE_FOLDS
    )
    measure_key = ["fold", "measure_name"]
    year_key = [*measure_key, "data_year"]
    state_key = [*measure_key, "state_name"]
    mean = F.sum("total") / F.sum("n")
    year_means = out_of_fold_stats.groupBy(*year_key).agg(mean.alias("year_mean"))
    measure_means = out_of_fold_stats.groupBy(*measure_key).agg(
        mean.alias("measure_mean")
    )
    state_effect = F.sum(F.col("total") - F.col("n") * F.rint("year_mean")) / (
        F.sum("n") + _STATE_PRIOR
    )
    state_effects = (
        out_of_fold_stats.join(year_means, year_key)
        .groupBy(*state_key)
        .agg(state_effect.alias("state_effect"))
    )
    baseline = F.coalesce(
        "year_mean", "measure_mean", F.lit(_DEFAULT_ESTIMATE)
    ) + F.coalesce("state_effect", F.lit(0))
    joined = (
        fold_stats.join(year_means, year_key, "left")
        .join(measure_means, measure_key, "left")
        .join(state_effects, state_key, "left")
    )
    return materialize(
        joined.select(*_BASELINE_KEY, F.rint(baseline).alias("baseline"))
    )


def _build_place_features(deviations: DataFrame) -> DataFrame:
    """Return one row per place, with its ``figures`` and its mean deviation on each measure as ``features``."""
    deviation = F.col("departure")
    measure_no = F.col("measure_no")
    measure_window = Window.partitionBy(*PLACE_KEY, "measure_no")
    total = F.sum(deviation).over(measure_window)
    count = F.count(deviation).over(measure_window)
    n_other_years = count - deviation.isNotNull().cast("int")

    def rounded_mean(value_sum: Column, n: Column) -> Column:
        return F.coalesce(F.rint(F.try_divide(value_sum, n)), F.lit(0.0))

    # A place has one figure per measure and year, so groups are small. The window and groupBy share one shuffle.
    figure = F.struct(
        "measure_name",
        "measure_no",
        "data_year",
        "data_value",
        "baseline",
        deviation,
        "own",
        "has_history",
    )
    feature = F.struct(measure_no.alias("number"), F.col("mean").alias("value"))
    return (
        deviations.repartition(*PLACE_KEY)
        .withColumns(
            {
                "mean": rounded_mean(total, count),
                "own": rounded_mean(
                    total - F.coalesce(deviation, F.lit(0.0)), n_other_years
                ),
                "has_history": n_other_years > 0,
            }
        )
        .groupBy(*PLACE_KEY, "fold")
        .agg(
            F.collect_list(figure).alias("figures"),
            F.sort_array(F.collect_set(feature)).alias("features"),
        )
    )


def _build_examples(places: DataFrame) -> DataFrame:
    """Return one row per figure, with its place's ``features`` using the leave-one-out mean for the figure's measure."""
    leave_one_out_mean = F.col("own")
    deviation = F.col("departure")
    measure_no = F.col("measure_no")
    features = F.transform(
        "features",
        lambda x: F.when(
            x["number"] == measure_no, x.withField("value", leave_one_out_mean)
        ).otherwise(x),
    )
    return (
        places.select(*PLACE_KEY, "fold", "features", F.inline("figures"))
        .withColumns(
            {
                "features": features,
                "expected": F.col("baseline") + leave_one_out_mean,
                "surprise": deviation - leave_one_out_mean,
            }
        )
        .drop("baseline", "departure", "own")
    )


def _fit_ridge_models(examples: DataFrame) -> DataFrame:
    """Fit ridge ``coefficients`` per fold and measure, separately for figures with and without data for other years.

    Coefficients are keyed by measure number and cover only the measures that co-occur with the target measure.
    """

    def solve_ridge(moments: pd.DataFrame) -> pd.DataFrame:
        variable_ids = np.unique(moments["a"])
        cross_products = np.zeros((len(variable_ids), len(variable_ids)))
        np.add.at(
            cross_products,
            (
                variable_ids.searchsorted(moments["a"]),
                variable_ids.searchsorted(moments["b"]),
            ),
            moments["sum_ab"],
        )
        cross_products += np.triu(cross_products, 1).T
        gram = cross_products[1:, 1:]
        n = moments.loc[moments["b"] == _RESIDUAL_VARIABLE_NO, "n"].sum()
        penalty = _RIDGE_PRIOR * np.diag(gram.diagonal() / n + 1)
        coefficients = np.linalg.solve(gram + penalty, cross_products[0, 1:])
        return (
            moments[_MODEL_KEY]
            .head(1)
            .assign(numbers=[variable_ids[1:]], values=[coefficients])
        )

    residual = F.struct(
        F.lit(_RESIDUAL_VARIABLE_NO).alias("number"), F.col("surprise").alias("value")
    )
    training_examples = examples.where(F.col("surprise").isNotNull()).withColumn(
        "variables", F.array_append("features", residual)
    )
    moments = pairwise_moments(training_examples, "variables", _MODEL_KEY)
    return (
        _replicate_to_earlier_folds(
            moments.select(*_MODEL_KEY, "a", "b", "n", "sum_ab"), _TRAINING_FOLDS
        )
        .groupBy(*_MODEL_KEY)
        .applyInPandas(solve_ridge, _MODEL_SCHEMA)
        .select(
            *_MODEL_KEY, F.map_from_arrays("numbers", "values").alias("coefficients")
        )
    )
