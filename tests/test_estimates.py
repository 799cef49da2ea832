"""Validate sketches and fitted models against brute-force results and held-out values."""

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caregauge.plans.coverage import estimate_place_coverage
from caregauge.plans.imputation import impute_figures
from caregauge.plans.observations import CRUDE_FIGURE_KEY, PLACE_KEY
from caregauge.plans.place_statistics import STATE_FIGURE_KEY
from caregauge.queries import observations, reports
from caregauge.queries.observations_sql import USABLE_RATES
from caregauge.queries.reports_sql import COUNTY_HEADLINE_RATES
from caregauge.sources.tables import Tables
from tests.builders import table, write_tables
from tests.support import get_data_dir, run_sql, collect_sorted_tuples


@pytest.fixture(params=("awkward", "realistic"))
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_data_dir("sf0.01")


def stored(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    df = stored(folder, "place_observations").merge(stored(folder, "measure_catalog"))
    df = df[(df.value_type == "Crude") & df.data_value.notna()]
    groups = {
        (measure, None): group.data_value
        for measure, group in df.groupby("measure_name")
    }
    groups |= {
        key: group.data_value
        for key, group in df.groupby(["measure_name", "state_name"])
    }
    for row in observations.approx_measure_quantiles(spark, folder).collect():
        values = groups.pop((row.measure_name, row.state_name))
        assert (row.n_values, row.scope) == (
            len(values),
            "national" if row.state_name is None else "state",
        )
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
    assert not groups


def test_place_count_is_exact_at_low_cardinality(spark, folder):
    df = stored(folder, "place_observations").dropna(
        subset=[*CRUDE_FIGURE_KEY, "data_value"]
    )
    groups = {(measure, None): group for measure, group in df.groupby("measure_name")}
    groups |= dict(iter(df.groupby(["measure_name", "data_year"])))
    expected = {
        key: (len(group), group.groupby(list(PLACE_KEY)).ngroups)
        for key, group in groups.items()
    }
    assert {
        row[:2]: row[2:]
        for row in observations.approx_place_coverage(spark, folder).collect()
    } == expected


def test_place_count_is_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    place_columns = {
        "place_name": F.col("id").cast("string"),
        "data_year": F.lit(2023),
        "data_value": F.lit(1.0),
    }
    df = spark.range(200_000).withColumns(
        place_columns | dict.fromkeys(("state_name", "measure_name"), F.lit("A"))
    )
    baseline = collect_sorted_tuples(
        estimate_place_coverage(df.coalesce(1)), "approx_places"
    )
    assert [estimate for (estimate,) in baseline] == pytest.approx(
        [200_000] * 2, rel=0.03
    )
    assert (
        collect_sorted_tuples(
            estimate_place_coverage(df.union(df).repartition(5)), "approx_places"
        )
        == baseline
    )


def _estimate_prior_by_bisection(
    values: np.ndarray, sampling_var: np.ndarray
) -> tuple[float, float]:
    low, high = 0.0, 1e5
    for _ in range(140):
        prior_var = (low + high) / 2
        mean = np.average(values, weights=1 / (sampling_var + prior_var))
        is_overdispersed = (
            len(values) > 1
            and np.sum((values - mean) ** 2 / (sampling_var + prior_var))
            > len(values) - 1
        )
        low, high = (prior_var, high) if is_overdispersed else (low, prior_var)
    return mean, prior_var


def test_shrunken_rates_match_reference(spark, folder):
    assert_shrunken_rates_match_reference(spark, folder)


def test_shrunken_rates_match_reference_with_extreme_interval_widths(spark, tmp_path):
    rng, rows = Random(8), []
    for state, place in product(range(300), range(6)):
        value = 50 + rng.uniform(-1, 1) * (0, 0.01, 40)[state % 3]
        half_width = 10 ** rng.uniform(-9, 4)
        place_key = {
            "state_name": f"S{state}",
            "place_name": f"P{place % (state % 7 + 1)}",
        }
        rows.append(
            place_key
            | {
                "data_value": value,
                "low_limit": value - half_width,
                "high_limit": value + half_width,
            }
        )
    assert_shrunken_rates_match_reference(
        spark, write_tables(tmp_path, place_observations=rows, measure_catalog=[{}])
    )


def assert_shrunken_rates_match_reference(spark, data_dir: str) -> None:
    expected = {}
    rates = run_sql(data_dir, USABLE_RATES).to_pandas().query("high_limit > low_limit")
    for _, group in rates.groupby(list(STATE_FIGURE_KEY)):
        values, sampling_var = (
            group.data_value.to_numpy(),
            ((group.high_limit - group.low_limit).to_numpy() / 3.92) ** 2,
        )
        mean, prior_var = _estimate_prior_by_bisection(values, sampling_var)
        keys = group[list(CRUDE_FIGURE_KEY)].itertuples(index=False, name=None)
        expected |= {
            key: (x, mean, mean + (x - mean) * prior_var / (prior_var + v))
            for key, x, v in zip(keys, values, sampling_var)
        }
    result = collect_sorted_tuples(observations.shrunken_place_rates(spark, data_dir))
    assert [row[:4] for row in result] == sorted(expected)
    np.testing.assert_allclose(
        [row[4:] for row in result], [expected[row[:4]] for row in result], atol=1e-8
    )


def test_health_index_matches_first_principal_component(spark, folder):
    rates = run_sql(folder, USABLE_RATES).to_pandas().sort_values("data_year")
    latest = rates.pivot_table(
        "data_value", list(PLACE_KEY), "measure_name", aggfunc="last"
    )
    standardized = ((latest - latest.mean()) / latest.std(ddof=0)).fillna(0)
    loadings = np.linalg.svd(standardized, full_matrices=False).Vh[0]
    result = (
        observations.place_health_index(spark, folder)
        .toPandas()
        .set_index(list(PLACE_KEY))
        .sort_index()
    )
    assert result.n_measures.to_dict() == latest.count(axis=1).to_dict()
    np.testing.assert_allclose(
        result.health_index,
        standardized @ (loadings * np.sign(loadings.sum())),
        atol=1e-8,
    )


def test_peers_and_clusters_use_latest_complete_year_per_county(spark, folder):
    rates = (
        run_sql(folder, COUNTY_HEADLINE_RATES).to_pandas().drop(columns="population")
    )
    rates = rates.set_index(["county_id", "survey_year"]).sort_index()
    points = (
        rates[((rates >= 0) & (rates <= 100)).all(axis=1)].groupby("county_id").tail(1)
    )
    distances = np.sort(
        np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    )[:, 1:6]
    peers = collect_sorted_tuples(
        reports.peer_counties(spark, folder), "county_id", "peer_rank", "distance"
    )
    np.testing.assert_allclose(
        [distance for _, _, distance in peers], distances.ravel()
    )
    clusters = collect_sorted_tuples(reports.county_clusters(spark, folder))
    assert [row[:2] for row in clusters] == list(points.index)
    assert {row[2] for row in clusters} == set(range(1, min(5, len(points)) + 1))


@pytest.mark.parametrize("scale", ("sf0.001", "sf0.01"))
def test_imputation_outperforms_measure_year_mean_baseline(spark, scale):
    df = (
        observations.impute_withheld_values(spark, get_data_dir(scale))
        .toPandas()
        .query("0 <= data_value <= 100")
    )
    baseline = df.groupby(["measure_name", "data_year"]).data_value.transform("mean")
    assert (df.estimate - df.data_value).abs().mean() <= 0.5 * (
        baseline - df.data_value
    ).abs().mean()


def test_imputation_uses_other_measures_for_single_year_data(spark):
    tables = Tables(spark, get_data_dir("sf0.01"))
    df = impute_figures(
        tables.observations.where("data_year = 2022"), tables.catalog
    ).toPandas()
    df = df.query("0 <= data_value <= 100")
    baseline = df.groupby("measure_name").data_value.transform("mean")
    assert (df.estimate - df.data_value).abs().mean() <= 0.7 * (
        baseline - df.data_value
    ).abs().mean()


def test_imputation_has_no_target_leakage(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    before = collect_sorted_tuples(impute_figures(tables.observations, tables.catalog))
    assert all(0 <= row[-1] <= 100 for row in before)
    index = next(
        index
        for index, row in enumerate(before)
        if row[-2] is not None and 10 < row[-2] < 20
    )
    is_target = F.struct(*CRUDE_FIGURE_KEY) == F.struct(*map(F.lit, before[index][:4]))
    modified_df = tables.observations.withColumn(
        "data_value", F.when(is_target, 99.0).otherwise(F.col("data_value"))
    )
    after = collect_sorted_tuples(
        impute_figures(modified_df.repartition(3), tables.catalog)
    )
    assert after[index] == (*before[index][:4], 99.0, before[index][-1])
    assert [row[-1] for row in after] != [row[-1] for row in before]


def test_imputation_falls_back_to_default_without_observed_values(spark):
    estimates_df = impute_figures(
        table(spark, "place_observations", [{}]), table(spark, "measure_catalog", [{}])
    )
    assert collect_sorted_tuples(estimates_df, "data_value", "estimate") == [(None, 50)]
