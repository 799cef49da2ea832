"""Benchmark tables with the local, state and national averages and the target for each catalogued measure.

Averages follow the published method: they are unweighted and include every observation row, including
duplicates, all years and all value types. See ``plans.comparisons`` for cleaned and weighted alternatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.aggregates import exact_mean, partial_agg_terms, finalize_mean
from caregauge.functions.numbers import round_nearest
from caregauge.operators.ordered import has_large_group, with_running_columns, position
from caregauge.plans.observations import PLACE_KEY, filter_catalogued
from caregauge.plans.scopes import local_totals, scope_totals
from caregauge.sources.tables import create_inline_table

SCOPES = ("local", "state", "national")
AVERAGES = tuple(f"{scope}_avg" for scope in SCOPES)
BENCHMARK_COLUMNS = ("category", "measure_name", *AVERAGES, "target_value")

_BENCHMARK_SCHEMA = (
    "category string, measure_name string, local_avg double, state_avg double, national_avg double, "
    "target_value double"
)
AREA_TABLE_SCHEMA = f"row_no int, {_BENCHMARK_SCHEMA}"
COUNTY_TABLE_SCHEMA = (
    f"county_id bigint, row_no int, entry_id bigint, {_BENCHMARK_SCHEMA}"
)


@dataclass(frozen=True)
class Area:
    """A group of places in one state that are reported together."""

    state: str
    places: Sequence[str]

    def in_state(self) -> Column:
        return F.col("state_name") == self.state

    def is_local(self) -> Column:
        """Match rows in this area by state and place, since place names are not unique across states."""
        return self.in_state() & F.col("place_name").isin(list(self.places))


class ManualRow(NamedTuple):
    """A manually entered benchmark row. Its values are not derived from observations and are never rounded."""

    category: str
    measure_name: str
    local_avg: float | None
    state_avg: float | None
    national_avg: float | None
    target_value: float | None


def area_averages(observations: DataFrame, catalog: DataFrame, area: Area) -> DataFrame:
    """Compute ``BENCHMARK_COLUMNS`` for one area in a single pass that shuffles one row per task and measure.

    Measures with no local rows are dropped; measures whose local values are all suppressed (null) are kept.
    """
    value = F.col("data_value")
    in_state = area.in_state()
    is_local = area.is_local()
    means = observations.groupBy("measure_name").agg(
        exact_mean(F.when(is_local, value)).alias("local_avg"),
        exact_mean(F.when(in_state, value)).alias("state_avg"),
        exact_mean(value).alias("national_avg"),
        F.count_if(is_local).alias("local_rows"),
    )
    observed_locally = _round_columns(means.filter(F.col("local_rows") > 0), AVERAGES)
    return observed_locally.join(catalog, "measure_name").select(*BENCHMARK_COLUMNS)


def area_table(
    observations: DataFrame,
    catalog: DataFrame,
    area: Area,
    manual_rows: Sequence[ManualRow] = (),
) -> DataFrame:
    """Build an area's numbered table: computed rows sorted by category and measure, then manual rows in input order."""
    entries = [(entry_no, *row) for entry_no, row in enumerate(manual_rows)]
    manual_df = create_inline_table(
        observations.sparkSession, entries, f"entry_no int, {_BENCHMARK_SCHEMA}"
    )
    rows = area_averages(observations, catalog, area).unionByName(
        manual_df, allowMissingColumns=True
    )
    # Safe to collect into one array: there is at most one row per catalog measure and per manual row.
    sorted_rows = rows.agg(
        F.sort_array(F.collect_list(F.struct("entry_no", *BENCHMARK_COLUMNS))).alias(
            "rows"
        )
    )
    numbered = sorted_rows.select(F.posexplode("rows").alias("index", "row"))
    return numbered.select((F.col("index") + 1).alias("row_no"), "row.*").drop(
        "entry_no"
    )


def place_tallies(
    observations: DataFrame, catalog: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Compute the partial aggregates per place and catalogued measure from which all scope averages are derived.

    Each entry in ``count_conditions`` adds a column counting the matching rows. Supports streaming input.
    """
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    sums = (
        F.sum(term).alias(name)
        for name, term in partial_agg_terms(F.col("data_value")).items()
    )
    return (
        filter_catalogued(observations, catalog)
        .groupBy(*PLACE_KEY, "measure_name")
        .agg(*sums, *counts)
    )


def compute_local_averages(partial_aggs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the rounded ``local_avg`` for each county and measure with at least one non-null value."""
    means = local_totals(partial_aggs, members, ["measure_name"]).filter(
        F.col("local.n_values") > 0
    )
    return _round_columns(
        means.withColumn("local_avg", finalize_mean(F.col("local"))), ["local_avg"]
    ).drop("local")


def county_averages(
    partial_aggs: DataFrame,
    catalog: DataFrame,
    members: DataFrame,
    local_counts: Sequence[str] = (),
) -> DataFrame:
    """Return ``county_id``, ``BENCHMARK_COLUMNS`` and ``local_counts`` for each county and measure with local rows."""
    means = scope_totals(partial_aggs, members, ["measure_name"]).withColumns(
        {f"{scope}_avg": finalize_mean(F.col(scope)) for scope in SCOPES}
    )
    counts = (f"local.{name}" for name in local_counts)
    return (
        _round_columns(means, AVERAGES)
        .join(catalog, "measure_name")
        .select("county_id", *BENCHMARK_COLUMNS, *counts)
    )


def county_tables(
    averages: DataFrame, counties: DataFrame, manual_rows: DataFrame
) -> DataFrame:
    """Build each county's numbered table: its :func:`county_averages`, then its manual rows by ``entry_id``."""
    rows = averages.unionByName(
        manual_rows.join(counties, "county_id", "semi"), allowMissingColumns=True
    )
    numbered = with_running_columns(
        rows,
        ["county_id"],
        [F.col("entry_id").asc_nulls_first(), "category", "measure_name"],
        # Only manual rows can cause skew: computed rows per county are bounded by the catalog size.
        split=has_large_group(manual_rows, ["county_id"]),
        row_no=position(),
    )
    return numbered.select(
        "county_id",
        F.col("row_no").cast("int"),
        "entry_id",
        *averages.drop("county_id").columns,
    )


def scope_rollup(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the average of each catalogued measure at place, state and national level.

    Rows with a null place still count toward their state, and rows with a null state toward the national average.
    """
    agg_terms = {"n_rows": F.lit(1), **partial_agg_terms(F.col("data_value"))}
    state, place = (F.col(name) for name in PLACE_KEY)

    def aggregate_by(*keys: str) -> DataFrame:
        sums = (F.sum(term).alias(name) for name, term in agg_terms.items())
        return (
            filter_catalogued(observations, catalog)
            .groupBy("measure_name", *keys)
            .agg(*sums)
        )

    # State and national totals use a separate scan, which shuffles very little data compared with the place totals.
    places = (
        aggregate_by(*PLACE_KEY)
        .filter(state.isNotNull() & place.isNotNull())
        .withColumn("scope", F.lit("place"))
    )
    rollups = (
        aggregate_by("state_name")
        .groupingSets(
            [["measure_name", "state_name"], ["measure_name"]],
            "measure_name",
            "state_name",
        )
        .agg(
            *(F.sum(name).alias(name) for name in agg_terms),
            F.when(F.grouping(state) == 0, "state")
            .otherwise("national")
            .alias("scope"),
        )
        .filter(state.isNotNull() | (F.col("scope") == "national"))
    )
    means = places.unionByName(rollups, allowMissingColumns=True).withColumn(
        "avg_value", finalize_mean(F.struct(*agg_terms))
    )
    return (
        _round_columns(means, ["avg_value"])
        .join(catalog, "measure_name")
        .select(
            "category",
            "measure_name",
            "scope",
            *PLACE_KEY,
            "n_rows",
            "n_values",
            "avg_value",
        )
    )


def _round_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: round_nearest(F.col(name)) for name in col_names})
