"""Deduplication and data quality checks for place-level observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.numbers import is_percent
from caregauge.operators.ordered import has_large_group, with_running_columns, position
from caregauge.operators.partitions import (
    repartition_bounded_ranges,
    repartition_skewed_ranges,
)
from caregauge.operators.picks import last_per_key

PLACE_KEY = ("state_name", "place_name")
FIGURE_KEY = (*PLACE_KEY, "measure_name", "value_type", "data_year")
CRUDE_FIGURE_KEY = (*PLACE_KEY, "measure_name", "data_year")
LOAD_ORDER = ("loaded_at", "obs_id")
VALUE_COLUMNS = ("data_value", "low_limit", "high_limit", "population")


def has_null_key() -> Column:
    """Return whether any ``FIGURE_KEY`` column is null."""
    return F.greatest(*(F.col(name).isNull() for name in FIGURE_KEY))


def missing_key() -> Column:
    """Return ``no_<column>`` for the first null key column, or null if the key is complete."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"no_{name}") for name in FIGURE_KEY)
    )


def out_of_range_reason() -> Column:
    """Return ``below_0`` or ``above_100`` if ``data_value`` is out of range, or null if it is valid or suppressed."""
    return F.when(F.col("data_value") < 0, "below_0").when(
        F.col("data_value") > 100, "above_100"
    )


def filter_catalogued(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose measure is in the catalog. Category and target are joined later, when there are fewer rows."""
    return observations.join(catalog, "measure_name", "semi")


def number_measures(catalog: DataFrame) -> DataFrame:
    """Assign each catalog ``measure_name`` a 1-based ``measure_no`` in code point order."""
    numbered = with_running_columns(
        catalog.select("measure_name"), [], ["measure_name"], measure_no=position()
    )
    return numbered.withColumn("measure_no", F.col("measure_no").cast("int"))


def current_observations(observations: DataFrame) -> DataFrame:
    """Return the latest loaded version of each figure, valid or not, with its distinct version count ``n_versions``.

    Rows with a null key column are dropped. Each task pre-aggregates its own rows, even for heavily skewed keys.
    """
    versions = observations.filter(~has_null_key()).select(
        *FIGURE_KEY, "obs_id", *VALUE_COLUMNS, "loaded_at"
    )
    return last_per_key(
        versions, FIGURE_KEY, LOAD_ORDER, n_versions=F.count_distinct("obs_id")
    )


def get_current_values(
    observations: DataFrame, in_key_order: bool = False
) -> DataFrame:
    """Return the latest ``data_value`` of each figure, with its load timestamp as ``as_of``.

    With ``in_key_order``, deduplication runs in sorted, bounded range partitions, so the same shuffle and sort can be
    reused to write the output in key order. This scans the observations more than once.
    """
    versions = observations.filter(~has_null_key()).select(
        *FIGURE_KEY, "data_value", *LOAD_ORDER
    )
    if in_key_order:
        versions = repartition_skewed_ranges(versions, FIGURE_KEY, "obs_id")
    latest = last_per_key(versions, FIGURE_KEY, LOAD_ORDER, in_key_order=in_key_order)
    return latest.withColumnRenamed("loaded_at", "as_of").drop("obs_id")


def get_crude_figures(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest crude figures with ``data_value`` and ``extra_columns``, pruning the rest before the shuffle."""
    crude = observations.filter(~has_null_key() & (F.col("value_type") == "Crude"))
    versions = crude.select(
        *CRUDE_FIGURE_KEY, *LOAD_ORDER, "data_value", *extra_columns
    )
    return last_per_key(versions, CRUDE_FIGURE_KEY, LOAD_ORDER).drop(*LOAD_ORDER)


def get_valid_rates(
    observations: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the latest crude figures for catalog measures, keeping only valid percentages.

    Validation runs after deduplication, so an invalid correction drops the figure instead of falling back
    to an earlier version.
    """
    return get_crude_figures(
        filter_catalogued(observations, catalog), *extra_columns
    ).filter(is_percent(F.col("data_value")))


def observation_quality(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count duplicates, nulls and invalid values for each raw state and measure name.

    Counting duplicates holds all of a task's IDs in memory, so rows are first repartitioned into bounded ranges.
    If a single ID has too many duplicates for one task, each scan task pre-aggregates its own rows instead.
    """
    value = F.col("data_value")
    key_columns = ("state_name", "measure_name", "obs_id")
    checks = {
        "null_values": value.isNull(),
        "out_of_range": ~is_percent(value),
        "swapped_limits": F.col("low_limit") > F.col("high_limit"),
        "null_keys": F.isnull("place_name")
        | F.isnull("value_type")
        | F.isnull("data_year"),
    }
    flagged = observations.select(
        *key_columns, *(condition.alias(name) for name, condition in checks.items())
    )
    if not has_large_group(flagged, ["obs_id"]):
        flagged = repartition_bounded_ranges(flagged, key_columns)
    counts = flagged.groupBy("state_name", "measure_name").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("obs_id")).alias("repeated_rows"),
        *(F.count_if(name).alias(name) for name in checks),
    )
    catalog_measures = catalog.select("measure_name", F.lit(True).alias("listed"))
    return counts.join(catalog_measures, "measure_name", "left").select(
        "state_name",
        "measure_name",
        F.col("listed").isNotNull().alias("in_catalog"),
        *counts.columns[2:],
    )
