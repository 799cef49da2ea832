"""Queries for the individual steps that transform observations into a benchmark table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.functions import aggregates, labels, numbers
from caregauge.operators.joins import join_all
from caregauge.plans import benchmarks
from caregauge.plans.observations import PLACE_KEY
from caregauge.plans.sheets import GOAL_NAME_COLUMNS
from caregauge.queries.benchmarks import HOME_AREA
from caregauge.sources import tables
from caregauge.sources.csv_tables import read_csv, write_csv
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables

STANDARD_VALUE_TYPES = ("Crude", "Age-adjusted")

_OBSERVATION = ("obs_id", *PLACE_KEY, "measure_name", "data_value")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations used for the home area's state averages."""
    return (
        Tables(spark, data_dir)
        .observations.filter(HOME_AREA.in_state())
        .select(*_OBSERVATION)
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations used for the home area's local averages."""
    return (
        Tables(spark, data_dir)
        .observations.filter(HOME_AREA.is_local())
        .select(*_OBSERVATION)
    )


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations for each place in the home area, with 0 for places that have none."""
    rows = [(HOME_AREA.state, place) for place in HOME_AREA.places]
    home_places = tables.create_inline_table(
        spark, rows, "state_name string, place_name string"
    )
    counts = (
        Tables(spark, data_dir)
        .observations.join(home_places, list(PLACE_KEY))
        .groupBy(*PLACE_KEY)
        .count()
    )
    return home_places.join(counts, list(PLACE_KEY), "left").select(
        *PLACE_KEY, F.coalesce("count", F.lit(0)).alias("n_rows")
    )


def catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join observations to the measure catalog to add their category and target."""
    inputs = Tables(spark, data_dir)
    return inputs.observations.join(inputs.catalog, "measure_name").select(
        *_OBSERVATION, "category", "target_value"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the observations on all columns."""
    return Tables(spark, data_dir).observations.distinct()


def ordered_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's standard value type and its rank, or nulls for a non-standard type."""
    value_type = F.col("value_type")
    return Tables(spark, data_dir).observations.select(
        "obs_id",
        labels.restrict_to_levels(value_type, STANDARD_VALUE_TYPES).alias(
            "standard_type"
        ),
        labels.level_rank(value_type, STANDARD_VALUE_TYPES).alias("type_rank"),
    )


def group_rounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded national average of each catalogued measure."""
    return _rounded_means(catalog_join(spark, data_dir), F.lit(True), "national_avg")


def multi_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home area's three averages separately and join them, as a cross-check on :func:`scope_averages`."""
    facts = catalog_join(spark, data_dir)
    scopes = zip(
        (HOME_AREA.is_local(), HOME_AREA.in_state(), F.lit(True)), benchmarks.AVERAGES
    )
    return join_all(
        [_rounded_means(facts, in_scope, name) for in_scope, name in scopes],
        GOAL_NAME_COLUMNS,
        "inner",
    )


def scope_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the computed rows of the home area's benchmark table."""
    inputs = Tables(spark, data_dir)
    return benchmarks.area_averages(inputs.observations, inputs.catalog, HOME_AREA)


def round_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the manually entered averages to the same precision as the computed ones."""
    rounded = (
        numbers.round_nearest(F.col(name)).alias(name) for name in benchmarks.AVERAGES
    )
    return Tables(spark, data_dir).manual_rows.select("entry_id", *rounded)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual rows with ``target_value`` renamed to ``national_target``."""
    return Tables(spark, data_dir).manual_rows.withColumnRenamed(
        "target_value", "national_target"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sheet rows and manual rows by column name, filling missing columns with null."""
    inputs = Tables(spark, data_dir)
    return inputs.sheets.unionByName(inputs.manual_rows, allowMissingColumns=True)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all observations to CSV and read them back."""
    observations = Tables(spark, data_dir).observations
    folder = write_csv(
        observations, create_scratch_folder(spark, "published"), "observations"
    )
    return read_csv(spark, folder, observations.schema, trim=False, line_breaks=True)


def _rounded_means(facts: DataFrame, in_scope: Column, name: str) -> DataFrame:
    means = (
        facts.filter(in_scope)
        .groupBy(*GOAL_NAME_COLUMNS)
        .agg(aggregates.exact_mean(F.col("data_value")).alias(name))
    )
    return means.withColumn(name, numbers.round_nearest(F.col(name)))
