"""Queries on place-level observations and their delivery files."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.jobs import ingest, merge
from caregauge.plans import (
    coverage,
    imputation,
    observations,
    place_statistics,
    shrinkage,
)
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables


def observation_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV rows into a typed table or quarantine, and return each row with its validation result."""
    accepted_df, quarantined_df = ingest.load_deliveries(
        Tables(spark, data_dir).deliveries, create_scratch_folder(spark, "loaded")
    )
    return accepted_df.unionByName(quarantined_df).drop("delivered_at", "raw_line")


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest observation per place, measure, value type and year, partitioned by measure."""
    raw_df = Tables(spark, data_dir).observations
    return ingest.write_current_observations(
        raw_df, create_scratch_folder(spark, "loaded")
    ).accepted


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the observation table and return each row with its change type."""
    tables = Tables(spark, data_dir)
    target_table = merge.observation_table(
        spark, create_scratch_folder(spark, "stored")
    )
    merge.init_observation_table(target_table, tables.observations)
    return merge.upsert_deliveries(target_table, tables.deliveries)


def observation_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct state, place and measure names, write all observations, and return only the corrected rows."""
    tables = Tables(spark, data_dir)
    return ingest.repair_names(
        tables.observations,
        tables.catalog,
        tables.counties,
        create_scratch_folder(spark, "loaded"),
    )


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates, nulls and invalid values that feed into the benchmark averages."""
    tables = Tables(spark, data_dir)
    return observations.observation_quality(tables.observations, tables.catalog)


def place_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places whose value is an outlier within their state."""
    return place_statistics.place_outliers(Tables(spark, data_dir).observations)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between catalog measures across places."""
    tables = Tables(spark, data_dir)
    return place_statistics.measure_correlations(tables.observations, tables.catalog)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each catalog measure at the state and national levels."""
    tables = Tables(spark, data_dir)
    return place_statistics.measure_quantiles(tables.observations, tables.catalog)


def approx_place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places that contribute to each national average."""
    return coverage.estimate_place_coverage(Tables(spark, data_dir).observations)


def shrunken_place_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink place rates toward their state mean in proportion to their uncertainty."""
    tables = Tables(spark, data_dir)
    return shrinkage.shrunken_rates(tables.observations, tables.catalog)


def place_health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all catalog measures into a composite health index for each place."""
    tables = Tables(spark, data_dir)
    return place_statistics.health_index(tables.observations, tables.catalog)


def impute_withheld_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every crude rate, suppressed or not, without using its own observed value."""
    tables = Tables(spark, data_dir)
    return imputation.impute_figures(tables.observations, tables.catalog)
