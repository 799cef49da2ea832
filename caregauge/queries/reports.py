"""Queries on the poverty and insurance report exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.jobs import ingest, merge, publish, release
from caregauge.plans import (
    age_patterns,
    bands,
    county_groups,
    discovery,
    exports,
    headlines,
    portals,
    profile,
    recipes,
)
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables

PROFILE_CUT_OFF = datetime(2025, 1, 1)


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of every export with their line numbers and unparsed values."""
    return exports.scan_exports(Tables(spark, data_dir).exports)


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each export and copy invalid exports to quarantine."""
    tables = Tables(spark, data_dir)
    return ingest.check_exports(
        tables.exports, tables.counties, create_scratch_folder(spark, "validation")
    )


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the estimates and margins of error from all exports to a single numeric table and return it."""
    cells_df = ingest.write_report_cells(
        Tables(spark, data_dir).exports, create_scratch_folder(spark, "cells")
    )
    return cells_df.drop("report_kind", "survey_year")


def report_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label hierarchy of each export."""
    outline_df = exports.outline(Tables(spark, data_dir).exports)
    return outline_df.select(
        "file_id", "line_no", "depth", "caption", "parent_line", "label_path", "is_leaf"
    )


def poverty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the published row for each age band from every poverty export."""
    return bands.extract_recipe_bands(Tables(spark, data_dir).exports, recipes.POVERTY)


def private_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the age rows of each private insurance export into bands."""
    return bands.extract_recipe_bands(Tables(spark, data_dir).exports, recipes.PRIVATE)


def public_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the age rows of each public insurance export into bands."""
    return bands.extract_recipe_bands(Tables(spark, data_dir).exports, recipes.PUBLIC)


def uninsured_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the age rows of each uninsured export into bands."""
    return bands.extract_recipe_bands(
        Tables(spark, data_dir).exports, recipes.UNINSURED
    )


def pooled_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insurance rates and margins of error from pooled counts, alongside the profile's unweighted rates."""
    return bands.pooled_rates(Tables(spark, data_dir).exports)


def band_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the statistical reliability of the profile's counts based on their margins of error."""
    return bands.assess_count_reliability(Tables(spark, data_dir).exports)


def band_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels are matched or unmatched by the age band rules."""
    return bands.audit_rules(Tables(spark, data_dir).exports)


def band_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each export's bands against its reported total."""
    return bands.reconcile_totals(Tables(spark, data_dir).exports)


def recipe_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a heading, columns and age rules for each export layout that its recipe parses incorrectly."""
    return discovery.propose_recipes(Tables(spark, data_dir).exports)


def portal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse age bands from other portals' exports without a recipe."""
    tables = Tables(spark, data_dir)
    return portals.parse_portal_exports(tables.portal_exports, tables.exports).bands


def portal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each export from another portal, including the reason for any failure."""
    tables = Tables(spark, data_dir)
    return portals.parse_portal_exports(tables.portal_exports, tables.exports).verdicts


def survey_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard band values as CSV, using other portals to fill missing values and flag conflicts."""
    tables = Tables(spark, data_dir)
    return release.release_survey_figures(
        tables.exports, tables.portal_exports, create_scratch_folder(spark, "published")
    )


def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish poverty and insurance metrics by county, year and age band as CSV."""
    return publish.publish_band_profile(
        Tables(spark, data_dir).exports, create_scratch_folder(spark, "published")
    )


def download_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw download by county, year and report kind, and publish the latest ones as the band profile."""
    tables = Tables(spark, data_dir)
    return publish.publish_downloads(
        tables.downloads, tables.counties, create_scratch_folder(spark, "published")
    )


def band_profile_update(
    spark: SparkSession, data_dir: str, cut_off: datetime = PROFILE_CUT_OFF
) -> DataFrame:
    """Build a profile from exports downloaded before ``cut_off``, upsert the later ones, and return the changes."""
    files_df = Tables(spark, data_dir).exports
    is_before_cut_off = F.col("downloaded_at") < F.lit(cut_off.isoformat()).cast(
        "timestamp_ntz"
    )
    target_table = merge.profile_table(spark, create_scratch_folder(spark, "stored"))
    merge.upsert_exports(target_table, files_df.filter(is_before_cut_off))
    return merge.upsert_exports_with_changes(
        target_table, files_df.filter(~is_before_cut_off)
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the band profile and load the poverty and insurance bar chart series from it."""
    output_dir = create_scratch_folder(spark, "published")
    publish.publish_band_profile(Tables(spark, data_dir).exports, output_dir)
    return publish.load_chart_series(spark, output_dir)


def state_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the band profile to the state and national levels."""
    tables = Tables(spark, data_dir)
    return age_patterns.state_profile(
        profile.band_profile(tables.exports), tables.counties
    )


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardized rates for each county."""
    return age_patterns.standardized_rates(
        profile.band_profile(Tables(spark, data_dir).exports)
    )


def band_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each band's rates."""
    return age_patterns.year_over_year_changes(
        profile.band_profile(Tables(spark, data_dir).exports)
    )


def age_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age bands with the highest and lowest rates for each county and series."""
    return age_patterns.find_extreme_bands(
        profile.band_profile(Tables(spark, data_dir).exports)
    )


def county_headline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's population, poverty rate and insurance rates across all ages."""
    return headlines.headline_rates(Tables(spark, data_dir).exports)


def subgroup_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgroups whose poverty or uninsured rate differs significantly from the county rate."""
    return headlines.find_subgroup_disparities(Tables(spark, data_dir).exports)


def peer_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's five nearest neighbors by poverty and insurance rates."""
    return county_groups.find_peer_counties(Tables(spark, data_dir).exports)


def county_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties into five clusters by poverty and insurance rates."""
    return county_groups.cluster_counties(Tables(spark, data_dir).exports)
