"""Queries that compare areas and counties with state averages, national averages and targets."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.jobs import publish, release
from caregauge.plans import benchmarks, comparisons, county_groups, coverage, need
from caregauge.plans.benchmarks import Area, ManualRow
from caregauge.plans.edits import Dashboard
from caregauge.plans.scopes import county_members
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables

HOME_AREA = Area("Norvessa", ("Aldermoth", "Brixhollow", "Quillmere", "Tarnwick"))
# Manually entered home area values for two goals that the observations do not cover.
HOME_MANUAL_ROWS = (
    ManualRow("Mood and Mind", "Crisis Admissions", 2.87, 2.03, 1.9, 1.72),
    ManualRow("Mothers’ Care", "Early Births", 9.4, 7.15, 7.7, 6.35),
)


def benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the home area's local, state and national averages and the target for each measure as CSV."""
    tables = Tables(spark, data_dir)
    return publish.publish_area_benchmarks(
        tables.observations,
        tables.catalog,
        HOME_AREA,
        HOME_MANUAL_ROWS,
        create_scratch_folder(spark, "published"),
    )


def county_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every county's benchmark table as CSV, including manual rows."""
    return publish.publish_county_benchmarks(
        Tables(spark, data_dir), create_scratch_folder(spark, "published")
    )


def benchmark_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every county's benchmarks as CSV, using repaired, current and corrected observations."""
    return release.release_benchmarks(
        Tables(spark, data_dir), create_scratch_folder(spark, "published")
    )


def opening_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every goal in the published county benchmarks, before any edits are applied."""
    output_dir = create_scratch_folder(spark, "published")
    publish.publish_county_benchmarks(Tables(spark, data_dir), output_dir)
    return publish.load_opening_scorecard(spark, output_dir)


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four outputs and return their row counts per county."""
    return publish.publish_all(
        spark, data_dir, create_scratch_folder(spark, "published")
    )


def scope_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each catalogued measure at the place, state and national levels."""
    tables = Tables(spark, data_dir)
    return benchmarks.scope_rollup(tables.observations, tables.catalog)


def weighted_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted benchmarks by year, with the number of people affected."""
    tables = Tables(spark, data_dir)
    return comparisons.weighted_rates(
        tables.observations, tables.catalog, _members(tables)
    )


def benchmark_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's difference from its state average and from the target, by year."""
    tables = Tables(spark, data_dir)
    return comparisons.yearly_trends(
        tables.observations, tables.catalog, _members(tables)
    )


def benchmark_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published local averages distorted by dirty observations, with the size of each distortion."""
    tables = Tables(spark, data_dir)
    return comparisons.find_distorted_averages(
        tables.observations, tables.catalog, _members(tables)
    )


def county_measure_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each county within its state and nationally on each measure."""
    return comparisons.rank_counties_by_measure(
        _local_averages(Tables(spark, data_dir))
    )


def top_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three measures on which each county differs most from its state."""
    return comparisons.top_disparities(publish.county_averages(Tables(spark, data_dir)))


def dropped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures that require manual entry for each county, with the reason."""
    tables = Tables(spark, data_dir)
    return coverage.dropped_measures(
        tables.observations, tables.catalog, tables.counties, tables.county_places
    )


def place_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt and misplaced entries in the county place lists."""
    tables = Tables(spark, data_dir)
    return coverage.audit_place_lists(
        tables.observations, tables.counties, tables.county_places
    )


def manual_measure_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manual row to a catalogued measure."""
    tables = Tables(spark, data_dir)
    return coverage.match_manual_measures(tables.manual_rows, tables.catalog)


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties whose local data overlaps because they share places."""
    tables = Tables(spark, data_dir)
    return county_groups.service_areas(tables.counties, tables.county_places)


def county_need_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten highest-need counties, with supporting metrics for a funding proposal."""
    tables = Tables(spark, data_dir)
    dashboard = Dashboard.open(tables.sheets, tables.sessions, tables.edits)
    return need.rank_counties_by_need(
        tables.exports, tables.counties, publish.county_averages(tables), dashboard
    )


def poverty_health_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each county's averages from its poverty and uninsured rates."""
    tables = Tables(spark, data_dir)
    return need.fit_poverty_regression(tables.exports, _local_averages(tables))


def _members(tables: Tables) -> DataFrame:
    return county_members(tables.counties, tables.county_places)


def _local_averages(tables: Tables) -> DataFrame:
    return benchmarks.compute_local_averages(
        benchmarks.place_tallies(tables.observations, tables.catalog), _members(tables)
    )
