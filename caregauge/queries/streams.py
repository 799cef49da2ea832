"""Backfill queries that replay a stored table through a streaming job and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.plans.edits import Dashboard
from caregauge.plans.scopes import county_members
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables
from caregauge.streaming import activity, indicators, scorecard
from caregauge.streaming.runner import replay, await_queries


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of every KPI edited in a session."""
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        scorecard.start_scorecard(
            _open_streaming_dashboard(Tables(spark, data_dir)), output_dir
        )
    )
    return scorecard.read_scorecard(spark, output_dir)


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every edit that changed a KPI's status colour."""
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        scorecard.start_status_alerts(
            _open_streaming_dashboard(Tables(spark, data_dir)), output_dir
        )
    )
    return scorecard.read_status_alerts(spark, output_dir)


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of edits, sessions, unparseable values and late arrivals per county."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        activity.start_edit_activity(
            replay(tables, "cell_edits"), tables.sessions, output_dir
        )
    )
    return activity.read_edit_activity(spark, output_dir)


def stream_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band profile, built incrementally from report downloads."""
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        indicators.start_band_profile(
            replay(Tables(spark, data_dir), "report_files"), output_dir
        )
    )
    return indicators.read_band_profile(spark, output_dir).drop("band_rank")


def stream_county_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county's benchmark rows, computed incrementally from the observation stream."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        indicators.start_county_averages(
            replay(tables, "place_observations"), tables.catalog, output_dir
        )
    )
    members = county_members(tables.counties, tables.county_places)
    return indicators.read_county_averages(tables.catalog, members, output_dir)


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivered value of every figure. Rejected lines are quarantined."""
    output_dir = create_scratch_folder(spark, "stream")
    await_queries(
        indicators.start_deliveries(
            replay(Tables(spark, data_dir), "observation_files"), output_dir
        )
    )
    return indicators.read_delivered_figures(spark, output_dir)


def _open_streaming_dashboard(tables: Tables) -> Dashboard:
    return Dashboard.open(tables.sheets, tables.sessions, replay(tables, "cell_edits"))
