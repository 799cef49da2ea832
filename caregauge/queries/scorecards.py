"""Queries on the dashboard's sessions and their edits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caregauge.functions.goals import DEFAULT_THRESHOLDS, Thresholds
from caregauge.jobs import merge
from caregauge.plans import edit_history, edits, scorecards, tracking
from caregauge.plans.edits import Dashboard
from caregauge.plans.sheets import SCORED_COLUMNS
from caregauge.plans.tracking import Period
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import Tables

TRACKING_PERIOD = Period(date(2023, 1, 1), date(2025, 3, 31))
FORECAST_HORIZON = date(2026, 3, 31)


def resolved_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each edit to its sheet row, column and parsed value, or the reason it is ignored."""
    return edits.resolve_edits(open_dashboard(spark, data_dir))


def session_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's copy of its county's sheet with that session's edits applied."""
    return scorecards.session_sheets(open_dashboard(spark, data_dir))


def kpi_scorecard(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the gap to target, status colour and labels for each session's progress bars."""
    return scorecards.session_scorecards(open_dashboard(spark, data_dir), thresholds)


def sheet_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet page that each session last viewed."""
    return scorecards.session_pages(open_dashboard(spark, data_dir))


def shared_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all sessions' edits to one persisted sheet per county and return the scored rows."""
    dashboard = open_dashboard(spark, data_dir)
    table = merge.sheet_table(spark, create_scratch_folder(spark, "stored"))
    merge.init_sheet_table(table, dashboard.sheets)
    merge.save_edits(table, dashboard)
    return scorecards.shared_scorecard(table.read())


def directional_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shared goal according to whether higher or lower is better for its measure."""
    shared_df = scorecards.shared_sheets(
        open_dashboard(spark, data_dir), SCORED_COLUMNS
    )
    return scorecards.directional_scorecard(
        shared_df, Tables(spark, data_dir).directions
    )


def edit_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each edited cell across sessions."""
    return edit_history.build_audit_trail(open_dashboard(spark, data_dir))


def edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent sessions with different final values for the same cell."""
    return edit_history.find_edit_conflicts(open_dashboard(spark, data_dir))


def monthly_progress(
    spark: SparkSession, data_dir: str, period: Period = TRACKING_PERIOD
) -> DataFrame:
    """Return month-end snapshots of each goal."""
    return tracking.monthly_progress(open_dashboard(spark, data_dir), period)


def quarterly_status_summary(
    spark: SparkSession, data_dir: str, period: Period = TRACKING_PERIOD
) -> DataFrame:
    """Count goals by status for each state, category and quarter, along with how many improved or worsened."""
    return tracking.quarterly_summary(
        open_dashboard(spark, data_dir), Tables(spark, data_dir).counties, period
    )


def care_gap_spells(
    spark: SparkSession, data_dir: str, period: Period = TRACKING_PERIOD
) -> DataFrame:
    """Find streaks of at least three consecutive months in which a goal had ``danger`` status."""
    return tracking.find_care_gap_streaks(open_dashboard(spark, data_dir), period)


def stale_goals(
    spark: SparkSession, data_dir: str, as_of: date = TRACKING_PERIOD.last
) -> DataFrame:
    """Find goals with no progress reported in the 90 days up to ``as_of``."""
    return tracking.stale_goals(open_dashboard(spark, data_dir), as_of)


def progress_forecast(
    spark: SparkSession, data_dir: str, horizon: date = FORECAST_HORIZON
) -> DataFrame:
    """Return each goal's linear trend and its projected gap to target at ``horizon``."""
    return tracking.progress_forecast(open_dashboard(spark, data_dir), horizon)


def open_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    """Build a ``Dashboard`` from the sheets, sessions and edit log in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return Dashboard.open(tables.sheets, tables.sessions, tables.edits)
