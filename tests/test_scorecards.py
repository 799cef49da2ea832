"""Test benchmarks and scorecards against hand-computed results."""

from datetime import date, datetime

from caregauge.functions.goals import Thresholds
from caregauge.plans import tracking
from caregauge.plans.benchmarks import Area, ManualRow, area_table
from caregauge.plans.edits import Dashboard
from caregauge.plans.scorecards import session_scorecards, session_sheets
from tests.builders import table
from tests.support import collect_sorted_tuples


def make_dashboard(spark, kpi_rows, edits=(), sessions=({},), without=()):
    return Dashboard.open(
        table(spark, "kpi_rows", kpi_rows).drop(*without),
        table(spark, "dashboard_sessions", sessions),
        table(spark, "cell_edits", edits),
    )


def test_area_table_requires_local_rows_but_allows_null_values(spark):
    observations = [
        {"measure_name": "Mean", "data_value": 0.1},
        {"measure_name": "Mean", "data_value": 0.2},
        {"measure_name": "Mean", "data_value": 2.7, "place_name": "Elm"},
        {"measure_name": "Mean", "data_value": 9.0, "state_name": "South"},
        {"measure_name": "Withheld"},
        {"measure_name": "Withheld", "data_value": 4.0, "place_name": "Elm"},
        {"measure_name": "Elsewhere", "data_value": 4.0, "state_name": "South"},
        {"measure_name": "Unlisted", "data_value": 4.0},
    ]
    catalog_df = table(
        spark,
        "measure_catalog",
        [{"measure_name": name} for name in ("Withheld", "Mean", "Elsewhere")],
    )
    manual_rows = [
        ManualRow("B", "Typed", 2.87, None, 1.9, 1.72),
        ManualRow("A", "Typed", None, None, None, None),
    ]
    result_df = area_table(
        table(spark, "place_observations", observations),
        catalog_df,
        Area("North", ["Ashby"]),
        manual_rows,
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "Heart", "Mean", 0.1, 1.0, 3.0, 50.0),
        (2, "Heart", "Withheld", None, 4.0, 4.0, 50.0),
        (3, *manual_rows[0]),
        (4, *manual_rows[1]),
    ]


def test_edit_updates_all_rows_for_goal_within_its_session(spark):
    kpi_rows = [
        {"category": "Teeth", "progress": 1.0},
        {"progress": 2.0},
        {"progress": 3.0},
    ]
    edits = [
        {"view_filter": "Heart", "view_row": 2, "raw_value": "40"},
        {"raw_value": "7"},
        {"raw_value": "abc"},
        {"view_row": 2, "col_index": 0, "raw_value": "9"},
    ]
    result_df = session_sheets(
        make_dashboard(spark, kpi_rows, edits, sessions=[{}, {}])
    )
    assert collect_sorted_tuples(result_df, "session_id", "kpi_id", "progress") == [
        *((1, 1, None), (1, 2, 40), (1, 3, 40)),
        *((2, 1, 1), (2, 2, 2), (2, 3, 3)),
    ]


def test_scorecard_fills_missing_columns_and_applies_custom_thresholds(spark):
    kpi_rows = [{"target_value": 4.0}, {"category": "Teeth", "target_value": 4.0}]
    dashboard = make_dashboard(
        spark, kpi_rows, [{"raw_value": "2"}], without=("measure_name", "progress")
    )
    scorecards_df = session_scorecards(dashboard, Thresholds(success=1, warning=3))
    assert collect_sorted_tuples(
        scorecards_df,
        "bar_id",
        "measure_name",
        "progress",
        "status",
        "percent_of_target",
        "gap_label",
    ) == [
        ("bar_1", "Heart", 2, "warning", 50, "2%"),
        ("bar_2", "Teeth", 0, "danger", 0, "4%"),
    ]


def test_tracking_handles_period_starting_mid_quarter(spark):
    edits = [
        {"raw_value": "10", "edited_at": datetime(2020, 1, 1)},
        {"raw_value": "48", "edited_at": datetime(2024, 5, 31, 23, 59)},
    ]
    dashboard = make_dashboard(spark, [{"progress": 50.0}], edits)
    period = tracking.Period(date(2024, 2, 10), date(2024, 7, 1))
    monthly_rows = collect_sorted_tuples(
        tracking.monthly_progress(dashboard, period),
        "month_start",
        "progress",
        "progress_edits",
    )
    assert [row[1:] for row in monthly_rows] == [
        (10, 0),
        (10, 0),
        (10, 0),
        (48, 1),
        (48, 0),
        (48, 0),
    ]
    assert collect_sorted_tuples(tracking.find_care_gap_streaks(dashboard, period)) == [
        (1, 1, date(2024, 2, 1), date(2024, 4, 1), 3, 40, False, "success")
    ]
    quarterly_df = tracking.quarterly_summary(
        dashboard, table(spark, "counties", [{}]), period
    )
    assert collect_sorted_tuples(
        quarterly_df, "quarter_start", "n_danger", "n_improved"
    ) == [(date(2024, 1, 1), 1, 0), (date(2024, 4, 1), 0, 1)]
