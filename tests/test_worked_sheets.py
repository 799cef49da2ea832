"""Test the sheet and scorecard queries on a synthetic sheet against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import at, write_tables
from tests.support import assert_query_rows

MINUTES_PER_DAY = 24 * 60
DAYS_TO_HORIZON = (date(2026, 3, 31) - date(2024, 1, 1)).days
TABLES = {
    "kpi_rows": [
        {"kpi_id": 10, "progress": 0.0},
        {"kpi_id": 20, "category": None, "measure_name": "Falls", "progress": 70.0},
        {
            "kpi_id": 30,
            "category": "Calm",
            "measure_name": "Sleep",
            "progress": 0.0,
            "target_value": 4.0,
        },
        {"kpi_id": 40, "measure_name": "Smoking", "progress": 9.0},
    ],
    "dashboard_sessions": [
        {"sort_col": 6, "sort_desc": True},
        {"view_filter": "Heart"},
        {"page_no": 2},
    ],
    "cell_edits": [
        {"raw_value": "10"},
        {
            "raw_value": " 1.2e1",
            "edited_at": at(MINUTES_PER_DAY),
            "received_at": at(MINUTES_PER_DAY + 61),
        },
        {
            "raw_value": "14.",
            "session_id": 2,
            "edited_at": at(2 * MINUTES_PER_DAY),
            "received_at": at(2 * MINUTES_PER_DAY + 60),
        },
        {"raw_value": "45%", "view_filter": "Heart", "view_row": 2},
        {"raw_value": "0", "session_id": 2, "view_row": 4, "edited_at": at(1)},
        {"raw_value": "1", "view_row": 2},
        {"raw_value": "1", "view_row": 5},
        {"raw_value": "1", "col_index": 7},
        {"raw_value": "1", "col_index": 0},
        {"raw_value": "1", "session_id": 9},
        {"raw_value": "10", "edit_id": 1},
    ],
    "measure_directions": [
        {"measure_name": name, "better": "lower"}
        for name in ("Falls", "Sleep", "Smoking")
    ],
    "sheet_files": [
        {"file_text": "Disparity,Target,Comment\nHeart,1e1,NA\nCalm,5,\nNA,7,\nshort"},
        {"file_text": "Target,Disparity\n40%,Heart\n7,\n3,Teeth\n4,Teeth"},
    ],
    "place_observations": [
        {"data_value": 7.0},
        {"data_value": 3.0, "measure_name": "Gout"},
    ],
    "measure_catalog": [
        {},
        {"measure_name": "Gout", "category": "Joints", "target_value": 2.0},
    ],
    "counties": [{}],
    "county_places": [{}],
}

# Test cases: (query name, row filter, selected columns, expected rows).
EXAMPLES = [
    (
        "resolved_edits",
        "",
        "edit_id county_id kpi_id column_name new_value outcome",
        [
            (1, 1, 10, "progress", 10, "applied"),
            (2, 1, 10, "progress", 12, "applied"),
            (3, 1, 10, "progress", 14, "applied"),
            (4, 1, 40, "progress", None, "applied"),
            (5, 1, 40, "progress", 0, "applied"),
            (6, 1, 20, "progress", 1, "null_key"),
            (7, 1, None, "progress", 1, "bad_row"),
            (8, 1, 10, None, 1, "bad_column"),
            (9, 1, 10, "category", 1, "text_column"),
            (10, None, None, "progress", 1, "no_session"),
        ],
    ),
    (
        "sheet_page",
        "",
        "session_id sort_position view_rows kpi_id progress",
        [
            *[
                (1, 1, 4, 20, 70),
                (1, 2, 4, 10, 12),
                (1, 3, 4, 30, 0),
                (1, 4, 4, 40, None),
            ],
            *[(2, 1, 2, 10, 14), (2, 2, 2, 40, 0)],
        ],
    ),
    (
        "shared_sheets",
        "",
        "kpi_id progress last_edit_id gap status",
        [
            (10, 14, 3, 36, "danger"),
            (20, 70, None, -20, "success"),
            (30, 0, None, 4, "success"),
            (40, 0, 5, 50, "danger"),
        ],
    ),
    (
        "directional_scorecard",
        "",
        "kpi_id better gap status plain_status",
        [
            (10, "higher", 36, "danger", "danger"),
            (20, "lower", 20, "danger", "success"),
            (30, "lower", None, "gray", "success"),
            (40, "lower", -50, "success", "danger"),
        ],
    ),
    (
        "edit_audit_trail",
        "measure_name = 'Smoking'",
        "edit_id version_no old_value new_value valid_from valid_to is_change",
        [(4, 1, 9, None, at(0), at(1), True), (5, 2, None, 0, at(1), None, True)],
    ),
    (
        "category_choices",
        "",
        "",
        [(1, 1, "All"), (1, 2, "Heart"), (1, 3, None), (1, 4, "Calm")],
    ),
    (
        "stale_goals",
        "kpi_id IN (10, 30)",
        "kpi_id last_report days_since_report",
        [(10, date(2024, 1, 3), 453), (30, None, None)],
    ),
    (
        "progress_forecast",
        "",
        "measure_name n_days slope_per_year forecast forecast_gap",
        [("Pressure", 3, 730, 10 + 2 * DAYS_TO_HORIZON, 40 - 2 * DAYS_TO_HORIZON)],
    ),
    (
        "stream_edit_activity",
        "",
        "",
        [
            (1, date(2024, 1, 1), 7, 2, 1, 0),
            (1, date(2024, 1, 2), 1, 1, 0, 1),
            (1, date(2024, 1, 3), 1, 1, 0, 0),
        ],
    ),
    (
        "sheet_schema_inference",
        "",
        "",
        [
            (1, 1, "Disparity", "string", 2, 1),
            (1, 2, "Target", "double", 3, 0),
            (1, 3, "Comment", "empty", 0, 3),
            (2, 1, "Target", "string", 4, 0),
            (2, 2, "Disparity", "string", 3, 1),
        ],
    ),
    (
        "sheet_version_diff",
        "",
        "category change_type old_target new_target",
        [
            ("Calm", "removed", 5, None),
            ("Heart", "changed", 10, None),
            ("Teeth", "added", None, 3),
        ],
    ),
    (
        "published_scorecard",
        "session_id < 3",
        "session_id row_no measure_name local_avg progress status percent_of_target gap_label",
        [
            (1, 1, "Pressure", 7, 12, "danger", 24, "38%"),
            (1, 2, "Gout", 3, 1, "success", 50, "1%"),
            (2, 1, "Pressure", 7, 14, "danger", 28, "36%"),
        ],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sheets"), **TABLES)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0])
def test_query_returns_expected_rows(spark, folder, example):
    assert_query_rows(spark, folder, *example)


def test_only_post_refresh_edits_apply_to_appended_goals(spark, tmp_path):
    post_refresh_edit = {
        "edit_id": 99,
        "view_row": 7,
        "raw_value": "1.5",
        "edited_at": at(366 * MINUTES_PER_DAY),
    }
    folder = write_tables(
        tmp_path, **TABLES | {"cell_edits": [*TABLES["cell_edits"], post_refresh_edit]}
    )
    expected = [
        (1, "stored", "Pressure", 7, 50, 14),
        (2, "stored", "Falls", None, 50, 70),
        (3, "stored", "Sleep", None, 4, 0),
        (4, "stored", "Smoking", None, 50, 0),
        (5, "upload", "Heart", None, None, 0),
        (6, "upload", "Teeth", None, 4, 0),
        (7, "benchmark", "Gout", 3, 2, 1.5),
    ]
    columns = "row_no origin measure_name local_avg target_value progress"
    assert_query_rows(spark, folder, "sheet_lifecycle", "", columns, expected)


def test_edit_conflicts_require_overlapping_sessions_and_different_final_values(
    spark, tmp_path
):
    sessions = [{"opened_at": at(minute)} for minute in (0, 10, 11, 2, 3)]
    edit_specs = [
        (1, 1, "7"),
        (1, 10, "40"),
        (2, 20, "n/a"),
        (3, 12, ""),
        (4, 4, "40.0"),
        (5, 5, "41"),
    ]
    edits = [
        {"session_id": session_id, "edited_at": at(minute), "raw_value": raw_value}
        for session_id, minute, raw_value in edit_specs
    ]
    folder = write_tables(
        tmp_path, kpi_rows=[{}], dashboard_sessions=sessions, cell_edits=edits
    )
    expected = [(1, 2, 40, None), (1, 5, 40, 41), (4, 5, 40, 41)]
    assert_query_rows(
        spark,
        folder,
        "edit_conflicts",
        "",
        "session_a session_b value_a value_b",
        expected,
    )
