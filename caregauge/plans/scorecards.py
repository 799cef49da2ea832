"""Dashboard outputs with edits applied: per-session sheets, pages and scorecards, and the shared sheet."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.goals import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    gap_label,
    gap_status,
    percent_of_target,
)
from caregauge.operators.cell_edits import apply_edits
from caregauge.operators.joins import fan_out_join, join_group_aggregates
from caregauge.operators.ordered import with_running_columns, position
from caregauge.plans.edits import (
    SESSION_GOAL_KEY,
    SESSION_EDIT_ORDER,
    SHARED_EDIT_ORDER,
    Dashboard,
    get_applied_edits,
)
from caregauge.plans.sheets import (
    GOAL_KEY,
    GOAL_NAME_COLUMNS,
    NUMBER_COLUMNS,
    SCORED_COLUMNS,
    SHEET_COLUMNS,
    has_long_sheet,
    score,
)

PAGE_SIZE = 10
SCORE_COLUMNS = ("gap", "status", "percent_of_target", "gap_label")

_VIEW_KEY = ["county_id", "view_filter"]


def session_sheets(dashboard: Dashboard) -> DataFrame:
    """Return each session's full sheet with its own edits applied and an ``edited_cells`` count per row."""
    sessions = dashboard.sessions.select("session_id", "county_id")
    session_rows = fan_out_join(sessions, "session_id", dashboard.sheets, ["county_id"])
    edited_cells = reduce(
        operator.add,
        (F.col(f"{name}_edit").isNotNull().cast("int") for name in NUMBER_COLUMNS),
    )
    return _with_session_edits(session_rows, dashboard, NUMBER_COLUMNS).select(
        "session_id", "kpi_id", *SHEET_COLUMNS, edited_cells.alias("edited_cells")
    )


def score_views(
    dashboard: Dashboard, columns: tuple[str, ...], thresholds: Thresholds
) -> DataFrame:
    """Apply each session's edits to ``columns`` in its filtered view and add the progress bar's ``SCORE_COLUMNS``."""
    visible_rows = fan_out_join(
        dashboard.sessions.select("session_id", *_VIEW_KEY),
        "session_id",
        dashboard.views,
        _VIEW_KEY,
    )
    percent = percent_of_target(F.col("target_value"), F.col("progress"))
    scored = score(_with_session_edits(visible_rows, dashboard, columns), thresholds)
    return scored.withColumns(
        {"percent_of_target": percent, "gap_label": gap_label(F.col("gap"))}
    )


def session_scorecards(
    dashboard: Dashboard, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one progress bar per row in each session's filtered view, scored after that session's edits."""
    bar_id = F.concat(F.lit("bar_"), F.col("view_row").cast("string")).alias("bar_id")
    scored = score_views(dashboard, SCORED_COLUMNS, thresholds)
    return scored.select(
        "session_id",
        "kpi_id",
        bar_id,
        *GOAL_NAME_COLUMNS,
        *SCORED_COLUMNS,
        *SCORE_COLUMNS,
    )


def session_pages(dashboard: Dashboard, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the current page of each session's edited, filtered and sorted sheet. Nulls always sort last."""
    offset = (F.col("page_no").cast("bigint") - 1) * page_size
    view_sizes = dashboard.views.groupBy(*_VIEW_KEY).agg(
        F.max("view_row").alias("view_rows")
    )
    valid_sessions = join_group_aggregates(
        dashboard.sessions, view_sizes, _VIEW_KEY
    ).filter((offset >= 0) & (offset < F.col("view_rows")))
    visible_rows = fan_out_join(
        valid_sessions, "session_id", dashboard.views, _VIEW_KEY
    )
    visible_rows = _with_session_edits(visible_rows, dashboard, NUMBER_COLUMNS)

    def sort_key(columns: tuple[str, ...], descending: bool) -> Column:
        sort_value = F.coalesce(
            *(
                F.when(F.col("sort_col") == SHEET_COLUMNS.index(name), F.col(name))
                for name in columns
            )
        )
        key = F.when(F.col("sort_desc") == descending, sort_value)
        return key.desc_nulls_last() if descending else key.asc_nulls_last()

    # The sort column's data type and direction vary by session. Within a session, three of the four keys are all null.
    sort_keys = [
        sort_key(columns, descending)
        for columns in (GOAL_NAME_COLUMNS, NUMBER_COLUMNS)
        for descending in (False, True)
    ]
    active_sheets = dashboard.sheets.join(
        dashboard.sessions.select("county_id").distinct(), "county_id", "semi"
    )
    ranked = with_running_columns(
        visible_rows,
        ["session_id"],
        [*sort_keys, "kpi_id"],
        split=has_long_sheet(active_sheets),
        sort_position=position(),
    )
    return ranked.filter(
        (F.col("sort_position") - offset).between(1, page_size)
    ).select(
        "session_id",
        F.col("sort_position").cast("int"),
        F.col("view_rows").cast("int"),
        "kpi_id",
        *SHEET_COLUMNS,
    )


def shared_sheets(
    dashboard: Dashboard, columns: tuple[str, ...] = NUMBER_COLUMNS
) -> DataFrame:
    """Apply all sessions' edits to ``columns``, recording each cell's latest edit in ``<column>_edit``."""
    return apply_edits(
        dashboard.sheets,
        get_applied_edits(dashboard, columns),
        GOAL_KEY,
        columns,
        SHARED_EDIT_ORDER,
    )


def shared_scorecard(
    sheets: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score the output of :func:`shared_sheets` and add the ID of the last edit applied to each row."""
    last_edit = F.greatest(*(f"{name}_edit" for name in NUMBER_COLUMNS))
    goals = sheets.select(
        "kpi_id",
        "county_id",
        *NUMBER_COLUMNS,
        last_edit["edit_id"].alias("last_edit_id"),
    )
    return score(goals, thresholds)


def directional_scorecard(
    sheets: DataFrame,
    directions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score :func:`shared_sheets` by each measure's direction of improvement, keeping the original as ``plain_status``.

    Where lower is better, the gap is progress minus target, and an unedited progress of 0 is the dashboard's placeholder
    rather than a perfect result, so the status is gray. Measures with no known direction default to higher is better.
    """
    lower_is_better_measures = directions.filter(F.col("better") == "lower")
    scored = (
        score(sheets, thresholds)
        .join(lower_is_better_measures, "measure_name", "left")
        .fillna({"better": "higher"})
    )
    target = F.col("target_value")
    progress = F.col("progress")
    is_lower_better = F.col("better") == "lower"
    reported_progress = F.when(
        (progress != 0) | F.col("progress_edit").isNotNull(), progress
    )
    return scored.select(
        "kpi_id",
        *GOAL_KEY,
        "better",
        *SCORED_COLUMNS,
        F.when(is_lower_better, reported_progress - target)
        .otherwise(F.col("gap"))
        .alias("gap"),
        F.when(is_lower_better, gap_status(-target, -reported_progress, thresholds))
        .otherwise(F.col("status"))
        .alias("status"),
        F.col("status").alias("plain_status"),
    )


def _with_session_edits(
    df: DataFrame, dashboard: Dashboard, columns: tuple[str, ...]
) -> DataFrame:
    return apply_edits(
        df,
        get_applied_edits(dashboard, columns),
        SESSION_GOAL_KEY,
        columns,
        SESSION_EDIT_ORDER,
    )
