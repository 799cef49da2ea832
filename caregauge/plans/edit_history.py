"""Derive the audit trail, edit conflicts and status transitions from the edit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.goals import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    gap_status,
    gap_to_target,
)
from caregauge.operators.cell_edits import edit_struct, edited_value
from caregauge.operators.intervals import find_conflicting_overlaps
from caregauge.operators.joins import prevent_broadcast, join_group_aggregates
from caregauge.operators.ordered import (
    with_running_columns,
    last_non_null_before,
    next_value,
    position,
)
from caregauge.operators.picks import first_per_key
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
)
from caregauge.sources.folders import materialize

CELL_KEY = (*GOAL_KEY, "column_name")


def build_audit_trail(dashboard: Dashboard) -> DataFrame:
    """Return each applied edit as a numbered version of its cell, with the previous value and validity interval."""
    edits = materialize(get_applied_edits(dashboard.without_replays()).drop("kpi_id"))
    versions = with_running_columns(
        edits,
        CELL_KEY,
        SHARED_EDIT_ORDER,
        version_no=position(),
        previous=last_non_null_before(F.struct("new_value")),
        valid_to=next_value(F.col("edited_at")),
    )
    first_rows = first_per_key(
        dashboard.sheets.select(*GOAL_KEY, "kpi_id", *NUMBER_COLUMNS),
        GOAL_KEY,
        ["kpi_id"],
    )
    stored_value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in NUMBER_COLUMNS)
    )
    old_value = edited_value(F.col("previous"), stored_value)
    return versions.join(first_rows, list(GOAL_KEY)).select(
        "edit_id",
        "session_id",
        *CELL_KEY,
        "version_no",
        old_value.alias("old_value"),
        "new_value",
        F.col("edited_at").alias("valid_from"),
        "valid_to",
        (~old_value.eqNullSafe(F.col("new_value"))).alias("is_change"),
    )


def find_edit_conflicts(dashboard: Dashboard) -> DataFrame:
    """Find cells for which two concurrent sessions wrote different final values.

    A session is considered open until its last applied edit.
    """
    final_values = materialize(
        get_applied_edits(dashboard)
        .groupBy("session_id", *CELL_KEY)
        .agg(
            F.max_by("new_value", "edit_id").alias("value"),
            F.max("edited_at").alias("edited_at"),
        )
    )
    session_intervals = (
        final_values.groupBy("session_id")
        .agg(F.max("edited_at").alias("end"))
        .join(
            dashboard.sessions.select("session_id", F.col("opened_at").alias("start")),
            "session_id",
        )
    )
    spans = join_group_aggregates(
        final_values, session_intervals, ["session_id"]
    ).select(*CELL_KEY, F.col("session_id").alias("span_id"), "start", "end", "value")
    return find_conflicting_overlaps(spans, CELL_KEY).select(
        "county_id",
        F.col("a.span_id").alias("session_a"),
        F.col("b.span_id").alias("session_b"),
        *GOAL_NAME_COLUMNS,
        "column_name",
        F.col("a.value").alias("value_a"),
        F.col("b.value").alias("value_b"),
    )


def status_transitions(
    edits: DataFrame, sheets: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the status before and after each edit within its session, for every sheet row it affects.

    ``edits`` must contain deduplicated, applied edits of target and progress, without the ``kpi_id`` column.
    """
    current_edits = {name: edit_struct(name) for name in SCORED_COLUMNS}
    previous_edits = {
        f"earlier_{name}": last_non_null_before(edit)
        for name, edit in current_edits.items()
    }
    history = with_running_columns(
        edits, SESSION_GOAL_KEY, SESSION_EDIT_ORDER, **previous_edits
    )
    old_values = [
        edited_value(F.col(f"earlier_{name}"), F.col(name)) for name in SCORED_COLUMNS
    ]
    new_values = [
        edited_value(current_edits[name], value)
        for name, value in zip(SCORED_COLUMNS, old_values)
    ]
    return history.join(prevent_broadcast(sheets), list(GOAL_KEY)).select(
        *edits.columns,
        "kpi_id",
        gap_status(*old_values, thresholds).alias("old_status"),
        gap_status(*new_values, thresholds).alias("new_status"),
        gap_to_target(*new_values).alias("gap"),
    )
