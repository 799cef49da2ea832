"""Streaming jobs that maintain scorecards and status alerts from cell edits."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caregauge.functions.goals import DEFAULT_THRESHOLDS, Thresholds, percent_of_target
from caregauge.operators.cell_edits import (
    merge_latest_edits,
    get_latest_edits,
    with_edited_values,
)
from caregauge.operators.joins import prevent_broadcast, join_group_aggregates
from caregauge.operators.partitions import in_list_or_range_filter, range_filter
from caregauge.operators.picks import last_per_key
from caregauge.plans.edit_history import status_transitions
from caregauge.plans.edits import (
    SESSION_GOAL_KEY,
    SESSION_EDIT_ORDER,
    Dashboard,
    get_applied_edits,
)
from caregauge.plans.sheets import ALL, GOAL_KEY, SCORED_COLUMNS, score
from caregauge.sources.folders import materialize
from caregauge.sources.keyed_table import KeyedTable
from caregauge.streaming.runner import start_foreach_batch

_SESSION_ROW = ("session_id", "kpi_id")
_LAST_EDITS = ("last_edit_id", "target_value_edit", "progress_edit")
_EDIT_TYPE = "struct<edit_id: bigint, new_value: double>"
_SCORECARD_SCHEMA = (
    "session_id bigint, kpi_id bigint, last_edit_id bigint, target_value double, progress double, "
    f"gap double, status string, percent_of_target double, target_value_edit {_EDIT_TYPE}, progress_edit {_EDIT_TYPE}"
)
_ALERT_SCHEMA = "edit_id bigint, kpi_id bigint, session_id bigint, old_status string, new_status string, gap double"
_HISTORY_SCHEMA = (
    "edit_id bigint, session_id bigint, county_id bigint, category string, measure_name string, "
    "column_name string, new_value double"
)


def start_scorecard(
    dashboard: Dashboard,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that maintains the score of every sheet row edited in a session.

    ``dashboard.edits`` is the input stream. Each micro-batch rescores and upserts only the affected rows.
    Each cell is stored with the edit that last set it. This replaces Spark's state store, because Spark
    would not split the skewed joins of a high-volume session in a stateful query.
    """
    scorecard_table = _open_scorecard_table(dashboard.sheets.sparkSession, output_dir)
    dashboard = _materialize_views(dashboard)
    percent_col = percent_of_target(F.col("target_value"), F.col("progress"))

    def upsert_scores(batch_df: DataFrame) -> None:
        batch_dashboard, session_filter = _filter_dashboard_to_batch(
            dashboard, batch_df
        )
        edits_df = get_applied_edits(batch_dashboard)
        latest_edits_df = get_latest_edits(
            edits_df,
            SESSION_GOAL_KEY,
            SCORED_COLUMNS,
            SESSION_EDIT_ORDER,
            last_edit_id=F.max("edit_id"),
        )
        stored_df = scorecard_table.read(
            matching=batch_dashboard.sessions.select("session_id")
        ).filter(session_filter)
        merged_df = merge_latest_edits(
            latest_edits_df.join(batch_dashboard.sheets, list(GOAL_KEY)),
            stored_df,
            _SESSION_ROW,
            _LAST_EDITS,
            "left",
        )
        scored_df = score(with_edited_values(merged_df, SCORED_COLUMNS), thresholds)
        scorecard_table.upsert(scored_df.withColumn("percent_of_target", percent_col))

    return start_foreach_batch(
        dashboard.edits, upsert_scores, scorecard_table.folder, keep_running
    )


def read_scorecard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scorecard as of the last committed micro-batch."""
    return (
        _open_scorecard_table(spark, output_dir)
        .read()
        .drop("target_value_edit", "progress_edit")
    )


def start_status_alerts(
    dashboard: Dashboard,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that maintains one alert for every edit that changed a status.

    ``dashboard.edits`` is the input stream. A late-arriving edit changes the effect of subsequent edits, so each
    micro-batch is upserted into a history table and every affected goal is replayed from its earliest edit in the
    batch. Alerts are inserted, updated or deleted accordingly.
    """
    alert_table, history_table = (
        open_table(dashboard.sheets.sparkSession, output_dir)
        for open_table in (_open_alert_table, _open_history_table)
    )
    dashboard = _materialize_views(dashboard)
    status_unchanged = F.col("old_status").eqNullSafe(F.col("new_status"))

    def upsert_alerts(batch_df: DataFrame) -> None:
        batch_dashboard, session_filter = _filter_dashboard_to_batch(
            dashboard, batch_df
        )
        stored_edits_df = history_table.read(
            matching=batch_dashboard.sessions.select("session_id")
        ).filter(session_filter)
        new_edits_df = history_table.upsert(
            get_applied_edits(batch_dashboard.without_replays(), SCORED_COLUMNS)
        )
        replay_df = materialize(_select_edits_to_replay(new_edits_df, stored_edits_df))
        transitions_df = status_transitions(
            replay_df, batch_dashboard.sheets, thresholds
        ).filter(F.col("to_replay").isNotNull())
        # Only a previously processed edit can have an alert to delete.
        alert_table.upsert(
            transitions_df.filter(F.col("seen_before") | ~status_unchanged),
            delete_where=status_unchanged,
        )

    return start_foreach_batch(
        dashboard.edits, upsert_alerts, alert_table.folder, keep_running
    )


def read_status_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the status alerts as of the last committed micro-batch."""
    return _open_alert_table(spark, output_dir).read()


def _select_edits_to_replay(
    new_edits_df: DataFrame, stored_edits_df: DataFrame
) -> DataFrame:
    """Return the deduplicated edits needed to replay the goals affected by ``new_edits_df``.

    All edits from a goal's earliest new edit onward are returned, with ``to_replay`` set to their id. Before that
    point, only the latest edit per column is needed. An edit may appear in both inputs, so retries are idempotent.
    """
    all_edits_df = new_edits_df.withColumn("seen_before", F.lit(False)).union(
        stored_edits_df.withColumn("seen_before", F.lit(True))
    )
    replay_starts_df = prevent_broadcast(
        new_edits_df.groupBy(*SESSION_GOAL_KEY).agg(
            F.min("edit_id").alias("first_arrived")
        )
    )
    to_replay = F.when(F.col("edit_id") >= F.col("first_arrived"), F.col("edit_id"))
    affected_df = join_group_aggregates(
        all_edits_df, replay_starts_df, SESSION_GOAL_KEY
    ).withColumn("to_replay", to_replay)
    return last_per_key(
        affected_df,
        [*SESSION_GOAL_KEY, "column_name", "to_replay"],
        ["edit_id", "seen_before"],
    )


def _materialize_views(dashboard: Dashboard) -> Dashboard:
    """Materialize the views sorted by county, so row numbers are computed once rather than in every micro-batch."""
    return replace(dashboard, views=materialize(dashboard.views.orderBy("county_id")))


def _filter_dashboard_to_batch(
    dashboard: Dashboard, batch_df: DataFrame
) -> tuple[Dashboard, Column]:
    """Return the dashboard filtered to a batch's sessions and counties, and a range filter on its session ids.

    The batch is materialized so that it is read only once.
    """
    batch_df = materialize(batch_df)
    session_filter = range_filter(batch_df, "session_id")
    sessions_df = dashboard.sessions.filter(session_filter).select(
        "session_id", "county_id"
    )
    sessions_df = materialize(
        sessions_df.join(batch_df.select("session_id").distinct(), "session_id", "semi")
    )
    views_df = dashboard.views.filter(in_list_or_range_filter(sessions_df, "county_id"))
    sheets_df = views_df.filter(F.col("view_filter") == ALL).select(
        dashboard.sheets.columns
    )
    return Dashboard(sheets_df, views_df, sessions_df, batch_df), session_filter


def _open_scorecard_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/scorecard", _SCORECARD_SCHEMA, _SESSION_ROW)


def _open_alert_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    keys = (*_SESSION_ROW, "edit_id")
    return KeyedTable(spark, f"{output_dir}/status_alerts", _ALERT_SCHEMA, keys)


def _open_history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    keys = ("session_id", "edit_id")
    return KeyedTable(spark, f"{output_dir}/scored_edits", _HISTORY_SCHEMA, keys)
