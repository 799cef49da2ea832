"""Dashboard sessions and their cell edits.

The dashboard logs an edit by its position in the filtered view. A session edits its own copy of the
county's sheet; the stored sheets are never changed here.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.numbers import parse_number
from caregauge.operators.joins import prevent_broadcast
from caregauge.plans.sheets import (
    GOAL_KEY,
    GOAL_NAME_COLUMNS,
    NUMBER_COLUMNS,
    SHEET_COLUMNS,
    initialize_sheets,
    explode_sheet_views,
)

SESSION_GOAL_KEY = ("session_id", *GOAL_KEY)
# Edit IDs are only ordered within a session. Ordering across sessions requires the timestamp.
SESSION_EDIT_ORDER = ("edit_id",)
SHARED_EDIT_ORDER = ("edited_at", "edit_id")


@dataclass(frozen=True)
class Dashboard:
    """The stored sheets, the sessions that opened them, and the edit log, which may be a stream."""

    sheets: DataFrame
    views: DataFrame
    sessions: DataFrame
    edits: DataFrame

    @classmethod
    def open(
        cls, sheets: DataFrame, sessions: DataFrame, edits: DataFrame
    ) -> "Dashboard":
        """Create a dashboard, adding the sheets' optional columns and computing each row's position in every view."""
        return cls(
            initialize_sheets(sheets), explode_sheet_views(sheets), sessions, edits
        )

    def of_counties(self, counties: DataFrame) -> "Dashboard":
        """Filter to the given counties. Edits for other counties are dropped at their first join."""
        dataframes = {
            "sheets": self.sheets,
            "views": self.views,
            "sessions": self.sessions,
        }
        return replace(
            self,
            **{
                name: df.join(counties, "county_id", "semi")
                for name, df in dataframes.items()
            },
        )

    def without_replays(self) -> "Dashboard":
        """Deduplicate edits by ``edit_id``. Plans that only need a cell's latest edit can skip this shuffle."""
        return replace(self, edits=self.edits.dropDuplicates(["edit_id"]))


def resolve_edits(dashboard: Dashboard) -> DataFrame:
    """Return each distinct edit with its resolved row, column, parsed value and ``outcome``.

    The outcome is ``applied``, ``no_session``, ``bad_row``, ``bad_column``, ``text_column`` or ``null_key``.
    """
    outcome = (
        F.when(F.col("county_id").isNull(), "no_session")
        .when(F.col("kpi_id").isNull(), "bad_row")
        .when(F.col("column_name").isNull(), "bad_column")
        .when(F.col("column_name").isin(*GOAL_NAME_COLUMNS), "text_column")
        .when(F.col("category").isNull() | F.col("measure_name").isNull(), "null_key")
        .otherwise("applied")
    )
    return (
        resolve_edit_positions(dashboard.without_replays())
        .drop("edited_at")
        .withColumn("outcome", outcome)
    )


def get_applied_edits(
    dashboard: Dashboard, columns: tuple[str, ...] = NUMBER_COLUMNS
) -> DataFrame:
    """Return the edits to ``columns`` that take effect. Non-numeric text yields a null ``new_value``."""
    indexes = [SHEET_COLUMNS.index(column) for column in columns]
    filtered_dashboard = replace(
        dashboard, edits=dashboard.edits.filter(F.col("col_index").isin(indexes))
    )
    return resolve_edit_positions(filtered_dashboard).filter(
        F.col("category").isNotNull() & F.col("measure_name").isNotNull()
    )


def resolve_edit_positions(dashboard: Dashboard) -> DataFrame:
    """Resolve view positions to a sheet row and a column name, which are null where there is no match."""
    join_keys = ["county_id", "view_filter", "view_row"]
    parsed_edits = dashboard.edits.withColumn(
        "new_value", parse_number(F.col("raw_value"))
    )
    # Sheets repeat a few long names and compress well, so files small enough to broadcast can hold millions of rows.
    return (
        parsed_edits.join(
            prevent_broadcast(dashboard.sessions.select("session_id", "county_id")),
            "session_id",
            "left",
        )
        .join(
            prevent_broadcast(
                dashboard.views.select(*join_keys, "kpi_id", *GOAL_NAME_COLUMNS)
            ),
            join_keys,
            "left",
        )
        .select(
            "edit_id",
            "session_id",
            "county_id",
            "kpi_id",
            *GOAL_NAME_COLUMNS,
            F.get(F.lit(list(SHEET_COLUMNS)), "col_index").alias("column_name"),
            "new_value",
            "edited_at",
        )
    )
