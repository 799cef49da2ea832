"""Incremental upserts into stored tables.

Each merge reads only the blocks affected by its input and writes only the changes, in one atomic commit.
Merges are idempotent and safe to retry after an interruption at any point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.operators.cell_edits import get_latest_edits, apply_newer_edits
from caregauge.operators.joins import hint_shuffle_hash_if_large, join_group_aggregates
from caregauge.operators.ordered import with_running_columns, position
from caregauge.plans.benchmarks import AVERAGES
from caregauge.plans.deliveries import (
    delivery_lines,
    get_figures_to_upsert,
    get_latest_figures,
    with_change_types,
)
from caregauge.plans.edits import SHARED_EDIT_ORDER, Dashboard, get_applied_edits
from caregauge.plans.observations import FIGURE_KEY, get_current_values
from caregauge.plans.profile import (
    SLOT_KEY,
    SLOT_SCHEMA,
    slots_from_exports,
    merge_slots,
    diff_profiles,
    profile_from_slots,
)
from caregauge.plans.sheets import (
    GOAL_KEY,
    GOAL_NAME_COLUMNS,
    NUMBER_COLUMNS,
    has_long_sheet,
    initialize_sheets,
)
from caregauge.plans.uploads import get_latest_goals
from caregauge.sources.folders import materialize
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import SCHEMAS

FIGURE_SCHEMA = "state_name string, place_name string, measure_name string, value_type string, data_year int, data_value double"

_LAST_EDIT_COLUMNS = tuple(f"{name}_edit" for name in NUMBER_COLUMNS)
_EDIT_TYPE = "struct<edited_at: timestamp_ntz, edit_id: bigint, new_value: double>"


def profile_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the band profile table, stored as slots that track the source download of each figure."""
    return KeyedTable(spark, f"{output_dir}/profile_slots", SLOT_SCHEMA, SLOT_KEY)


def read_profile(table: KeyedTable) -> DataFrame:
    """Read the current band profile."""
    return profile_from_slots(table.read())


def upsert_exports(table: KeyedTable, exports: DataFrame) -> None:
    """Upsert exports into the stored profile without rereading earlier files. Exports may arrive in any order."""
    if table.exists():
        incoming_slots = materialize(slots_from_exports(exports))
        table.upsert(
            merge_slots(
                table.read(matching=incoming_slots.select(*SLOT_KEY)).unionByName(
                    incoming_slots
                )
            )
        )
    else:
        table.overwrite(slots_from_exports(exports))


def upsert_exports_with_changes(table: KeyedTable, exports: DataFrame) -> DataFrame:
    """Run :func:`upsert_exports` and return a row-level diff of the profile."""
    previous_profile = read_profile(table)
    upsert_exports(table, exports)
    return diff_profiles(previous_profile, read_profile(table))


def observation_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the figures table, in which each row has an ``as_of`` timestamp."""
    schema = f"{FIGURE_SCHEMA}, as_of timestamp_ntz"
    return KeyedTable(spark, f"{output_dir}/figures", schema, FIGURE_KEY)


def init_observation_table(table: KeyedTable, observations: DataFrame) -> None:
    """Initialize the figures table from the current observations."""
    table.overwrite(get_current_values(observations, in_key_order=True))


def upsert_deliveries(table: KeyedTable, deliveries: DataFrame) -> DataFrame:
    """Upsert the delivered figures that are newer than the stored ones, and return the table with ``change_type``."""
    return upsert_delivery_lines(table, delivery_lines(deliveries))


def upsert_delivery_lines(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert deliveries that are already parsed into lines. See :func:`upsert_deliveries`."""
    incoming = materialize(get_latest_figures(lines))
    existing = table.read(matching=incoming.select(*FIGURE_KEY))
    incoming = hint_shuffle_hash_if_large(incoming, incoming.count())
    upserted = table.upsert(
        get_figures_to_upsert(existing, incoming), notes=["change_type"]
    )
    return with_change_types(table.read(), incoming, upserted)


def sheet_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the shared KPI sheet table that edits, uploads and benchmark refreshes all update.

    Rows have the stable key ``(county_id, row_no)``. ``origin`` is ``stored`` for initial rows, and ``upload`` or
    ``benchmark`` for goals inserted by a merge, which have no ``kpi_id``. The latest edit is tracked per cell.
    """
    edit_fields = (f"{column} {_EDIT_TYPE}" for column in _LAST_EDIT_COLUMNS)
    schema = ", ".join([SCHEMAS["kpi_rows"], "row_no int, origin string", *edit_fields])
    return KeyedTable(spark, f"{output_dir}/sheets", schema, ("county_id", "row_no"))


def init_sheet_table(table: KeyedTable, sheets: DataFrame) -> None:
    """Initialize the sheet table from KPI sheets or published benchmark tables, with no edits recorded."""
    numbered = with_running_columns(
        initialize_sheets(sheets), ["county_id"], ["kpi_id"], row_no=position()
    )
    table.overwrite(_with_initial_metadata(numbered, "stored"))


def read_sheets(table: KeyedTable) -> DataFrame:
    """Read the current sheets in the format expected by :meth:`Dashboard.open`."""
    return table.read().drop(*_LAST_EDIT_COLUMNS)


def upsert_uploads(table: KeyedTable, uploads: DataFrame) -> DataFrame:
    """Upsert all five numeric columns from each county's latest upload, and return the sheets with ``change_type``."""
    changes = _upsert_goals(
        table, get_latest_goals(uploads), NUMBER_COLUMNS, "upload", ["line_no"]
    )
    return _with_change_types(table, changes, "upload_id")


def refresh_benchmarks(table: KeyedTable, averages: DataFrame) -> DataFrame:
    """Upsert new county averages, preserving staff-entered targets and progress, and return the sheets."""
    return _with_change_types(
        table,
        _upsert_goals(
            table, initialize_sheets(averages), AVERAGES, "benchmark", GOAL_NAME_COLUMNS
        ),
    )


def save_edits(table: KeyedTable, dashboard: Dashboard) -> None:
    """Save a batch of edits. Only edits newer than a cell's last saved edit apply, so batches may arrive out of order.

    A replayed edit therefore does not overwrite a later upload or benchmark refresh of that cell.
    """
    latest_edits = materialize(
        get_latest_edits(
            get_applied_edits(dashboard), GOAL_KEY, NUMBER_COLUMNS, SHARED_EDIT_ORDER
        )
    )
    table.upsert(
        apply_newer_edits(
            _read_matching_sheets(table, latest_edits),
            latest_edits,
            GOAL_KEY,
            NUMBER_COLUMNS,
        )
    )


def _read_matching_sheets(table: KeyedTable, df: DataFrame) -> DataFrame:
    return table.read(matching=df.select("county_id").distinct())


def _with_initial_metadata(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumns(
        {"origin": F.lit(origin)} | dict.fromkeys(_LAST_EDIT_COLUMNS, F.lit(None))
    )


def _upsert_goals(
    table: KeyedTable,
    goals: DataFrame,
    updated_columns: Sequence[str],
    origin: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Update ``updated_columns`` on all rows matching each goal, insert unmatched goals in full, and return the changes."""
    preserved_columns = [name for name in NUMBER_COLUMNS if name not in updated_columns]
    goals = materialize(goals)
    existing = _read_matching_sheets(table, goals)
    updated = existing.drop(*updated_columns).join(
        goals.drop(*preserved_columns), list(GOAL_KEY)
    )
    new_goals = goals.join(
        existing.select(*GOAL_KEY).distinct(), list(GOAL_KEY), "anti"
    )
    numbered_goals = with_running_columns(
        new_goals, ["county_id"], order_by, split=has_long_sheet(goals), turn=position()
    )
    max_row_numbers = existing.groupBy("county_id").agg(F.max("row_no").alias("row_no"))
    inserted = join_group_aggregates(
        _with_initial_metadata(numbered_goals, origin),
        max_row_numbers,
        ["county_id"],
        "left",
    ).withColumns(
        {
            "row_no": F.zeroifnull("row_no") + F.col("turn"),
            "change_type": F.lit("inserted"),
        }
    )
    changes = updated.withColumn("change_type", F.lit("updated")).unionByName(
        inserted, allowMissingColumns=True
    )
    changes = materialize(changes)
    table.upsert(changes)
    return changes


def _with_change_types(
    table: KeyedTable, changes: DataFrame, *extra_columns: str
) -> DataFrame:
    joined = table.read().join(
        changes.select(*table.keys, *extra_columns, "change_type"),
        list(table.keys),
        "left",
    )
    return joined.select(
        *GOAL_KEY, "kpi_id", *NUMBER_COLUMNS, *extra_columns, "change_type"
    ).fillna({"change_type": "kept"})
