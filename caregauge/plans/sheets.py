"""KPI sheets: each county's goals with their benchmarks, target and clinic-reported progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.goals import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    gap_label,
    gap_status,
    gap_to_target,
)
from caregauge.operators.columns import ensure_column
from caregauge.operators.ordered import has_large_group, with_running_columns, position
from caregauge.plans.benchmarks import AVERAGES

ALL = "All"
GOAL_NAME_COLUMNS = ("category", "measure_name")
GOAL_KEY = ("county_id", *GOAL_NAME_COLUMNS)
SCORED_COLUMNS = ("target_value", "progress")
NUMBER_COLUMNS = (*AVERAGES, *SCORED_COLUMNS)
SHEET_COLUMNS = (*GOAL_NAME_COLUMNS, *NUMBER_COLUMNS)

INITIAL_SHEET_SCHEMA = (
    "county_id bigint, row_no int, category string, measure_name string, target_value double, "
    "progress double, gap double, status string, gap_label string"
)


def initialize_sheets(sheets: DataFrame) -> DataFrame:
    """Add missing optional columns: ``measure_name`` defaults to the category and ``progress`` to 0.

    Published benchmark tables and stored sheets have a ``row_no`` column, which is used as ``kpi_id``.
    """
    if "row_no" in sheets.columns:
        sheets = sheets.withColumn("kpi_id", F.col("row_no").cast("bigint"))
    return ensure_column(
        ensure_column(sheets, "measure_name", F.col("category")), "progress", F.lit(0.0)
    )


def filter_category(sheets: DataFrame, category: str) -> DataFrame:
    """Return the rows that match the dashboard's category filter, or every row for ``All``."""
    return sheets if category == ALL else sheets.filter(F.col("category") == category)


def has_long_sheet(sheets: DataFrame) -> bool:
    """Return whether any county's sheet is too large to sort in a single task."""
    return has_large_group(sheets, ["county_id"])


def explode_sheet_views(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet row and matching ``view_filter``, with its 1-based position as ``view_row``.

    Edits cannot change a row's category or order, so these positions are valid for the whole edit log.
    """
    filters = F.array_distinct(F.array(F.lit(ALL), F.coalesce("category", F.lit(ALL))))
    exploded = initialize_sheets(sheets).withColumn("view_filter", F.explode(filters))
    return with_running_columns(
        exploded,
        ["county_id", "view_filter"],
        ["kpi_id"],
        split=has_long_sheet(sheets),
        view_row=position(),
    )


def category_choices(sheets: DataFrame, owner: str = "county_id") -> DataFrame:
    """Return the filter options per ``owner``: ``All``, then its categories (including null) in first-seen order."""
    all_choice = F.struct(F.lit(False).alias("is_category"), F.lit(ALL).alias("choice"))
    category_choice = F.struct(
        F.lit(True).alias("is_category"), F.col("category").alias("choice")
    )
    choices = (
        sheets.select(owner, "kpi_id", F.inline(F.array(all_choice, category_choice)))
        .groupBy(owner, "is_category", "choice")
        .agg(F.min("kpi_id").alias("first_kpi_id"))
    )
    numbered = with_running_columns(
        choices,
        [owner],
        ["is_category", "first_kpi_id"],
        split=has_large_group(sheets, [owner]),
        choice_no=position(),
    )
    return numbered.select(owner, F.col("choice_no").cast("int"), "choice")


def score(goals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add ``gap`` and ``status`` columns computed from ``target_value`` and ``progress``."""
    target = F.col("target_value")
    progress = F.col("progress")
    gap = gap_to_target(target, progress)
    status = gap_status(target, progress, thresholds)
    return goals.withColumns({"gap": gap, "status": status})


def opening_scorecard(
    benchmarks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score county benchmark tables in their initial dashboard state, before any progress is entered."""
    return score(initialize_sheets(benchmarks), thresholds).select(
        "county_id",
        "row_no",
        *GOAL_NAME_COLUMNS,
        *SCORED_COLUMNS,
        "gap",
        "status",
        gap_label(F.col("gap")).alias("gap_label")
    )
