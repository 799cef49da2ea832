"""Queries for the individual steps that transform a stored sheet into a scorecard."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.functions import goals
from caregauge.functions.numbers import parse_number
from caregauge.plans import edits, scorecards, sheets
from caregauge.queries.scorecards import open_dashboard
from caregauge.sources.tables import Tables


def ensure_column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a sheet from the manually entered rows, defaulting the missing progress column to 0."""
    return sheets.initialize_sheets(Tables(spark, data_dir).manual_rows)


def distinct_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category filter options across all of each state's sheets."""
    tables = Tables(spark, data_dir)
    return sheets.category_choices(
        tables.sheets.join(tables.counties, "county_id"), owner="state_name"
    )


def filter_optional(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[str] = (sheets.ALL, "Breathing"),
) -> DataFrame:
    """Return the sheet rows matching each category filter in ``choices``, tagged with that choice."""
    sheets_df = Tables(spark, data_dir).sheets
    views = (
        sheets.filter_category(sheets_df, choice).select(
            F.lit(choice).alias("choice"), "*"
        )
        for choice in choices
    )
    return reduce(DataFrame.union, views)


def page_rows(
    spark: SparkSession,
    data_dir: str,
    choice: str = sheets.ALL,
    sort_by: str = "local_avg",
    page_no: int = 1,
) -> DataFrame:
    """Return one page of sheet rows across all counties, sorted by ``sort_by`` descending."""
    filtered_df = sheets.filter_category(Tables(spark, data_dir).sheets, choice)
    sorted_df = filtered_df.orderBy(F.desc_nulls_last(sort_by), "kpi_id")
    return sorted_df.offset((page_no - 1) * scorecards.PAGE_SIZE).limit(
        scorecards.PAGE_SIZE
    )


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the edit log with its edit count and parsed numeric value."""
    value_counts_df = (
        Tables(spark, data_dir)
        .edits.groupBy("raw_value")
        .agg(F.count("*").alias("n_edits"))
    )
    return value_counts_df.withColumn("new_value", parse_number(F.col("raw_value")))


def resolve_view_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged edit to its sheet row and column, without deduplicating replayed edits."""
    return edits.resolve_edit_positions(open_dashboard(spark, data_dir)).select(
        "edit_id", "kpi_id", "column_name"
    )


def apply_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sheets with all sessions' edits applied, without persisting the result."""
    shared_df = scorecards.shared_sheets(open_dashboard(spark, data_dir))
    return shared_df.select("kpi_id", "county_id", *sheets.NUMBER_COLUMNS)


def gap_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between target and progress for each stored goal."""
    return _select_stored_goals(
        spark, data_dir, goals.gap_to_target(*_get_target_and_progress()).alias("gap")
    )


def gap_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status colour of each stored goal."""
    return _select_stored_goals(
        spark, data_dir, goals.gap_status(*_get_target_and_progress()).alias("status")
    )


def percent_of_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored goal's progress as a percentage of its target."""
    return _select_stored_goals(
        spark,
        data_dir,
        goals.percent_of_target(*_get_target_and_progress()).alias("percent_of_target"),
    )


def gap_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap label shown under each stored goal's progress bar."""
    return gap_to_target(spark, data_dir).withColumn(
        "gap_label", goals.gap_label(F.col("gap"))
    )


def _get_target_and_progress() -> tuple[Column, Column]:
    return F.col("target_value"), F.col("progress")


def _select_stored_goals(
    spark: SparkSession, data_dir: str, figure: Column
) -> DataFrame:
    return sheets.initialize_sheets(Tables(spark, data_dir).sheets).select(
        "kpi_id", *sheets.SCORED_COLUMNS, figure
    )
