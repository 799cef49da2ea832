"""Queries on the stored and uploaded KPI sheets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.functions.goals import DEFAULT_THRESHOLDS, Thresholds
from caregauge.jobs import ingest, merge, publish
from caregauge.plans import scorecards, sheets, uploads
from caregauge.plans.edits import Dashboard
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables

REFRESH_TIME = datetime(2025, 1, 1)


def sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded sheets and return the accepted rows. Rejected files and lines are quarantined."""
    load_result = ingest.load_uploads(
        Tables(spark, data_dir).uploads, create_scratch_folder(spark, "loaded")
    )
    return load_result.accepted.select(
        "upload_id", "line_no", "county_id", *sheets.SHEET_COLUMNS
    )


def sheet_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded sheet."""
    return uploads.infer_column_types(Tables(spark, data_dir).uploads)


def sheet_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals added, removed or changed between consecutive uploads of a county's sheet."""
    return uploads.diff_upload_versions(Tables(spark, data_dir).uploads)


def sheet_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored sheets as CSV and read them back."""
    return publish.export_sheets(
        Tables(spark, data_dir).sheets, create_scratch_folder(spark, "published")
    )


def category_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category filter options for each county."""
    return sheets.category_choices(Tables(spark, data_dir).sheets)


def sheet_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each county's latest upload into a persisted copy of the sheets and return the result."""
    tables = Tables(spark, data_dir)
    return merge.upsert_uploads(_create_sheet_table_copy(tables), tables.uploads)


def sheet_benchmark_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed averages into a persisted copy of the sheets and return the result."""
    tables = Tables(spark, data_dir)
    return merge.refresh_benchmarks(
        _create_sheet_table_copy(tables), publish.county_averages(tables)
    )


def published_scorecard(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish the county benchmarks and return each session's edited and scored view of its county's table."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "published")
    publish.publish_county_benchmarks(tables, output_dir)
    dashboard = publish.open_published_dashboard(
        tables.sessions, tables.edits, output_dir
    )
    scored_df = scorecards.score_views(dashboard, sheets.NUMBER_COLUMNS, thresholds)
    return scored_df.select(
        "session_id",
        "row_no",
        "county_id",
        *sheets.SHEET_COLUMNS,
        *scorecards.SCORE_COLUMNS
    )


def sheet_lifecycle(
    spark: SparkSession, data_dir: str, refresh_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Score each county's stored sheet after pre-refresh edits, uploads, a benchmark refresh and later edits."""
    tables = Tables(spark, data_dir)
    is_pre_refresh = F.col("edited_at") < F.lit(refresh_time.isoformat()).cast(
        "timestamp_ntz"
    )
    table = _create_sheet_table_copy(tables)
    merge.save_edits(
        table,
        Dashboard.open(
            merge.read_sheets(table),
            tables.sessions,
            tables.edits.filter(is_pre_refresh),
        ),
    )
    merge.upsert_uploads(table, tables.uploads)
    merge.refresh_benchmarks(table, publish.county_averages(tables))
    merge.save_edits(
        table,
        Dashboard.open(
            merge.read_sheets(table),
            tables.sessions,
            tables.edits.filter(~is_pre_refresh),
        ),
    )
    return sheets.score(
        merge.read_sheets(table).select(
            "county_id", "row_no", "origin", *sheets.SHEET_COLUMNS
        )
    )


def _create_sheet_table_copy(tables: Tables) -> KeyedTable:
    table = merge.sheet_table(
        tables.spark, create_scratch_folder(tables.spark, "stored")
    )
    merge.init_sheet_table(table, tables.sheets)
    return table
