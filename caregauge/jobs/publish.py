"""Publish outputs as CSV with a header row. Downstream steps read the files written by upstream steps."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.plans import benchmarks, charts, profile, sheets
from caregauge.plans.benchmarks import Area, ManualRow
from caregauge.plans.downloads import (
    FileNamePattern,
    classify_downloads,
    extract_download_bands,
)
from caregauge.plans.edits import Dashboard
from caregauge.plans.recipes import RECIPES, Recipe
from caregauge.plans.scopes import county_members
from caregauge.sources.csv_tables import read_csv, write_csv
from caregauge.sources.folders import (
    compute_fingerprint,
    is_finished,
    mark_finished,
    materialize,
    write_table,
)
from caregauge.sources.tables import SCHEMAS, Tables


@dataclass(frozen=True)
class CsvOutput:
    """The name, schema, sort order and read options of a published CSV directory."""

    name: str
    schema: str
    order_by: tuple[str, ...] = ()
    line_breaks: bool = True
    trim: bool = False

    def publish(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the output with ``df`` and return the data read back from CSV."""
        write_csv(df, output_dir, self.name, self.order_by)
        return self.read(df.sparkSession, output_dir)

    def publish_and_keep(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Publish ``df`` and return it materialized, since CSV reads a literal ``NA`` or empty string back as null."""
        df = materialize(df)
        self.publish(df, output_dir)
        return df

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return read_csv(
            spark,
            f"{output_dir}/{self.name}",
            self.schema,
            trim=self.trim,
            line_breaks=self.line_breaks,
        )


BAND_PROFILE = CsvOutput(
    "band_profile",
    profile.PROFILE_SCHEMA,
    ("county_id", "survey_year", "band_rank"),
    line_breaks=False,
)
CHART_SERIES = CsvOutput("chart_series", charts.SERIES_SCHEMA)
AREA_BENCHMARKS = CsvOutput(
    "benchmark_table", benchmarks.AREA_TABLE_SCHEMA, ("row_no",), trim=True
)
COUNTY_BENCHMARKS = CsvOutput(
    "county_benchmarks",
    benchmarks.COUNTY_TABLE_SCHEMA,
    ("county_id", "row_no"),
    trim=True,
)
OPENING_SCORECARD = CsvOutput("opening_scorecard", sheets.INITIAL_SHEET_SCHEMA)
SHEET_EXPORT = CsvOutput("kpi_sheets", SCHEMAS["kpi_rows"])

_EXPORT_INPUTS = ("report_files",)
BENCHMARK_INPUTS = (
    "place_observations",
    "measure_catalog",
    "counties",
    "county_places",
    "manual_rows",
)


def publish_band_profile(
    exports: DataFrame, output_dir: str, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Publish the poverty and insurance table for every county and year."""
    return _publish_profile(profile.band_profile(exports, recipes), output_dir)


def publish_downloads(
    downloads: DataFrame,
    counties: DataFrame,
    output_dir: str,
    file_name_pattern: FileNamePattern = FileNamePattern(),
    recipes: Sequence[Recipe] = RECIPES,
) -> DataFrame:
    """Publish the band profile from unclassified downloads and return each file's validation status.

    Rejected files are copied to ``unplaced_downloads`` with the reason in the ``verdict`` column.
    """
    bands = materialize(
        extract_download_bands(downloads, counties, file_name_pattern, recipes)
    )
    errors = (
        bands.select("file_id", F.col("fault").alias("verdict")).dropna().distinct()
    )
    write_table(
        downloads.join(materialize(errors), "file_id"), output_dir, "unplaced_downloads"
    )
    _publish_profile(
        profile.profile_from_slots(
            profile.slots_from_bands(bands.filter(F.col("fault").isNull()), recipes)
        ),
        output_dir,
    )
    return classify_downloads(bands)


def load_chart_series(
    spark: SparkSession,
    output_dir: str,
    series_names: Sequence[str] = tuple(charts.SERIES),
) -> DataFrame:
    """Build the chart series from the published band profile."""
    return charts.chart_series(BAND_PROFILE.read(spark, output_dir), series_names)


def publish_area_benchmarks(
    observations: DataFrame,
    catalog: DataFrame,
    area: Area,
    manual_rows: Sequence[ManualRow],
    output_dir: str,
) -> DataFrame:
    """Publish the benchmark table for one area."""
    benchmarks_df = benchmarks.area_table(observations, catalog, area, manual_rows)
    return AREA_BENCHMARKS.publish_and_keep(benchmarks_df, output_dir)


def publish_county_benchmarks(tables: Tables, output_dir: str) -> DataFrame:
    """Publish the benchmark tables for all counties."""
    return COUNTY_BENCHMARKS.publish_and_keep(_build_county_tables(tables), output_dir)


def load_opening_scorecard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the published county benchmarks as the dashboard does at startup, and score them."""
    return sheets.opening_scorecard(COUNTY_BENCHMARKS.read(spark, output_dir))


def open_published_dashboard(
    sessions: DataFrame, edits: DataFrame, output_dir: str
) -> Dashboard:
    """Open the published county benchmarks as editable sheets. Edits never modify the published files."""
    return Dashboard.open(
        materialize(COUNTY_BENCHMARKS.read(sessions.sparkSession, output_dir)),
        sessions,
        edits,
    )


def export_sheets(kpi_rows: DataFrame, output_dir: str) -> DataFrame:
    """Export all KPI sheets. The export is lossless, except that empty and ``NA`` strings read back as null."""
    sheets_df = sheets.initialize_sheets(kpi_rows).select(
        "kpi_id", "county_id", *sheets.SHEET_COLUMNS
    )
    return SHEET_EXPORT.publish(sheets_df, output_dir)


def publish_all(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the band profile, chart series, county benchmarks and opening scorecard; return their row counts.

    Each output gets a completion marker with a fingerprint of its input files, only after it is written. Outputs
    with a matching fingerprint are skipped, so a rerun resumes after a failure and rebuilds only stale outputs.
    """
    tables = Tables(spark, input_dir)
    tables.check(*_EXPORT_INPUTS, *BENCHMARK_INPUTS)
    export_fingerprint, benchmark_fingerprint = (
        compute_fingerprint(spark, [tables.path(name) for name in names])
        for names in (_EXPORT_INPUTS, BENCHMARK_INPUTS)
    )
    steps: list[tuple[CsvOutput, str, Callable[[], DataFrame]]] = [
        (
            BAND_PROFILE,
            export_fingerprint,
            lambda: profile.band_profile(tables.exports),
        ),
        (
            CHART_SERIES,
            export_fingerprint,
            lambda: load_chart_series(spark, output_dir),
        ),
        (
            COUNTY_BENCHMARKS,
            benchmark_fingerprint,
            lambda: _build_county_tables(tables),
        ),
        (
            OPENING_SCORECARD,
            benchmark_fingerprint,
            lambda: load_opening_scorecard(spark, output_dir),
        ),
    ]
    for output, fingerprint, build_df in steps:
        output_path = f"{output_dir}/{output.name}"
        if not is_finished(spark, output_path, fingerprint):
            output.publish(build_df(), output_dir)
            mark_finished(spark, output_path, fingerprint)
    published_dfs = (
        output.read(spark, output_dir).select(
            F.lit(output.name).alias("output_name"), "county_id"
        )
        for output, _, _ in steps
    )
    return (
        reduce(DataFrame.union, published_dfs)
        .groupBy("output_name", "county_id")
        .agg(F.count("*").alias("n_rows"))
    )


def county_averages(tables: Tables) -> DataFrame:
    """Return the computed benchmark rows for all counties."""
    place_aggregates = benchmarks.place_tallies(tables.observations, tables.catalog)
    return benchmarks.county_averages(
        place_aggregates,
        tables.catalog,
        county_members(tables.counties, tables.county_places),
    )


def _publish_profile(profile_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish a band profile using its own schema, since its columns depend on the recipe kinds."""
    return replace(BAND_PROFILE, schema=profile_df.schema.toNullable().toDDL()).publish(
        profile_df, output_dir
    )


def _build_county_tables(tables: Tables) -> DataFrame:
    return benchmarks.county_tables(
        county_averages(tables), tables.counties, tables.manual_rows
    )
