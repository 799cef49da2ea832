"""Individual transformation steps from raw export to chart, for tracing the lineage of a published value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregauge.functions import aggregates, labels, numbers, row_windows
from caregauge.functions.csv_text import first_cell
from caregauge.operators import joins, picks
from caregauge.operators.columns import with_pushdown_barrier
from caregauge.plans import bands, charts, exports, profile
from caregauge.plans.recipes import (
    BANDS,
    KINDS,
    POVERTY,
    PRIVATE,
    PUBLIC,
    RECIPES,
    UNINSURED,
    Recipe,
    recipe_lookup,
)
from caregauge.sources.tables import Tables

_HEADED = (POVERTY, UNINSURED)
_SECTIONED = (PRIVATE, PUBLIC)
_FIGURES = ("total", "count", "percent")


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label, total, count and percent from each export layout and rename them to the band column names."""
    renamed_cols = (
        F.col(f"{metric}_text").alias(f"band_{metric}") for metric in _FIGURES
    )
    lines_df = _scan(spark, data_dir, *RECIPES)
    return lines_df.select(
        "file_id",
        "report_kind",
        "line_no",
        F.col("label").alias("group_label"),
        *renamed_cols,
    )


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop poverty rows whose percent is a suppression sentinel. Heading rows have a null percent and are kept."""
    return _scan(spark, data_dir, POVERTY).filter(
        labels.null_safe_not_in(F.col("percent_text"), POVERTY.sentinels)
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading rows searched for age labels: 30 per uninsured export, 16 unsuppressed per poverty export."""
    row_window = recipe_lookup(
        _HEADED, lambda recipe: bands.filter_row_window(exports.data_lines(), recipe)
    )
    return _explode_labeled_rows(_load_exports(spark, data_dir, *_HEADED), row_window)


def find_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number of the section heading in each private and public export, or null if it is missing."""
    marker = row_windows.find_marker(exports.data_lines(), _is_section_heading)
    return _load_exports(spark, data_dir, *_SECTIONED).select(
        "file_id", marker["line_no"].alias("marker_line")
    )


def rows_after_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows after the section heading in each private and public export."""
    row_window = row_windows.rows_after_marker(
        exports.data_lines(), _is_section_heading
    )
    return _explode_labeled_rows(
        _load_exports(spark, data_dir, *_SECTIONED), row_window
    )


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the private and public rows whose label matches the recipe's age pattern."""
    is_age_label = recipe_lookup(
        _SECTIONED,
        lambda recipe: labels.matches_pattern(F.col("label"), recipe.label_filter),
    )
    return _scan(spark, data_dir, *_SECTIONED).filter(is_age_label)


def band_by_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age band to each row using the recipe's regex rules, regardless of its position in the file."""
    return _scan_with_bands(spark, data_dir, *RECIPES).select(
        "file_id", "line_no", "label", "band"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match a band rule."""
    return _scan_with_bands(spark, data_dir, *RECIPES).filter(F.col("band").isNotNull())


def parse_formatted_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value with its cell count and parsed number."""
    raw_value = F.explode(F.array(*(f"{metric}_text" for metric in _FIGURES))).alias(
        "printed"
    )
    counts_df = (
        _scan(spark, data_dir, *RECIPES)
        .select(raw_value)
        .groupBy("printed")
        .agg(F.count("*").alias("n_cells"))
    )
    return counts_df.withColumn(
        "number", numbers.parse_formatted_number(F.col("printed"))
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its band and its total, count and percent parsed as numbers."""
    parsed_cols = {
        f"row_{metric}": numbers.parse_formatted_number(F.col(f"{metric}_text"))
        for metric in _FIGURES
    }
    return (
        _scan_with_bands(spark, data_dir, *RECIPES)
        .withColumns(parsed_cols)
        .select("file_id", "line_no", "band", *parsed_cols)
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per band in each poverty export, since later sections repeat the same labels."""
    banded_df = _scan_with_bands(spark, data_dir, POVERTY).filter(
        F.col("band").isNotNull()
    )
    return picks.first_per_key(banded_df, ["file_id", "band"], ["line_no"])


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts per file and band."""
    return _aggregate_by_band(
        spark, data_dir, aggregates.sum_or_zero(F.col("count")).alias("count_sum")
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean percent per file and band."""
    return _aggregate_by_band(
        spark, data_dir, aggregates.exact_mean(F.col("percent")).alias("percent_mean")
    )


def group_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null total per file and band, in line order."""
    return _aggregate_by_band(
        spark,
        data_dir,
        aggregates.first_non_null(F.col("total"), F.col("line_no")).alias(
            "first_total"
        ),
    )


def band_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poverty bands used in the profile, taken from the latest export per county and year."""
    return _get_current_bands(spark, data_dir, POVERTY)


def band_rollup_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the private and public insurance bands used in the profile."""
    return _get_current_bands(spark, data_dir, *_SECTIONED)


def band_rollup_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uninsured bands used in the profile."""
    return _get_current_bands(spark, data_dir, UNINSURED)


def full_outer_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the band totals of the four reports on county, year and band."""
    total_dfs = [
        _get_current_bands(spark, data_dir, recipe).select(
            *profile.SLOT_KEY, F.col("band_total").alias(f"{recipe.kind}_total")
        )
        for recipe in RECIPES
    ]
    return joins.join_all(total_dfs, profile.SLOT_KEY, "full")


def coalesce_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the band totals in report priority order and return each non-null population with its source report."""
    totals_by_kind = {kind: F.col(f"{kind}.figures.band_total") for kind in KINDS}
    source_kind = F.coalesce(
        *(F.when(total.isNotNull(), kind) for kind, total in totals_by_kind.items())
    )
    return (
        profile.slots_from_exports(Tables(spark, data_dir).exports)
        .select(
            *profile.SLOT_KEY,
            F.coalesce(*totals_by_kind.values()).alias("total_pop"),
            source_kind.alias("report_kind"),
        )
        .filter(F.col("total_pop").isNotNull())
    )


def select_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile without its band rank and count columns."""
    return _build_profile(spark, data_dir).drop(
        "band_rank", *(f"{kind}_count" for kind in KINDS)
    )


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rank of each row's band. Rows without a band get a null rank."""
    rank = labels.level_rank(F.col("band"), BANDS)
    return _scan_with_bands(spark, data_dir, *RECIPES).select(
        "file_id", "line_no", "band", rank.alias("band_rank")
    )


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the bands of each county and year in ascending age order, matching the published table."""
    band_order_window = Window.partitionBy("county_id", "survey_year").orderBy(
        F.asc_nulls_last("band_rank")
    )
    row_no = F.row_number().over(band_order_window)
    return _build_profile(spark, data_dir).select(
        *profile.SLOT_KEY, "total_pop", row_no.alias("row_no")
    )


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the profile to long format, with one row per band and chart series."""
    return charts.series_rows(_build_profile(spark, data_dir))


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tooltip text for each chart bar."""
    return charts.chart_series(_build_profile(spark, data_dir)).select(
        *profile.SLOT_KEY, "series", "hover_text"
    )


def _load_exports(spark: SparkSession, data_dir: str, *recipes: Recipe) -> DataFrame:
    return exports.filter_by_recipe_kinds(Tables(spark, data_dir).exports, recipes)


def _scan(spark: SparkSession, data_dir: str, *recipes: Recipe) -> DataFrame:
    return exports.scan_exports(_load_exports(spark, data_dir, *recipes))


def _scan_with_bands(spark: SparkSession, data_dir: str, *recipes: Recipe) -> DataFrame:
    band = recipe_lookup(
        recipes, lambda recipe: labels.band_by_rules(F.col("label"), recipe.rules)
    )
    return with_pushdown_barrier(_scan(spark, data_dir, *recipes), band=band)


def _is_section_heading(row: Column) -> Column:
    return recipe_lookup(
        _SECTIONED, lambda recipe: exports.has_heading(recipe.heading)(row)
    )


def _explode_labeled_rows(files_df: DataFrame, rows: Column) -> DataFrame:
    return (
        files_df.select("file_id", F.inline(rows))
        .withColumn("label", first_cell(F.col("line")))
        .drop("line")
    )


def _aggregate_by_band(
    spark: SparkSession, data_dir: str, aggregate: Column
) -> DataFrame:
    return (
        bands.extract_band_lines(Tables(spark, data_dir).exports)
        .groupBy("file_id", "band")
        .agg(aggregate)
    )


def _get_current_bands(
    spark: SparkSession, data_dir: str, *recipes: Recipe
) -> DataFrame:
    files_df = _load_exports(spark, data_dir, *recipes)
    bands_df = bands.extract_file_bands(
        files_df.select("file_id", "report_kind", "file_text"), recipes
    ).drop("report_kind")
    return bands_df.join(exports.get_latest_files(files_df), "file_id").select(
        *exports.REPORT_KEY, "band", *(f"band_{metric}" for metric in _FIGURES)
    )


def _build_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.band_profile(Tables(spark, data_dir).exports)
