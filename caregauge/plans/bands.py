"""Apply recipes to extract the four age bands from each export, and validate the results."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.aggregates import exact_mean, first_non_null, sum_or_zero
from caregauge.functions.csv_text import cell, first_cell, split_fields
from caregauge.functions.labels import (
    band_by_rules,
    caption,
    matches_pattern,
    null_safe_not_in,
)
from caregauge.functions.numbers import parse_formatted_number, parse_margin
from caregauge.functions.row_windows import head_rows, rows_after_marker
from caregauge.plans.exports import (
    REPORT_KEY,
    TOTAL_LINE_NO,
    get_latest_files,
    data_lines,
    file_metadata_columns,
    has_heading,
    line_fields,
    filter_by_recipe_kinds,
    with_layout,
)
from caregauge.plans.recipes import BANDS, RECIPES, Recipe, recipe_lookup

# Counts are whole numbers of people, so differences within this tolerance are treated as equal.
RECONCILIATION_TOLERANCE = 0.5
# Census margins of error use a 90% confidence level. The thresholds are customary for the coefficient of variation.
STANDARD_ERRORS_IN_MARGIN = 1.645
HIGH_RELIABILITY, MEDIUM_RELIABILITY = 0.12, 0.40


def extract_band_lines(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES, every_band: bool = False
) -> DataFrame:
    """Return the lines selected by the recipes, with ``band``, ``total``, ``count``, ``percent`` and ``margin``.

    Lines are filtered before each file's array is exploded, so only the selected ones are split and parsed.
    With ``every_band``, each file also gets a null placeholder row for each band.
    """
    rows = _used_rows(recipes)
    exports = with_layout(exports, recipes)
    if every_band:
        null_cols = [F.lit(None).alias(name) for name in ("line_no", "line", "label")]
        bands = sorted(set(BANDS).union(*(recipe.rules for recipe in recipes)))
        placeholders = F.array(
            *(F.struct(*null_cols, F.lit(band).alias("band")) for band in bands)
        )
        rows = F.coalesce(F.concat(rows, placeholders), placeholders)
    fields = F.col("fields")
    count_field = recipe_lookup(recipes, lambda recipe: recipe.count_field)
    parsed_cols = {
        "total": parse_formatted_number(
            cell(fields, recipe_lookup(recipes, lambda recipe: recipe.total_field))
        ),
        "count": parse_formatted_number(cell(fields, count_field)),
        "percent": parse_formatted_number(
            cell(fields, recipe_lookup(recipes, lambda recipe: recipe.percent_field))
        ),
        "margin": parse_margin(cell(fields, count_field + 1)),
    }
    return (
        _with_banded_rows(exports, recipes)
        .select(*file_metadata_columns(exports), F.inline(rows))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(parsed_cols)
        .drop("line", "fields")
    )


def extract_file_bands(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES, every_band: bool = False
) -> DataFrame:
    """Return one row per file and band, with the file's metadata columns and the band's first ``line_no``.

    Rolled-up bands follow the published method: the count is a sum, but the total comes from the first
    line only and the percent is an unweighted mean. See :func:`pooled_rates` for weighted rates.
    With ``every_band``, bands missing from a file are included with a null ``line_no``.
    """
    count = F.col("count")
    percent = F.col("percent")
    line_no = F.col("line_no")
    is_pick_first = _is_pick_first(recipes)
    exports = with_layout(exports, recipes)
    return (
        extract_band_lines(exports, recipes, every_band)
        .groupBy(*file_metadata_columns(exports), "band")
        .agg(
            first_non_null(F.col("total"), line_no).alias("band_total"),
            F.when(is_pick_first, F.sum(count))
            .otherwise(sum_or_zero(count))
            .alias("band_count"),
            F.when(is_pick_first, F.sum(percent))
            .otherwise(exact_mean(percent))
            .alias("band_percent"),
            F.min(line_no).alias("line_no"),
        )
    )


def extract_recipe_bands(exports: DataFrame, recipe: Recipe) -> DataFrame:
    """Extract bands from all files of the recipe's report kind. Includes ``line_no`` for ``pick_first`` recipes."""
    matching_exports = filter_by_recipe_kinds(exports, [recipe]).select(
        "file_id", "report_kind", "file_text"
    )
    bands = extract_file_bands(matching_exports, [recipe]).drop("report_kind", "layout")
    return bands if recipe.pick_first else bands.drop("line_no")


def pooled_rates(exports: DataFrame, recipes: Sequence[Recipe] = RECIPES) -> DataFrame:
    """Compute the pooled rate, count margin of error and unweighted rate of each rolled-up band.

    The two rates can rank insurance types differently when a band's age groups differ in size.
    """
    recipes = [recipe for recipe in recipes if not recipe.pick_first]
    total = F.col("total")
    count = F.col("count")
    margin = F.col("margin")
    is_valid = total.isNotNull() & count.isNotNull()
    pooled_total = sum_or_zero(F.when(is_valid, total))
    pooled_count = sum_or_zero(F.when(is_valid, count))
    return (
        extract_band_lines(filter_by_recipe_kinds(exports, recipes), recipes)
        .groupBy("file_id", "band", "report_kind")
        .agg(
            F.count_if(is_valid).cast("int").alias("n_lines"),
            pooled_total.alias("pooled_total"),
            pooled_count.alias("pooled_count"),
            F.try_divide(100 * pooled_count, pooled_total).alias("pooled_percent"),
            _combined_margin(margin, is_valid).alias("count_margin"),
            exact_mean(F.col("percent")).alias("unweighted_percent"),
        )
    )


def assess_count_reliability(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Classify the reliability of each count in the profile as ``high``, ``medium`` or ``low``.

    ``variation`` is the coefficient of variation (standard error / count). It and ``reliability`` are null
    if any contributing line has no margin of error; otherwise a zero count is always rated ``low``.
    """
    count = F.col("count")
    margin = F.col("margin")
    variation = F.col("variation")
    reliability = (
        F.when(variation <= HIGH_RELIABILITY, "high")
        .when(variation <= MEDIUM_RELIABILITY, "medium")
        .when(F.col("count_margin").isNotNull(), "low")
    )
    return (
        extract_band_lines(exports, recipes)
        .groupBy("file_id", "band")
        .agg(
            F.sum(count).alias("band_count"),
            _combined_margin(margin, count.isNotNull()).alias("count_margin"),
        )
        .join(get_latest_files(exports), "file_id")
        .withColumn(
            "variation",
            F.try_divide(
                F.col("count_margin") / STANDARD_ERRORS_IN_MARGIN, F.abs("band_count")
            ),
        )
        .select(
            *REPORT_KEY,
            "band",
            "band_count",
            "count_margin",
            variation,
            reliability.alias("reliability"),
        )
    )


def reconcile_totals(
    exports: DataFrame,
    recipes: Sequence[Recipe] = RECIPES,
    every_file: bool = False,
    **extra_cols: Column
) -> DataFrame:
    """Compare the sum of each file's bands with the total reported in the file.

    ``over`` suggests a double-counted subtotal; ``under`` suggests age rows that matched no rule. With
    ``every_file``, files without bands are included. ``extra_cols`` are computed per file in the same pass.
    """
    total_cell = cell(
        line_fields(TOTAL_LINE_NO),
        recipe_lookup(recipes, lambda recipe: recipe.count_field),
    )
    files = with_layout(exports, recipes).withColumns(extra_cols)
    files = files.select(
        "file_id",
        "report_kind",
        "file_text",
        *extra_cols,
        parse_formatted_number(total_cell).alias("printed_count"),
    )
    difference = F.col("band_sum") - F.col("printed_count")
    finding = (
        F.when(F.col("printed_count").isNull(), "no_total")
        .when(difference > RECONCILIATION_TOLERANCE, "over")
        .when(difference < -RECONCILIATION_TOLERANCE, "under")
        .otherwise("equal")
    )
    return (
        extract_file_bands(files, recipes, every_band=every_file)
        .groupBy("file_id", "report_kind", *extra_cols)
        .agg(
            F.count("line_no").cast("int").alias("n_bands"),
            sum_or_zero(F.col("band_count")).alias("band_sum"),
            F.max("printed_count").alias("printed_count"),
        )
        .withColumns({"difference": difference, "finding": finding})
    )


def audit_rules(exports: DataFrame, recipes: Sequence[Recipe] = RECIPES) -> DataFrame:
    """Return each distinct caption with the band it maps to and its line, file and usage counts.

    Captions are deduplicated within each file, so counting files needs no distinct aggregate.
    Layout-specific recipes are excluded because captions are evaluated per report kind.
    """
    recipes = [recipe for recipe in recipes if recipe.layout is None]

    def tag_captions(captions: Column, counter: str) -> Column:
        return F.transform(
            captions,
            lambda text: F.struct(
                text.alias("caption"), F.lit(counter).alias("counter")
            ),
        )

    counters = {
        "n_lines": F.col("captions"),
        "n_files": F.array_distinct("captions"),
        "n_used": F.transform(_used_rows(recipes), lambda row: caption(row["label"])),
    }
    return (
        _with_banded_rows(exports, recipes)
        .withColumn(
            "captions",
            F.array_compact(
                F.transform("rows", lambda row: caption(first_cell(row["line"])))
            ),
        )
        .select(
            "report_kind",
            F.inline(
                F.concat(
                    *(tag_captions(texts, name) for name, texts in counters.items())
                )
            ),
        )
        .groupBy("report_kind", "caption")
        .agg(
            recipe_lookup(
                recipes, lambda recipe: band_by_rules(F.col("caption"), recipe.rules)
            ).alias("band"),
            *(F.count_if(F.col("counter") == name).alias(name) for name in counters),
        )
    )


def filter_row_window(rows: Column, recipe: Recipe) -> Column:
    """Return the lines a recipe searches for age labels. Sentinel rows are dropped before ``head_rows`` is applied."""
    if recipe.sentinels:
        rows = F.filter(rows, lambda row: _has_no_sentinel(row["line"], recipe))
    if recipe.heading is not None:
        rows = rows_after_marker(rows, has_heading(recipe.heading))
    return rows if recipe.head_rows is None else head_rows(rows, recipe.head_rows)


def _combined_margin(margin: Column, is_included: Column) -> Column:
    """Aggregate margins of error by root sum of squares. Null if any included line has no margin."""
    return F.when(
        F.count_if(is_included & margin.isNull()) == 0,
        F.sqrt(F.sum(F.when(is_included, margin * margin))),
    )


def _with_banded_rows(exports: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Add ``rows`` (all data lines) and ``banded`` (lines in the recipe's window that match a band rule)."""
    window_rows = recipe_lookup(
        recipes, lambda recipe: filter_row_window(F.col("rows"), recipe)
    )
    labelled = F.transform(
        window_rows, lambda row: row.withField("label", first_cell(row["line"]))
    )
    with_band = F.transform(
        labelled,
        lambda row: row.withField(
            "band",
            recipe_lookup(recipes, lambda recipe: _match_band(row["label"], recipe)),
        ),
    )
    banded = F.filter(with_band, lambda row: row["band"].isNotNull())
    return exports.withColumn("rows", data_lines()).withColumn("banded", banded)


def _used_rows(recipes: Sequence[Recipe]) -> Column:
    bands = F.col("banded.band")
    return F.filter(
        "banded",
        lambda row, index: ~_is_pick_first(recipes)
        | (F.array_position(bands, row["band"]) == index + 1),
    )


def _is_pick_first(recipes: Sequence[Recipe]) -> Column:
    return F.coalesce(
        recipe_lookup(recipes, lambda recipe: recipe.pick_first), F.lit(False)
    )


def _has_no_sentinel(line: Column, recipe: Recipe) -> Column:
    may_have_sentinel = reduce(
        operator.or_,
        (line.contains(text.replace('"', '""')) for text in recipe.sentinels),
    )
    return null_safe_not_in(
        F.when(may_have_sentinel, cell(split_fields(line), recipe.percent_field)),
        recipe.sentinels,
    )


def _match_band(label: Column, recipe: Recipe) -> Column:
    band = band_by_rules(label, recipe.rules)
    return (
        band
        if recipe.label_filter is None
        else F.when(matches_pattern(label, recipe.label_filter), band)
    )
