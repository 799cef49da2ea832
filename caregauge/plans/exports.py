"""Parse report exports into rows, cells, an outline and a total line.

An export is a formatted table saved as CSV. Line 1 is the header, line 2 the overall total, and the rest
mixes headings, subtotals and detail rows. Fields are accessed by position, because the header includes the
county name and so differs in every file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.csv_text import (
    as_cell,
    cell,
    first_cell,
    line_at,
    numbered_lines,
    parse_records,
    split_fields,
)
from caregauge.functions.labels import caption, indent_depth
from caregauge.functions.numbers import parse_formatted_number, parse_margin
from caregauge.functions.row_windows import RowPredicate, ancestors, find_marker
from caregauge.operators.columns import ensure_column
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.picks import last_per_key
from caregauge.plans.recipes import RECIPES, Recipe, recipe_lookup

REPORT_KEY = ("county_id", "survey_year", "report_kind")
DOWNLOAD_ORDER = ("downloaded_at", "file_id")
TOTAL_LINE_NO = 2
HEADER_SEPARATOR = "!!"


def file_metadata_columns(exports: DataFrame) -> list[str]:
    """Return the names of all columns except ``file_text``."""
    return [name for name in exports.columns if name != "file_text"]


def filter_by_recipe_kinds(exports: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Keep exports whose report kind matches one of the recipes."""
    return exports.filter(
        F.col("report_kind").isin([recipe.kind for recipe in recipes])
    )


def layout_id() -> Column:
    """Hash the report kind, column groups and label sequence, so that files with the same layout share an ID."""
    labels = F.transform(data_lines(), lambda row: first_cell(row["line"]))
    return F.xxhash64("report_kind", header_pairs()["column_group"], labels)


def with_layout(exports: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Add the ``layout`` column if any recipe is layout-specific."""
    needs_layout = any(recipe.layout is not None for recipe in recipes)
    return ensure_column(exports, "layout", layout_id()) if needs_layout else exports


def data_lines() -> Column:
    """Return the numbered lines of ``file_text`` after the total line."""
    return numbered_lines(F.col("file_text"), skip=TOTAL_LINE_NO)


def line_fields(line_no: int) -> Column:
    """Return the fields of one physical line of ``file_text``."""
    return split_fields(line_at(F.col("file_text"), line_no))


def has_heading(heading: str) -> RowPredicate:
    """Return a predicate for lines whose label contains ``heading``. A raw-line prefilter avoids parsing most lines."""
    escaped_heading = heading.replace('"', '""')
    return lambda row: F.when(
        row["line"].contains(escaped_heading), first_cell(row["line"]).contains(heading)
    )


def get_latest_files(exports: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each report's latest download, even if it is invalid. Does not read ``file_text``."""
    return last_per_key(
        exports.select(*REPORT_KEY, *DOWNLOAD_ORDER), REPORT_KEY, DOWNLOAD_ORDER
    ).drop("downloaded_at")


def scan_exports(
    exports: DataFrame, skip: int = TOTAL_LINE_NO, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Return each non-empty line after the first ``skip``, with its position, label and raw total, count and percent."""
    fields = F.col("fields")
    exports = with_layout(exports, recipes)
    return exports.select(
        *file_metadata_columns(exports),
        F.inline(parse_records(F.col("file_text"), skip)),
    ).select(
        "file_id",
        "line_no",
        "report_kind",
        cell(fields, 1).alias("label"),
        cell(fields, recipe_lookup(recipes, lambda recipe: recipe.total_field)).alias(
            "total_text"
        ),
        cell(fields, recipe_lookup(recipes, lambda recipe: recipe.count_field)).alias(
            "count_text"
        ),
        cell(fields, recipe_lookup(recipes, lambda recipe: recipe.percent_field)).alias(
            "percent_text"
        ),
    )


def header_pairs() -> Column:
    """Parse the header's estimate and margin pairs into ``array<struct<pair_no, geography, column_group>>``."""
    estimate_headers = F.filter(line_fields(1), lambda _, index: index % 2 == 1)
    return F.transform(
        F.transform(
            estimate_headers, lambda field: F.split(as_cell(field), HEADER_SEPARATOR)
        ),
        lambda parts, index: F.struct(
            (index + 1).alias("pair_no"),
            F.get(parts, 0).alias("geography"),
            F.get(parts, 1).alias("column_group"),
        ),
    )


def tidy_cells(exports: DataFrame) -> DataFrame:
    """Unpivot to one row per estimate and margin pair, from the total line on. ``sentinel`` holds unparsable text."""
    fields = F.col("fields")
    pair_no = F.col("pair_no")
    metadata_columns = ("file_id", "report_kind", "survey_year")
    cells = (
        exports.select(*metadata_columns, "file_text", header_pairs().alias("pairs"))
        .select(
            *metadata_columns,
            "pairs",
            F.inline(numbered_lines(F.col("file_text"), skip=1)),
        )
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            *metadata_columns,
            "pairs",
            "line_no",
            "fields",
            caption(cell(fields, 1)).alias("label"),
        )
        .select("*", F.inline_outer("pairs"))
        .withColumns(
            {
                "estimate_text": cell(fields, 2 * pair_no),
                "margin_text": cell(fields, 2 * pair_no + 1),
            }
        )
        .filter(F.col("estimate_text").isNotNull() | F.col("margin_text").isNotNull())
        .withColumn("estimate", parse_formatted_number(F.col("estimate_text")))
    )
    return cells.select(
        *metadata_columns,
        "line_no",
        "pair_no",
        "geography",
        "column_group",
        "label",
        "estimate",
        parse_margin(F.col("margin_text")).alias("margin"),
        F.when(F.col("estimate").isNull(), F.col("estimate_text")).alias("sentinel"),
    )


def outline(exports: DataFrame) -> DataFrame:
    """Return every labelled line with its position in the indentation hierarchy.

    Labels such as "Under 19" recur in several sections; ``label_path`` disambiguates them. The file metadata
    columns and the raw ``line`` are preserved.
    """

    def parse_label(row: Column) -> Column:
        label = row["label"]
        return (
            row.withField("depth", indent_depth(label))
            .withField("caption", caption(label))
            .dropFields("label")
        )

    def add_hierarchy_fields(ancestor_indexes: Column, index: Column) -> Column:
        row = F.get("rows", index)
        captions = F.transform(
            F.array_append(ancestor_indexes, index),
            lambda i: F.get("rows", i)["caption"],
        )
        return (
            row.withField(
                "parent_line", F.get("rows", F.array_max(ancestor_indexes))["line_no"]
            )
            .withField("label_path", F.array_join(captions, " > "))
            .withField(
                "is_leaf",
                F.coalesce(F.get("depths", index + 1) <= row["depth"], F.lit(True)),
            )
        )

    labelled_rows = F.transform(
        data_lines(), lambda row: row.withField("label", first_cell(row["line"]))
    )
    return (
        exports.withColumn(
            "rows",
            F.transform(
                F.filter(labelled_rows, lambda row: row["label"].isNotNull()),
                parse_label,
            ),
        )
        .withColumn("depths", F.col("rows.depth"))
        .select(
            *file_metadata_columns(exports),
            F.inline(F.transform(ancestors(F.col("depths")), add_hierarchy_fields)),
        )
    )


def validate_exports(
    exports: DataFrame, counties: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Validate each file and return its ``verdict``: ``ok``, or the first failed check.

    The failures are ``empty``, ``unknown_county``, ``wrong_geography`` (the header names another county),
    ``no_section`` (the recipe's heading is missing or on the last line) and ``ragged`` (unexpected field counts).
    """
    rows = F.col("rows")

    def find_marker_line(recipe: Recipe) -> Column:
        if recipe.heading is None:
            return F.lit(None).cast("int")
        return find_marker(rows, has_heading(recipe.heading))["line_no"]

    n_fields = recipe_lookup(recipes, lambda recipe: recipe.n_fields)
    ragged_rows = F.filter(
        rows, lambda row: F.size(split_fields(row["line"])) != n_fields
    )
    file_stats = (
        with_layout(exports, recipes)
        .withColumn("rows", F.coalesce(data_lines(), F.array()))
        .select(
            "file_id",
            *REPORT_KEY,
            cell(line_fields(1), 2).alias("first_header"),
            F.size(rows).alias("n_rows"),
            F.size(ragged_rows).alias("ragged_rows"),
            recipe_lookup(recipes, find_marker_line).alias("marker_line"),
            F.array_max(rows["line_no"]).alias("last_line"),
        )
    )
    latest_files = get_latest_files(exports).withColumnRenamed(
        "file_id", "current_file_id"
    )
    expected_prefix = F.concat(
        "county_name", F.lit(", "), "state_name", F.lit(HEADER_SEPARATOR)
    )
    needs_section = F.col("report_kind").isin(
        [recipe.kind for recipe in recipes if recipe.heading]
    )
    has_section = F.col("marker_line").isNotNull() & (
        F.col("marker_line") < F.col("last_line")
    )
    verdict = (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("county_name").isNull(), "unknown_county")
        .when(
            ~F.col("first_header").startswith(expected_prefix).eqNullSafe(True),
            "wrong_geography",
        )
        .when(needs_section & ~has_section, "no_section")
        .when(F.col("ragged_rows") > 0, "ragged")
        .otherwise("ok")
    )
    return (
        join_group_aggregates(file_stats, latest_files, REPORT_KEY)
        .join(counties, "county_id", "left")
        .select(
            "file_id",
            (F.col("file_id") == F.col("current_file_id")).alias("is_current"),
            "n_rows",
            "ragged_rows",
            "marker_line",
            verdict.alias("verdict"),
        )
    )
