"""Propose recipes for export layouts that the current recipes parse incorrectly.

A layout is a unique combination of report kind, header text and label sequence. A recipe fits a layout if, in
any of its files, the recipe finds all bands and they sum to the reported total. Layouts that fit are used to
infer each kind's typical heading and column names, and the age range of each band. Each layout is analyzed
using one example file, and its proposal is then validated against the layout's other files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from caregauge.functions.ages import age_span
from caregauge.functions.csv_text import (
    as_cell,
    cell,
    first_cell,
    parse_records,
    split_fields,
)
from caregauge.functions.labels import caption, jaccard_similarity, word_set
from caregauge.functions.numbers import (
    PERCENT_ROUNDING_TOLERANCE,
    parse_formatted_number,
)
from caregauge.functions.row_windows import rows_after_marker
from caregauge.operators.picks import first_per_key, last_per_key
from caregauge.plans.bands import extract_band_lines, reconcile_totals
from caregauge.plans.exports import (
    TOTAL_LINE_NO,
    data_lines,
    header_pairs,
    layout_id,
    line_fields,
)
from caregauge.plans.recipes import BANDS, RECIPES, Recipe, recipe_lookup
from caregauge.sources.folders import materialize


def propose_recipes(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Return one row per misparsed layout and proposed ``band``; a layout without age rows gets one null-band row.

    ``coverage`` is the sum of the proposed rows as a fraction of the example file's reported total, and
    ``present_coverage`` is the same ratio for the current recipe. ``finding`` is ``repairs`` if the proposal matches
    the total, ``improves`` if it is closer than the current recipe, or ``no_gain`` if age rows are missing or duplicated.
    ``n_confirmed`` counts the layout's other files in which the proposed rows sum to the reported total.
    """
    layout_columns = {"layout": layout_id(), "n_rows": F.size(data_lines())}
    files = materialize(
        reconcile_totals(exports, recipes, every_file=True, **layout_columns)
    )
    layouts = materialize(_summarize_layouts(exports, files))
    age_rows = materialize(_extract_age_rows(layouts))
    matched = layouts.filter("fits")
    unmatched = layouts.filter(~F.col("fits"))
    reference_rows = materialize(
        extract_band_lines(matched, recipes).join(
            age_rows.drop("fields"), ["file_id", "line_no"]
        )
    )

    columns = materialize(
        _propose_columns(unmatched, _most_common_columns(matched, recipes))
    )
    candidates = _with_bands(columns.join(age_rows, "file_id"), reference_rows)
    sections = _select_best_sections(
        candidates,
        _mode_per_kind(reference_rows, "heading").toDF("report_kind", "usual_heading"),
    )
    proposed_error, current_error = (
        F.abs(F.col(name) - 1) for name in ("coverage", "present_coverage")
    )
    finding = (
        F.when(proposed_error == 0, "repairs")
        .when(proposed_error < current_error, "improves")
        .otherwise("no_gain")
    )
    proposals = columns.join(_build_band_rules(sections), "file_id", "left").select(
        "report_kind",
        "layout",
        F.col("file_id").alias("example_file_id"),
        "n_files",
        "heading",
        "head_rows",
        "n_fields",
        "total_field",
        "count_field",
        "percent_field",
        "band",
        "pattern",
        "coverage",
        "present_coverage",
        finding.alias("finding"),
    )
    proposals = materialize(proposals)
    return proposals.join(
        _count_confirmations(proposals, exports, files), "layout", "left"
    ).fillna({"n_confirmed": 0})


def proposal_to_recipe(proposal: Sequence[Row]) -> Recipe:
    """Build a recipe from one layout's :func:`propose_recipes` rows, for use alongside the general recipes."""
    first_row = proposal[0]
    if first_row.band is None or first_row.count_field is None:
        raise ValueError(
            f"no age rows or no columns were found in file {first_row.example_file_id}"
        )
    recipe_fields = (
        "n_fields",
        "total_field",
        "count_field",
        "percent_field",
        "heading",
        "head_rows",
        "layout",
    )
    rules = {row.band: row.pattern for row in proposal}
    return Recipe(
        first_row.report_kind,
        rules,
        **{name: first_row[name] for name in recipe_fields},
    )


def _count_confirmations(
    proposals: DataFrame, exports: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute ``n_confirmed`` per layout. Proposals are joined in as data, so all are validated in a single pass."""
    group_columns = ("layout", "example_file_id", "heading", "head_rows", "count_field")
    layout_rules = proposals.dropna(subset=["pattern", "count_field"]).groupBy(
        *group_columns
    )
    layout_rules = layout_rules.agg(
        F.array_join(F.collect_list("pattern"), "|").alias("pattern")
    )
    holdout_files = materialize(
        files.select("file_id", "layout")
        .join(layout_rules, "layout")
        .filter("file_id != example_file_id")
    )

    def parse_count(fields: Column) -> Column:
        return parse_formatted_number(cell(fields, F.col("count_field")))

    section = rows_after_marker(
        F.col("rows"), lambda row: first_cell(row["line"]).contains(F.col("heading"))
    )
    window = F.slice(
        F.when(F.col("heading").isNull(), F.col("rows")).otherwise(section),
        1,
        F.col("head_rows"),
    )
    matched_rows = F.filter(
        window, lambda row: F.regexp_like(first_cell(row["line"]), "pattern")
    )
    counts = F.transform(
        F.transform(matched_rows, lambda row: split_fields(row["line"])), parse_count
    )
    band_sum = F.aggregate(F.array_compact(counts), F.lit(0.0), lambda acc, x: acc + x)
    holdout_exports = (
        exports.select("file_id", "file_text")
        .join(holdout_files, "file_id")
        .withColumn("rows", data_lines())
    )
    results = holdout_exports.select(
        "layout", (band_sum == parse_count(line_fields(TOTAL_LINE_NO))).alias("adds_up")
    )
    return results.groupBy("layout").agg(F.count_if("adds_up").alias("n_confirmed"))


def _summarize_layouts(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Return one example file per layout, with ``n_files`` and whether the recipe ``fits``."""
    fits = (F.col("finding") == "equal") & (F.col("n_bands") == len(BANDS))
    coverage = F.zeroifnull(F.try_divide("band_sum", "printed_count"))
    examples = (
        files.groupBy("layout")
        .agg(
            F.min("file_id").alias("file_id"),
            F.count("*").alias("n_files"),
            (F.count_if(fits) > 0).alias("fits"),
            F.min_by(coverage, "file_id").alias("present_coverage"),
            F.max("n_rows").alias("n_rows"),
        )
        .filter(F.col("n_rows") > 0)
        .drop("n_rows")
    )
    return exports.select("file_id", "report_kind", "file_text").join(
        materialize(examples), "file_id"
    )


def _extract_age_rows(layouts: DataFrame) -> DataFrame:
    """Return rows whose caption is an age range, with the nearest preceding heading and the row offset from it."""
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    is_heading = F.forall(
        F.slice("fields", 2, F.size("fields")), lambda field: as_cell(field).isNull()
    )
    heading = F.when(
        is_heading & F.col("caption").isNotNull(), F.struct("caption", "row_no")
    )
    return (
        layouts.select(
            "file_id", F.inline(parse_records(F.col("file_text"), TOTAL_LINE_NO))
        )
        .withColumns(
            {
                "caption": caption(cell(F.col("fields"), 1)),
                "row_no": F.row_number().over(file_window),
            }
        )
        .withColumn("above", F.last(heading, ignorenulls=True).over(file_window))
        .select(
            "file_id",
            "line_no",
            "fields",
            "caption",
            age_span(F.col("caption")).alias("span"),
            F.col("above.caption").alias("heading"),
            (F.col("row_no") - F.coalesce("above.row_no", F.lit(0))).alias(
                "rows_below_heading"
            ),
        )
        .filter(F.col("span").isNotNull())
    )


def _mode_per_kind(df: DataFrame, *columns: str) -> DataFrame:
    """Return the most frequent values of ``columns`` for each report kind, weighted by file count."""
    frequencies = df.groupBy("report_kind", *columns).agg(
        F.sum("n_files").alias("votes")
    )
    return last_per_key(frequencies, ["report_kind"], ["votes"]).drop("votes")


def _most_common_columns(
    matched_layouts: DataFrame, recipes: Sequence[Recipe]
) -> DataFrame:
    column_groups = header_pairs()["column_group"]
    with_column_names = matched_layouts.withColumns(
        {
            "usual_count": F.try_element_at(
                column_groups,
                recipe_lookup(recipes, lambda recipe: recipe.count_field // 2),
            ),
            "usual_percent": F.try_element_at(
                column_groups,
                recipe_lookup(recipes, lambda recipe: recipe.percent_field // 2),
            ),
        }
    )
    return _mode_per_kind(with_column_names, "usual_count", "usual_percent")


def _propose_columns(
    unmatched_layouts: DataFrame, common_columns: DataFrame
) -> DataFrame:
    """Infer the total, count and percent field positions from the total line.

    The total is the largest non-percent value. The count and percent are the pair consistent with that total;
    if several pairs qualify, the one whose headers are most similar to the most common headers is chosen.
    """

    def parse_figure(pair: Column) -> Column:
        """Parse one total-line value. ``leftness`` is the negated field number, so the leftmost field wins ties."""
        text = cell(F.col("total_line"), 2 * pair["pair_no"])
        return F.struct(
            parse_formatted_number(text).alias("value"),
            (-2 * pair["pair_no"]).alias("leftness"),
            text.contains("%").alias("is_percent"),
            word_set(F.coalesce(pair["column_group"], F.lit(""))).alias("words"),
        )

    def score_pair(count: Column, percent: Column) -> Column:
        error = F.abs(
            F.try_divide(100 * count["value"], F.col("total.value")) - percent["value"]
        )
        similarity = jaccard_similarity(
            count["words"], word_set(F.col("usual_count"))
        ) + jaccard_similarity(percent["words"], word_set(F.col("usual_percent")))
        return F.struct(
            error <= PERCENT_ROUNDING_TOLERANCE,
            similarity,
            count.alias("count"),
            percent.alias("percent"),
        )

    counts = F.filter("printed", lambda figure: ~figure["is_percent"])
    percents = F.filter("printed", lambda figure: figure["is_percent"])
    scored_pairs = F.transform(
        counts,
        lambda count: F.transform(percents, lambda percent: score_pair(count, percent)),
    )
    return (
        unmatched_layouts.join(common_columns, "report_kind", "left")
        .withColumn("total_line", line_fields(TOTAL_LINE_NO))
        .withColumn("printed", F.transform(header_pairs(), parse_figure))
        .withColumn("total", F.array_max(counts))
        .withColumn("best", F.array_max(F.flatten(scored_pairs)))
        .select(
            "file_id",
            "report_kind",
            "layout",
            "n_files",
            "present_coverage",
            F.size("total_line").alias("n_fields"),
            (-F.col("total.leftness")).alias("total_field"),
            (-F.col("best.count.leftness")).alias("count_field"),
            (-F.col("best.percent.leftness")).alias("percent_field"),
            F.col("best.count.value").alias("printed_count"),
        )
    )


def _with_bands(age_rows: DataFrame, reference_rows: DataFrame) -> DataFrame:
    """Keep rows whose age range is within an inferred band, and flag exact ranges that recipes already use."""
    band_ranges = reference_rows.groupBy("report_kind", "band").agg(
        F.min("span.low").alias("low"), F.max("span.high").alias("high")
    )
    known_spans = reference_rows.select(
        "report_kind", "span", F.lit(True).alias("is_familiar")
    ).distinct()
    return (
        age_rows.join(band_ranges, "report_kind")
        .filter(
            (F.col("span.low") >= F.col("low")) & (F.col("span.high") <= F.col("high"))
        )
        .join(known_spans, ["report_kind", "span"], "left")
    )


def _select_best_sections(
    candidates: DataFrame, common_headings: DataFrame
) -> DataFrame:
    """For each file, select the section whose non-overlapping age rows sum closest to the reported total.

    Overlaps are resolved by preferring an age range that recipes already use, and then the wider range.
    """
    span = F.col("span")
    priority = F.struct("is_familiar", span["high"] - span["low"], span).alias(
        "priority"
    )
    row_struct = F.struct(
        priority,
        "span",
        "band",
        "caption",
        "rows_below_heading",
        F.coalesce(
            parse_formatted_number(cell(F.col("fields"), F.col("count_field"))),
            F.lit(0.0),
        ).alias("count"),
    )

    def supersedes(left: Column, right: Column) -> Column:
        overlaps = (left["span"]["low"] <= right["span"]["high"]) & (
            right["span"]["low"] <= left["span"]["high"]
        )
        return overlaps & (left["priority"] > right["priority"])

    non_overlapping_rows = F.filter(
        "rows", lambda row: ~F.exists("rivals", lambda other: supersedes(other, row))
    )
    section_total = F.aggregate("rows.count", F.lit(0.0), lambda acc, x: acc + x)
    sections = (
        candidates.groupBy("file_id", "report_kind", "printed_count", "heading")
        .agg(
            F.collect_list(row_struct).alias("rows"),
            F.collect_set(F.struct(priority, span)).alias("rivals"),
        )
        .join(common_headings, "report_kind", "left")
        .withColumn("rows", non_overlapping_rows)
        .withColumn("coverage", F.try_divide(section_total, F.col("printed_count")))
        .withColumn("miss", F.abs(F.col("coverage") - 1))
        .withColumn(
            "unlikeness",
            1
            - jaccard_similarity(
                word_set(F.col("heading")), word_set(F.col("usual_heading"))
            ),
        )
    )
    return first_per_key(sections, ["file_id"], ["miss", "unlikeness", "heading"])


def _build_band_rules(sections: DataFrame) -> DataFrame:
    """Build a regex for each band that matches exactly the selected captions at any indentation."""
    escaped = F.regexp_replace("caption", r"[.^$*+?()\[\]{}|\\]", r"\\$0")
    alternatives = F.array_join(F.sort_array(F.collect_set(escaped)), "|")
    return (
        sections.withColumn("head_rows", F.array_max("rows.rows_below_heading"))
        .select("file_id", "heading", "head_rows", "coverage", F.inline("rows"))
        .groupBy("file_id", "heading", "head_rows", "coverage", "band")
        .agg(F.concat(F.lit(r"^\h*(?:"), alternatives, F.lit(")$")).alias("pattern"))
    )
