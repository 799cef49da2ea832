"""Extract age bands from other portals' exports, whose columns, labels and row order match no recipe.

Columns are inferred from their arithmetic relationships, and age rows from their captions. The standard exports resolve
the remaining ambiguity: whether a count refers to the affected population, such as the uninsured, or its complement.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.ages import NO_UPPER_AGE, age_span
from caregauge.functions.csv_text import as_cell, cell, parse_records
from caregauge.functions.labels import caption
from caregauge.functions.numbers import (
    PERCENT_ROUNDING_TOLERANCE,
    parse_formatted_number,
)
from caregauge.operators.columns import with_pushdown_barrier
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.picks import last_per_key
from caregauge.plans.exports import (
    HEADER_SEPARATOR,
    REPORT_KEY,
    TOTAL_LINE_NO,
    line_fields,
)
from caregauge.plans.headlines import headline_rates
from caregauge.plans.recipes import BANDS, KINDS
from caregauge.sources.folders import materialize

# Allowed lower and upper age bounds for each band. Reports may classify 18-year-olds as either children or adults.
_BAND_AGE_BOUNDS = dict(
    zip(
        BANDS,
        [((0,), (17, 18)), ((18, 19), (34,)), ((35,), (64,)), ((65,), (NO_UPPER_AGE,))],
    )
)
_FILE_COLUMNS = ("file_id", *REPORT_KEY)


class PortalParseResult(NamedTuple):
    """The result of parsing portal exports.

    Attributes:
        bands: The total, count and pooled percent of each band that a file covers without gaps or overlaps, from its
            age section with the largest population. ``adds_up`` indicates whether the bands sum to the file's reported
            total. If they do not, rows are missing or the age breakdown covers only a subgroup.
        verdicts: One row per file with ``n_bands`` and a ``verdict``: ``ok`` if its bands add up, ``partial`` if not,
            or the reason it has no bands: ``no_data``, ``no_age_rows``, ``unknown_columns`` or ``no_whole_band``.
    """

    bands: DataFrame
    verdicts: DataFrame


def parse_portal_exports(
    portal_exports: DataFrame, standard_exports: DataFrame
) -> PortalParseResult:
    """Parse portal exports into age bands and report a failure reason for unusable files. Each file is parsed once."""
    files = materialize(_read(portal_exports))
    files = join_group_aggregates(
        files,
        _infer_columns_by_header(files, standard_exports),
        ["report_kind", "header"],
        "left",
    )
    bands = materialize(_extract_bands(files))
    file_stats = bands.groupBy("file_id").agg(
        F.count("*").alias("n_bands"), F.every("adds_up").alias("adds_up")
    )
    verdict = (
        F.when(F.col("adds_up"), "ok")
        .when(F.col("n_bands") > 0, "partial")
        .when(F.array_max("printed").isNull(), "no_data")
        .when(F.get("age_rows", 0).isNull(), "no_age_rows")
        .when(F.col("count_at").isNull(), "unknown_columns")
        .otherwise("no_whole_band")
    )
    verdicts = files.join(file_stats, "file_id", "left").withColumn("verdict", verdict)
    return PortalParseResult(
        bands,
        verdicts.select(
            *_FILE_COLUMNS, F.zeroifnull("n_bands").alias("n_bands"), "verdict"
        ),
    )


def _extract_bands(files: DataFrame) -> DataFrame:
    age_rows = files.select(
        *_FILE_COLUMNS, "printed", "total_at", "count_at", F.inline("age_rows")
    ).select(
        *_FILE_COLUMNS,
        "section",
        "span",
        F.get("printed", "total_at").alias("printed_total"),
        F.get("numbers", "total_at").alias("total"),
        F.get("numbers", "count_at").alias("count"),
    )
    # Each file has few rows, so the band aggregation and both windows can share one shuffle on file_id.
    bands = _fully_covered_bands(
        age_rows.dropna(subset=["total", "count"]).repartition("file_id")
    )
    population = F.col("people")
    section_order = F.struct("people", "section")
    return (
        bands.withColumn(
            "people", F.sum("band_total").over(Window.partitionBy("file_id", "section"))
        )
        .withColumn(
            "is_fullest",
            section_order == F.max(section_order).over(Window.partitionBy("file_id")),
        )
        .filter("is_fullest")
        .select(
            *_FILE_COLUMNS,
            "band",
            "band_total",
            "band_count",
            F.try_divide(100 * F.col("band_count"), "band_total").alias("band_percent"),
            population.eqNullSafe(F.col("printed_total")).alias("adds_up"),
        )
    )


def _numbers(fields: Column) -> Column:
    return F.transform(F.transform(fields, as_cell), parse_formatted_number)


def _read(exports: DataFrame) -> DataFrame:
    """Parse each file into a ``header`` hash, its total line values (``printed``) and its ``age_rows`` by section."""

    def is_heading(row: Column) -> Column:
        return F.forall(
            F.slice(row["fields"], 2, F.size(row["fields"])),
            lambda field: as_cell(field).isNull(),
        )

    def to_age_row(row: Column) -> Column:
        section = F.size(F.filter("headings", lambda line_no: line_no < row["line_no"]))
        return F.struct(
            section.alias("section"),
            row["span"].alias("span"),
            _numbers(row["fields"]).alias("numbers"),
        )

    with_captions = F.transform(
        "lines", lambda row: row.withField("caption", caption(cell(row["fields"], 1)))
    )
    with_spans = F.transform(
        with_captions, lambda row: row.withField("span", age_span(row["caption"]))
    )
    header_labels = F.transform(
        line_fields(1),
        lambda field: F.substring_index(as_cell(field), HEADER_SEPARATOR, -2),
    )
    parsed = with_pushdown_barrier(
        exports, lines=parse_records(F.col("file_text"), TOTAL_LINE_NO)
    )
    return with_pushdown_barrier(
        parsed, headings=F.filter("lines", is_heading)["line_no"]
    ).select(
        *_FILE_COLUMNS,
        F.xxhash64(header_labels).alias("header"),
        _numbers(line_fields(TOTAL_LINE_NO)).alias("printed"),
        F.transform(
            F.filter(with_spans, lambda row: row["span"].isNotNull()), to_age_row
        ).alias("age_rows"),
    )


def _infer_columns_by_header(
    files: DataFrame, standard_exports: DataFrame
) -> DataFrame:
    """Infer the total and count column indexes for each header by a weighted vote of the files that share it.

    The total is the largest value in the total line. A candidate count is a value whose percentage of the total also
    appears in that line. Its weight increases the closer that percentage is to the rate in the matching standard
    report or, if there is none, the mean rate for the report kind.
    """
    rates = headline_rates(standard_exports).withColumnsRenamed(
        {f"{kind}_percent": kind for kind in KINDS}
    )
    reference_rates = materialize(
        rates.unpivot(["county_id", "survey_year"], list(KINDS), "report_kind", "known")
    )
    mean_rates = reference_rates.groupBy("report_kind").agg(
        F.round(F.avg("known"), 1).alias("usual")
    )
    total = F.array_max("printed")
    share = F.col("share")
    candidates = files.select(
        *REPORT_KEY,
        "header",
        "printed",
        F.posexplode("printed").alias("count_at", "count"),
    )
    candidates = candidates.withColumn(
        "share", F.try_divide(100 * F.col("count"), total)
    )
    other_values = F.filter("printed", lambda _, i: i != F.col("count_at"))
    candidates = candidates.filter(
        (share < 100)
        & F.exists(
            other_values, lambda x: F.abs(x - share) <= PERCENT_ROUNDING_TOLERANCE
        )
    )
    candidates = join_group_aggregates(
        join_group_aggregates(candidates, reference_rates, REPORT_KEY, "left"),
        mean_rates,
        ["report_kind"],
    )
    vote_weight = F.ceil(100 / (0.1 + F.abs(share - F.coalesce("known", "usual"))))
    total_index = (F.array_position("printed", total) - 1).cast("int").alias("total_at")
    vote_totals = candidates.groupBy(
        "report_kind", "header", total_index, "count_at"
    ).agg(F.sum(vote_weight).alias("votes"))
    return materialize(
        last_per_key(vote_totals.dropna(), ["report_kind", "header"], ["votes"])
    )


def _fully_covered_bands(age_rows: DataFrame) -> DataFrame:
    """Aggregate the bands that each section covers without gaps or overlaps. A subtotal supersedes its detail rows."""
    band, span = F.col("band"), F.col("span")
    band_matches = (
        F.when(
            (span["low"] >= min(lower_bounds)) & (span["high"] <= max(upper_bounds)),
            name,
        )
        for name, (lower_bounds, upper_bounds) in _BAND_AGE_BOUNDS.items()
    )
    # Sort by lower bound ascending, then upper bound descending, so each range precedes the ranges it contains.
    sortable_row = F.struct(
        span["low"].alias("low"),
        -span["high"],
        span["high"].alias("high"),
        "total",
        "count",
    )
    bands = age_rows.withColumn("band", F.coalesce(*band_matches)).dropna(subset="band")
    bands = bands.groupBy(*_FILE_COLUMNS, "printed_total", "section", band).agg(
        F.sort_array(F.collect_list(sortable_row)).alias("rows")
    )

    def add_if_contiguous(acc: Column, row: Column) -> Column:
        sums = ((acc[name] + row[name]).alias(name) for name in ("total", "count"))
        return F.when(
            row["low"] == acc["high"] + 1, F.struct(row["high"].alias("high"), *sums)
        ).otherwise(acc)

    min_age = F.col("rows")[0]["low"]
    initial_acc = F.struct(
        (min_age - 1).alias("high"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("count"),
    )
    coverage_checks = (
        F.when(
            band == name,
            min_age.isin(*lower_bounds) & F.col("sums.high").isin(*upper_bounds),
        )
        for name, (lower_bounds, upper_bounds) in _BAND_AGE_BOUNDS.items()
    )
    covered = bands.withColumn(
        "sums", F.aggregate("rows", initial_acc, add_if_contiguous)
    ).filter(F.coalesce(*coverage_checks))
    return covered.withColumns(
        {"band_total": F.col("sums.total"), "band_count": F.col("sums.count")}
    )
