"""Identify survey downloads in a flat folder: year and kind come from the file name, and county from the header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.csv_text import cell
from caregauge.operators.joins import join_group_aggregates
from caregauge.plans.bands import extract_file_bands
from caregauge.plans.exports import (
    DOWNLOAD_ORDER,
    HEADER_SEPARATOR,
    REPORT_KEY,
    get_latest_files,
    line_fields,
)
from caregauge.plans.recipes import KINDS, RECIPES, Recipe


@dataclass(frozen=True)
class FileNamePattern:
    """A regular expression whose first match in a file name captures the survey year and the report kind."""

    pattern: str = rf"survey([0-9]{{4}})\.({'|'.join(KINDS)})"
    year_group: int = 1
    kind_group: int = 2


def extract_download_bands(
    downloads: DataFrame,
    counties: DataFrame,
    name_pattern: FileNamePattern = FileNamePattern(),
    recipes: Sequence[Recipe] = RECIPES,
) -> DataFrame:
    """Return every band of every download, with the county, year and kind where known, and the file's ``fault``.

    The faults, in order of precedence, are ``bad_name``, ``no_header`` and ``unknown_county``; a name shared by two
    counties also counts as unknown. Bands are extracted before the county join to avoid shuffling the file text.
    """
    year, kind = (
        F.regexp_extract("file_name", name_pattern.pattern, n)
        for n in (name_pattern.year_group, name_pattern.kind_group)
    )
    header = cell(line_fields(1), 2)
    with_metadata = downloads.select(
        *DOWNLOAD_ORDER,
        year.try_cast("int").alias("survey_year"),
        F.nullif(kind, F.lit("")).alias("report_kind"),
        F.when(
            header.contains(HEADER_SEPARATOR),
            F.substring_index(header, HEADER_SEPARATOR, 1),
        ).alias("geography"),
        "file_text",
    )
    by_geography = counties.groupBy(
        F.concat_ws(", ", "county_name", "state_name").alias("geography")
    )
    county_lookup = by_geography.agg(
        F.when(F.count("*") == 1, F.min("county_id")).alias("county_id")
    )
    fault = (
        F.when(F.col("survey_year").isNull(), "bad_name")
        .when(F.col("geography").isNull(), "no_header")
        .when(F.col("county_id").isNull(), "unknown_county")
    )
    bands = join_group_aggregates(
        extract_file_bands(with_metadata, recipes, every_band=True),
        county_lookup,
        ["geography"],
        "left",
    )
    return bands.withColumn("fault", fault).drop("geography")


def classify_downloads(bands: DataFrame) -> DataFrame:
    """Label each :func:`extract_download_bands` file with its fault, ``current`` or ``superseded``, and count bands used."""
    files = bands.groupBy(*REPORT_KEY, *DOWNLOAD_ORDER, "fault").agg(
        F.count("line_no").cast("int").alias("n_bands")
    )
    latest_files = get_latest_files(bands.filter(F.col("fault").isNull())).select(
        "file_id", F.lit("current").alias("standing")
    )
    return files.join(latest_files, "file_id", "left").select(
        "file_id",
        *REPORT_KEY,
        F.coalesce("fault", "standing", F.lit("superseded")).alias("verdict"),
        F.when(F.col("standing").isNotNull(), F.col("n_bands"))
        .otherwise(0)
        .alias("n_bands"),
    )
