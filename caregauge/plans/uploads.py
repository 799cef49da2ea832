"""Parsing and validation of KPI sheets uploaded by staff as CSV. Columns and their order vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.csv_text import as_cell, header_names, parse_records
from caregauge.functions.numbers import parse_number
from caregauge.operators.headed_files import parse_by_header
from caregauge.operators.joins import join_all
from caregauge.operators.ordered import with_running_columns, last_non_null_before
from caregauge.operators.picks import first_per_key, last_per_key
from caregauge.plans.sheets import (
    GOAL_KEY,
    GOAL_NAME_COLUMNS,
    NUMBER_COLUMNS,
    SCORED_COLUMNS,
    SHEET_COLUMNS,
)
from caregauge.sources.folders import materialize

# Maps the headers of an uploaded sheet to internal column names.
SHEET_HEADERS = {
    "Disparity": "category",
    "Measure": "measure_name",
    "Local Avg": "local_avg",
    "State Avg": "state_avg",
    "National Avg": "national_avg",
    "Target": "target_value",
    "Progress (%)": "progress",
}
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Parse each data line and add a ``verdict``: ``ok`` with the parsed values, or an error code with ``raw_line``.

    The error codes are ``no_data`` (one row for a file without data lines), ``missing_column`` (the file has no
    category or target column) and ``field_count``. A missing measure column defaults to the category, and a
    missing progress column defaults to 0. Non-numeric text in a numeric column becomes null.
    """

    def is_column_missing(name: str) -> Column:
        return F.array_contains("absent", name)

    verdict = (
        F.when(F.col("line_no").isNull(), "no_data")
        .when(
            is_column_missing("category") | is_column_missing("target_value"),
            "missing_column",
        )
        .when(~F.col("fits_header"), "field_count")
        .otherwise("ok")
    )
    values = {
        name: parse_number(F.col(name)) if name in NUMBER_COLUMNS else F.col(name)
        for name in SHEET_COLUMNS
    }
    for name, default in {
        "measure_name": F.col("category"),
        "progress": F.lit(0.0),
    }.items():
        values[name] = F.when(is_column_missing(name), default).otherwise(values[name])
    is_valid = F.col("verdict") == "ok"
    return (
        parse_by_header(uploads, SHEET_HEADERS, keep_bare_files=True)
        .withColumn("verdict", verdict)
        .select(
            "upload_id",
            "line_no",
            "county_id",
            *(F.when(is_valid, value).alias(name) for name, value in values.items()),
            "uploaded_at",
            "verdict",
            F.when(~is_valid, F.col("line")).alias("raw_line"),
        )
    )


def get_valid_upload_rows(uploads: DataFrame) -> DataFrame:
    """Return the rows of :func:`upload_lines` whose verdict is ``ok``."""
    return (
        upload_lines(uploads)
        .filter(F.col("verdict") == "ok")
        .drop("verdict", "raw_line")
    )


def get_latest_goals(uploads: DataFrame) -> DataFrame:
    """Return the named goals from each county's latest upload with valid rows, keeping the last of any duplicates."""
    valid_rows = materialize(get_valid_upload_rows(uploads))
    latest_uploads = last_per_key(
        valid_rows.select("county_id", *UPLOAD_ORDER), ["county_id"], UPLOAD_ORDER
    )
    named_goals = valid_rows.join(latest_uploads, "upload_id", "semi").dropna(
        subset=list(GOAL_NAME_COLUMNS)
    )
    return last_per_key(named_goals, GOAL_KEY, ["line_no"]).select(
        *GOAL_KEY, *NUMBER_COLUMNS, "upload_id", "line_no"
    )


def diff_upload_versions(uploads: DataFrame) -> DataFrame:
    """Return the goals ``added``, ``removed`` or ``changed`` between a county's consecutive uploads with valid rows.

    Goals are matched by name with a null-safe join. For duplicate goals, the first line is kept.
    """
    valid_rows = materialize(
        get_valid_upload_rows(uploads).select(
            *UPLOAD_ORDER, "line_no", *GOAL_KEY, *SCORED_COLUMNS
        )
    )
    versions = valid_rows.select("county_id", *UPLOAD_ORDER).distinct()
    version_pairs = with_running_columns(
        versions,
        ["county_id"],
        UPLOAD_ORDER,
        previous_upload_id=last_non_null_before(F.col("upload_id")),
    )
    pair_key = ["upload_id", "previous_upload_id", "county_id"]
    version_pairs = version_pairs.filter(
        F.col("previous_upload_id").isNotNull()
    ).select(*pair_key)
    goals = first_per_key(
        valid_rows.select(
            F.col("upload_id").alias("source"),
            *GOAL_NAME_COLUMNS,
            "line_no",
            *SCORED_COLUMNS,
        ),
        ["source", *GOAL_NAME_COLUMNS],
        ["line_no"],
    )

    def build_join_side(upload_column: str, struct_name: str) -> DataFrame:
        upload_goals = version_pairs.join(
            goals, F.col(upload_column) == F.col("source")
        )
        return upload_goals.select(
            *pair_key, *GOAL_NAME_COLUMNS, F.struct(*SCORED_COLUMNS).alias(struct_name)
        )

    old, new = F.col("old"), F.col("new")
    join_sides = [
        build_join_side("previous_upload_id", "old"),
        build_join_side("upload_id", "new"),
    ]
    return (
        join_all(join_sides, [*pair_key, *GOAL_NAME_COLUMNS], "full", null_safe=True)
        .filter(~old.eqNullSafe(new))
        .select(
            *pair_key,
            *GOAL_NAME_COLUMNS,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old["target_value"].alias("old_target"),
            new["target_value"].alias("new_target"),
            old["progress"].alias("old_progress"),
            new["progress"].alias("new_progress"),
        )
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer each file's column types as ``double``, ``string`` or ``empty``, to help find text in numeric columns."""
    text, header = F.col("file_text"), F.col("header")
    records = F.filter(
        parse_records(text, skip=1)["fields"],
        lambda fields: F.size(fields) == F.size(header),
    )
    values = F.array_compact(
        F.transform("data", lambda fields: as_cell(F.get(fields, F.col("index"))))
    )
    inferred_type = (
        F.when(F.size("values") == 0, "empty")
        .when(
            F.forall("values", lambda value: parse_number(value).isNotNull()), "double"
        )
        .otherwise("string")
    )
    return (
        uploads.filter(text != "")
        .withColumn("header", header_names(text))
        .withColumn("data", records)
        .select(
            "upload_id",
            "data",
            F.posexplode_outer(header).alias("index", "column_name"),
        )
        .withColumn("values", values)
        .select(
            "upload_id",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            F.size("values").alias("n_values"),
            (F.size("data") - F.size("values")).alias("n_missing"),
        )
    )
