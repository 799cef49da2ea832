"""Builders for small input tables. Each row specifies only the columns relevant to its test."""

import csv
import io
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from caregauge.sources.tables import SCHEMAS

INDENT = "\u00a0" * 4
START_TIME = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COLUMN_DEFAULTS = {
    "county_id": 1,
    "county_name": "Ash County",
    "session_id": 1,
    "state_name": "North",
    "place_name": "Ashby",
    "category": "Heart",
    "measure_name": "Pressure",
    "value_type": "Crude",
    "data_year": 2023,
    "survey_year": 2023,
    "report_kind": "poverty",
    "file_name": "file.csv",
    "target_value": 50.0,
    "view_filter": "All",
    "view_row": 1,
    "col_index": 6,
    "sort_desc": False,
    "page_no": 1,
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def build_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in omitted columns.

    A leading id column auto-increments from 1, timestamps default to ``START_TIME``, and other columns get a
    default value or null.
    """
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    defaults = _COLUMN_DEFAULTS | {
        column: START_TIME for column in schema.names if column.endswith("_at")
    }
    id_columns = [schema.names[0]] if schema.names[0].endswith("_id") else []
    return pa.Table.from_pylist(
        [
            defaults | dict.fromkeys(id_columns, row_id) | row
            for row_id, row in enumerate(rows, 1)
        ],
        schema,
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def build_csv_text(
    lines: Sequence[Sequence[str]], quote_all: bool = False, line_end: str = "\n"
) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(lines)
    return buffer.getvalue()


def build_export_line(label: str, *estimates: str, margin: str = "±1") -> list[str]:
    """Build a line with a label and estimate/margin pairs, or a heading line if no estimates are given."""
    value_fields = [field for estimate in estimates for field in (estimate, margin)]
    return [label, *(value_fields or [""] * 6)]


def build_export_header(
    *column_groups: str, geography: str = "Ash County, North"
) -> list[str]:
    return [
        "Label",
        *(
            f"{geography}!!{group}!!{suffix}"
            for group in column_groups
            for suffix in ("Estimate", "Margin")
        ),
    ]


def build_export_text(
    *rows: Sequence[str], total: Sequence[str] = ("1,000", "200", "20.0%")
) -> str:
    """Build a seven-field CSV export from ``(label, total, count, percent)`` or ``(heading,)`` rows."""
    leading_lines = [
        build_export_header("Everyone", "Affected", "Share affected"),
        build_export_line("Everyone", *total),
    ]
    return build_csv_text(leading_lines + [build_export_line(*row) for row in rows])


def write_export_folder(folder: Path, exports: Sequence[Row]) -> None:
    """Write ``report_files`` rows as partitioned CSV files, setting each modification time to ``downloaded_at``."""
    for export in exports:
        partition_dirs = (
            f"{column}={export[column]}"
            for column in ("county_id", "survey_year", "report_kind", "file_id")
        )
        path = folder.joinpath(*partition_dirs, export.file_name)
        path.parent.mkdir(parents=True)
        path.write_bytes((export.file_text or "").encode())
        os.utime(path, (export.downloaded_at.timestamp(),) * 2)
