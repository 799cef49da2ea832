"""Parse CSV files whose headers list the same columns in different orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.csv_text import (
    cell,
    header_names,
    numbered_lines,
    split_fields,
)
from caregauge.operators.columns import with_pushdown_barrier


def parse_by_header(
    files: DataFrame, header_mapping: Mapping[str, str], keep_bare_files: bool = False
) -> DataFrame:
    """Parse ``file_text`` into one row per data line, with a string column per ``{header: column}`` entry.

    The other columns of ``files`` are kept. Adds ``line_no``, the raw ``line``, ``fits_header`` (whether the field
    count matches the header) and ``absent`` (the columns missing from the header). Header positions are resolved
    once per file. With ``keep_bare_files``, a file without data lines yields one row with a null ``line_no``.
    """
    file_columns = [name for name in files.columns if name != "file_text"]
    header = F.col("header")
    positions = {
        name: F.array_position(header, header_name).cast("int")
        for header_name, name in header_mapping.items()
    }
    explode_lines = F.inline_outer if keep_bare_files else F.inline
    lines = (
        with_pushdown_barrier(
            files, header=F.coalesce(header_names(F.col("file_text")), F.array())
        )
        .select(
            *files.columns,
            F.size(header).alias("n_fields"),
            F.struct(
                *(position.alias(name) for name, position in positions.items())
            ).alias("positions"),
            F.array_compact(
                F.array(*(F.when(pos == 0, name) for name, pos in positions.items()))
            ).alias("absent"),
        )
        .select(
            *file_columns,
            "n_fields",
            "positions",
            "absent",
            explode_lines(numbered_lines(F.col("file_text"), 1)),
        )
        .withColumn("fields", split_fields(F.col("line")))
    )
    field_values = {
        name: cell(F.col("fields"), F.col("positions")[name]) for name in positions
    }
    parsed = with_pushdown_barrier(
        lines, fits_header=F.size("fields") == F.col("n_fields"), **field_values
    )
    return parsed.drop("n_fields", "positions", "fields")
