"""Parse lines and cells from small CSV files stored whole in a string column.

Spark's CSV reader does not expose line numbers, cannot skip leading lines and applies one header to
all files. Exports and uploads need line numbers, line skipping and per-file headers, so they are parsed
with column expressions instead. Each file is parsed within its own row, so no shuffle is needed.
Multiline fields are not supported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregauge.functions.numbers import MISSING

BYTE_ORDER_MARK = "\ufeff"

# Match a comma and the following field. For a quoted field, group 1 includes the opening quote but not the closing one.
_QUOTED_TEXT = r'[^"]*(?:""[^"]*)*+'
_FIELD_PATTERN = f',("{_QUOTED_TEXT}|[^,]*)'


def numbered_lines(text: Column, skip: int) -> Column:
    """Return the non-empty lines after the first ``skip`` as ``array<struct<line_no, line>>``, with 1-based line numbers."""
    if skip == 0:
        text = _strip_byte_order_mark(text)
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(
            (index + 1).alias("line_no"), _strip_carriage_return(line).alias("line")
        ),
    )
    return F.filter(lines, lambda row: (row["line_no"] > skip) & (row["line"] != ""))


def parse_records(text: Column, skip: int) -> Column:
    """Split each line from :func:`numbered_lines` into fields, returning ``array<struct<line_no, line, fields>>``.

    Splitting before the array is exploded prevents Catalyst from inlining the split into downstream filters.
    """
    return F.transform(
        numbered_lines(text, skip),
        lambda row: row.withField("fields", split_fields(row["line"])),
    )


def line_at(text: Column, line_no: int) -> Column:
    """Return the physical line at 1-based ``line_no``, or null if the file has fewer lines."""
    line = _strip_carriage_return(
        F.get(F.split(F.substring_index(text, "\n", line_no), "\n"), line_no - 1)
    )
    return _strip_byte_order_mark(line) if line_no == 1 else line


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, which can be counted with ``size`` or read with :func:`cell`."""
    return F.when(
        line.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
    ).otherwise(F.split(line, ","))


def cell(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, trimmed of spaces and tabs, or null if absent, empty or ``NA``."""
    return as_cell(F.get(fields, position - 1))


def first_cell(line: Column) -> Column:
    """Return the first cell of a line without splitting the remaining fields."""
    quoted_value = _unescape_quotes(F.regexp_extract(line, f'^"({_QUOTED_TEXT})', 1))
    return blank_to_null(
        trim_padding(
            F.when(line.startswith('"'), quoted_value).otherwise(
                F.substring_index(line, ",", 1)
            )
        )
    )


def as_cell(field: Column) -> Column:
    """Unquote and trim a raw field from :func:`split_fields`, converting missing values to null."""
    return blank_to_null(_unquote_field(field))


def header_names(text: Column) -> Column:
    """Return the trimmed column names from the first line."""
    return F.transform(split_fields(line_at(text, 1)), _unquote_field)


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs. No-break spaces are preserved because they encode indentation."""
    return F.btrim(text, F.lit(" \t"))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings and ``NA`` to null."""
    # A conditional would evaluate the text expression twice.
    return F.get(F.array_remove(F.array_remove(F.array(text), ""), MISSING), 0)


def _strip_carriage_return(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def _unquote_field(field: Column) -> Column:
    return trim_padding(
        F.when(
            field.startswith('"'), _unescape_quotes(F.substr(field, F.lit(2)))
        ).otherwise(field)
    )


def _unescape_quotes(quoted_text: Column) -> Column:
    return F.replace(quoted_text, F.lit('""'), F.lit('"'))


def _strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
