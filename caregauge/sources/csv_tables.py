"""Read and write CSV tables with a header row, UTF-8 encoding, quotes escaped by doubling and ``NA`` for null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from caregauge.functions.csv_text import blank_to_null, trim_padding
from caregauge.functions.numbers import MISSING, parse_number
from caregauge.sources.tables import SchemaMismatchError

# Maps the published headers of place-level health measures to internal column names.
OBSERVATION_HEADERS = {
    "StateDesc": "state_name",
    "LocationName": "place_name",
    "Measure": "measure_name",
    "Value_Type": "value_type",
    "Year": "data_year",
    "Data_Value": "data_value",
}
OBSERVATION_CSV_SCHEMA = (
    "state_name string, place_name string, measure_name string, data_value double"
)

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": MISSING,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
# Disable column pruning so that every row's field count is validated, even if a query selects only some columns.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}
# By default the writer trims strings and truncates timestamps to milliseconds.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so a single task has to read each file in full.
_ROWS_PER_FILE = 250_000


def write_csv(
    rows: DataFrame, output_dir: str, name: str, order_by: Sequence[str] = ()
) -> str:
    """Write ``rows`` as CSV to ``output_dir/name``, overwriting existing output, and return the path.

    Each part file holds at most 250,000 rows. With ``order_by``, rows are globally sorted across the part files
    in file name order.
    """
    output_path = f"{output_dir}/{name}"
    output_df = rows.orderBy(*order_by) if order_by else rows
    writer = output_df.write.options(
        **_CSV_DIALECT_OPTIONS,
        **_LOSSLESS_WRITE_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    writer.csv(output_path, mode="overwrite", lineSep="\n")
    return output_path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    trim: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with a header row. Empty strings, ``NA`` and ``NaN`` are read as null.

    Args:
        schema: The columns in file order. The read fails if the header or any row does not match.
            If omitted, types are inferred, which costs a second pass.
        trim: Strip leading and trailing spaces and tabs from strings.
        line_breaks: Allow line breaks in quoted fields. Records must end in a line feed, as written by
            :func:`write_csv`. Each file is then read by a single task.
    """
    reader = spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS)
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    return df.select(
        *(_normalize_nulls(field, trim).alias(field.name) for field in df.schema)
    )


def read_observation_csv(
    spark: SparkSession, path: str, *, trim: bool = False, line_breaks: bool = False
) -> DataFrame:
    """Read a flat-file release of observations into ``OBSERVATION_CSV_SCHEMA``.

    Columns are matched by published header or internal name; extra columns are ignored. The read fails if a row
    has the wrong number of fields, or a value that is neither numeric nor missing.

    Args:
        trim: Strip leading and trailing spaces and tabs from names. Otherwise they are significant, as in a table.
        line_breaks: Allow line breaks in quoted fields. Each file is then read by a single task.
    """
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=line_breaks
    )
    headers = reader.csv(path).columns
    expected_schema = StructType.fromDDL(OBSERVATION_CSV_SCHEMA)
    columns = [OBSERVATION_HEADERS.get(header, header) for header in headers]
    if missing_columns := [
        name for name in expected_schema.names if name not in columns
    ]:
        raise SchemaMismatchError(
            f"{path} has no column for {', '.join(missing_columns)}"
        )
    # Read the value as a string and parse it here, because Spark's parser accepts "1d" and "Inf" as numbers.
    df = (
        reader.schema(
            StructType([StructField(header, StringType()) for header in headers])
        )
        .csv(path)
        .toDF(*columns)
    )
    raw_value = blank_to_null(trim_padding(F.col("data_value")))
    parse_error = F.raise_error(
        F.concat(F.lit(f"{path} holds a value that is no number: "), raw_value)
    )
    parsed_value = F.when(
        raw_value.isNotNull(), F.coalesce(parse_number(raw_value), parse_error)
    )
    normalized_columns = {
        field.name: _normalize_nulls(field, trim) for field in expected_schema
    }
    return df.withColumns(normalized_columns | {"data_value": parsed_value}).select(
        expected_schema.names
    )


def _normalize_nulls(field: StructField, trim: bool) -> Column:
    value = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, StringType):
        return blank_to_null(trim_padding(value) if trim else value)
    if isinstance(field.dataType, DoubleType):
        return F.when(~F.isnan(value), value)
    return value
