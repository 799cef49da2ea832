"""Read directories of raw CSV files into the input table schemas, with one row per file.

File metadata is parsed from Hive-style ``name=value`` partition directories, for example
``county_id=7/survey_year=2023/report_kind=poverty/export.csv``. Unless the partition path provides them, a
file's ID defaults to a hash of its path and its arrival time to its modification time.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caregauge.sources.folders import list_input_files
from caregauge.sources.tables import DOWNLOAD_SCHEMA, SCHEMAS


class RawFiles(NamedTuple):
    """Valid files as table rows, and the ``path``, ``reason`` and ``file_text`` of files with an invalid path."""

    placed: DataFrame
    unplaced: DataFrame


def read_export_folder(
    spark: SparkSession, folder: str, kinds: Sequence[str]
) -> RawFiles:
    """Read report exports of the given ``kinds``, partitioned by ``county_id``, ``survey_year`` and ``report_kind``."""
    return _read_files(
        spark,
        folder,
        SCHEMAS["report_files"],
        "file_id",
        "downloaded_at",
        {"report_kind": kinds},
    )


def read_download_folder(spark: SparkSession, folder: str) -> RawFiles:
    """Read report exports as downloaded. No partition directories are required."""
    return _read_files(spark, folder, DOWNLOAD_SCHEMA, "file_id", "downloaded_at", {})


def read_delivery_folder(spark: SparkSession, folder: str) -> RawFiles:
    """Read observation deliveries. No partition directories are required."""
    return _read_files(
        spark, folder, SCHEMAS["observation_files"], "delivery_id", "delivered_at", {}
    )


def read_upload_folder(spark: SparkSession, folder: str) -> RawFiles:
    """Read uploaded KPI sheets partitioned by ``county_id``."""
    return _read_files(
        spark, folder, SCHEMAS["sheet_files"], "upload_id", "uploaded_at", {}
    )


def _read_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    id_column: str,
    time_column: str,
    allowed: Mapping[str, Sequence],
) -> RawFiles:
    scan_df = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.[cC][sS][vV]",
        recursiveFileLookup=True,
    )
    files_df = scan_df.unionByName(_find_empty_files(scan_df), allowMissingColumns=True)
    defaults = {
        id_column: F.xxhash64("path"),
        time_column: F.col("modificationTime"),
        "file_name": F.substring_index("path", "/", -1),
        "file_text": F.coalesce(
            F.make_valid_utf8(F.col("content").cast("string")), F.lit("")
        ),
    }

    def extract_partition_value(field: StructField) -> Column:
        return F.nullif(
            F.regexp_extract("path", f"/{field.name}=([^/]*)/", 1), F.lit("")
        )

    def resolve_value(field: StructField) -> Column:
        candidates = (
            extract_partition_value(field),
            defaults.get(field.name, F.lit(None)),
        )
        value = F.coalesce(
            *(candidate.try_cast(field.dataType) for candidate in candidates)
        )
        return (
            F.when(value.isin(*allowed[field.name]), value)
            if field.name in allowed
            else value
        )

    def get_error(field: StructField) -> Column:
        error_code = F.when(
            extract_partition_value(field).isNull(), f"no_{field.name}"
        ).otherwise(f"bad_{field.name}")
        return F.when(resolve_value(field).isNull(), error_code)

    fields = StructType.fromDDL(schema)
    reason = F.coalesce(
        *(get_error(field) for field in fields if field.name not in defaults),
        F.lit(None).cast("string"),
    )
    file_text = defaults["file_text"].alias("file_text")
    return RawFiles(
        files_df.filter(reason.isNull()).select(
            *(resolve_value(field).alias(field.name) for field in fields)
        ),
        files_df.filter(reason.isNotNull()).select(
            "path", reason.alias("reason"), file_text
        ),
    )


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return zero-byte files, which Spark lists but skips. They matter as a failed download supersedes a valid one."""
    return list_input_files(scan_df).filter(F.col("length") == 0)
