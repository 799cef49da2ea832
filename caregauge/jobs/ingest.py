"""Ingest raw inputs into typed tables and quarantine rejected records for review."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.operators.ordered import has_large_group
from caregauge.operators.partitions import repartition_bounded_ranges
from caregauge.plans.deliveries import delivery_lines
from caregauge.plans.exports import tidy_cells, validate_exports
from caregauge.plans.name_repair import (
    name_repairs,
    find_renamed_observations,
    apply_name_repairs,
)
from caregauge.plans.observations import FIGURE_KEY, current_observations, has_null_key
from caregauge.plans.uploads import upload_lines
from caregauge.sources.folders import write_table
from caregauge.sources.raw_files import RawFiles

_MEASURE_FIRST = (
    "measure_name",
    *(name for name in FIGURE_KEY if name != "measure_name"),
)


class MissingSectionError(ValueError):
    """Raised when exports are missing the section required by their recipe."""


class LoadResult(NamedTuple):
    """The accepted and quarantined rows from a load."""

    accepted: DataFrame
    quarantine: DataFrame


def quarantine_misplaced_files(files: RawFiles, output_dir: str) -> DataFrame:
    """Write files with invalid paths to ``unplaced_files`` with the rejection reason, and return the remaining files."""
    write_table(files.unplaced, output_dir, "unplaced_files")
    return files.placed


def check_exports(
    exports: DataFrame, counties: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write validation results to ``export_verdicts`` and copy files that are not ``ok`` to ``export_quarantine``.

    With ``strict``, a missing section heading raises :class:`MissingSectionError` after both tables are written.
    """
    verdicts = write_table(
        validate_exports(exports, counties), output_dir, "export_verdicts"
    )
    rejected = verdicts.filter(F.col("verdict") != "ok").select("file_id", "verdict")
    write_table(exports.join(rejected, "file_id"), output_dir, "export_quarantine")
    if strict and (
        n_files := rejected.filter(F.col("verdict") == "no_section").count()
    ):
        raise MissingSectionError(
            f"{n_files} exports lack their section; see {output_dir}/export_quarantine"
        )
    return verdicts


def write_report_cells(exports: DataFrame, output_dir: str) -> DataFrame:
    """Write ``report_cells``, partitioned by report kind and survey year to allow partition pruning."""
    return write_table(
        tidy_cells(exports), output_dir, "report_cells", ("report_kind", "survey_year")
    )


def write_current_observations(observations: DataFrame, output_dir: str) -> LoadResult:
    """Write ``current_observations``, with a folder for each measure, and ``unkeyed_observations``.

    A folder is named by a hash, because a measure name can be empty or too long for a file system. Rows are
    gathered by measure first, or every task would write a file into every folder; a large measure is split.
    The same shuffle brings each figure's versions together. Only if a figure has too many for one task are they
    reduced beforehand, at the cost of two more shuffles.
    """
    if has_large_group(observations.filter(~has_null_key()), FIGURE_KEY):
        current = current_observations(observations).hint("rebalance", "measure_name")
    else:
        current = current_observations(
            repartition_bounded_ranges(observations, _MEASURE_FIRST)
        )
    current = current.withColumn("measure_id", F.xxhash64("measure_name"))
    return LoadResult(
        write_table(current, output_dir, "current_observations", ("measure_id",)).drop(
            "measure_id"
        ),
        write_table(
            observations.filter(has_null_key()), output_dir, "unkeyed_observations"
        ),
    )


def repair_names(
    observations: DataFrame, catalog: DataFrame, counties: DataFrame, output_dir: str
) -> DataFrame:
    """Write all observations, with repaired names, as ``repaired/place_observations.parquet``. Returns the changes."""
    repairs = name_repairs(observations, catalog, counties)
    write_table(
        apply_name_repairs(observations, repairs),
        f"{output_dir}/repaired",
        "place_observations.parquet",
    )
    return find_renamed_observations(observations, repairs)


def read_measure(spark: SparkSession, output_dir: str, measure_name: str) -> DataFrame:
    """Read the current observations for one measure, using partition pruning to skip other measures' files."""
    observations = spark.read.parquet(f"{output_dir}/current_observations")
    partition_filter = F.col("measure_id") == F.xxhash64(F.lit(measure_name))
    return observations.filter(
        partition_filter & (F.col("measure_name") == measure_name)
    ).drop("measure_id")


def load_deliveries(deliveries: DataFrame, output_dir: str) -> LoadResult:
    """Write typed figures to ``delivery_lines``, along with rejected lines and their raw text and verdict."""
    return _write_partitioned_by_outcome(
        delivery_lines(deliveries), output_dir, "delivery_lines"
    )


def load_uploads(uploads: DataFrame, output_dir: str) -> LoadResult:
    """Write sheet rows to ``upload_lines``, along with rejected files and lines and their raw text and verdict."""
    return _write_partitioned_by_outcome(
        upload_lines(uploads), output_dir, "upload_lines"
    )


def _write_partitioned_by_outcome(
    lines: DataFrame, output_dir: str, name: str
) -> LoadResult:
    """Fill the folders ``outcome=accepted`` and ``outcome=quarantine`` in one pass, so no file is parsed twice."""
    outcome = F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
    written = write_table(
        lines.withColumn("outcome", outcome), output_dir, name, ("outcome",)
    )
    return LoadResult(
        *(
            written.filter(F.col("outcome") == partition).drop("outcome")
            for partition in LoadResult._fields
        )
    )
