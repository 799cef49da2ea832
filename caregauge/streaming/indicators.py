"""Streaming jobs that incrementally update the band profile, benchmarks and delivered figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caregauge.jobs.merge import (
    FIGURE_SCHEMA,
    upsert_exports,
    profile_table,
    read_profile,
)
from caregauge.operators.picks import last_per_key
from caregauge.plans.benchmarks import county_averages, place_tallies
from caregauge.plans.deliveries import (
    DELIVERY_ORDER,
    delivery_lines,
    get_latest_figures,
)
from caregauge.plans.observations import FIGURE_KEY, PLACE_KEY
from caregauge.sources.folders import materialize
from caregauge.sources.keyed_table import KeyedTable
from caregauge.streaming.runner import start_foreach_batch, start_foreach_batch_with_id

_TALLY_SCHEMA = "state_name string, place_name string, measure_name string, units double, billionths double, n_values bigint"
_DELIVERED_SCHEMA = f"{FIGURE_SCHEMA}, delivery_id bigint, line_no int, n_lines bigint, delivered_at timestamp_ntz, batch_no bigint"
_REFUSED_SCHEMA = "delivery_id bigint, line_no int, verdict string, raw_line string"


def start_band_profile(
    exports: DataFrame, output_dir: str, keep_running: bool = False
) -> StreamingQuery:
    """Upsert each micro-batch of downloads into the profile table. A county appears once it has a parseable file."""
    table = profile_table(exports.sparkSession, output_dir)
    return start_foreach_batch(
        exports,
        lambda batch_df: upsert_exports(table, batch_df),
        table.folder,
        keep_running,
    )


def read_band_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the band profile as of the last completed micro-batch."""
    return read_profile(profile_table(spark, output_dir))


def start_county_averages(
    observations: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that maintains partial aggregates per place and measure, so each observation is read only once.

    A single observation changes the national average in every county's row. Storing partial aggregates and computing
    the averages at read time keeps each write proportional to the size of the micro-batch.
    """
    table = _open_place_aggregates_table(catalog.sparkSession, output_dir)
    return start_foreach_batch(
        place_tallies(observations, catalog), table.upsert, table.folder, keep_running
    )


def read_county_averages(
    catalog: DataFrame, members: DataFrame, output_dir: str
) -> DataFrame:
    """Return every county's benchmark rows as of the last completed micro-batch."""
    return county_averages(
        _open_place_aggregates_table(catalog.sparkSession, output_dir).read(),
        catalog,
        members,
    )


def start_deliveries(
    deliveries: DataFrame, output_dir: str, keep_running: bool = False
) -> StreamingQuery:
    """Upsert the latest line for each figure and quarantine each rejected line once. Each file is parsed only once.

    The figures table is the stream's only state. Each row stores the last batch ID included in its line count, so
    retries are idempotent. A micro-batch reads only the blocks whose key range contains one of its figures.
    """
    figures, quarantine = (
        open_table(deliveries.sparkSession, output_dir)
        for open_table in (_open_delivered_table, _open_quarantine_table)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(delivery_lines(batch_df))
        quarantine.upsert(lines_df.filter(F.col("verdict") != "ok"))
        existing_df = figures.read(
            matching=lines_df.filter(F.col("verdict") == "ok")
            .select(*FIGURE_KEY)
            .distinct()
        )
        combined_df = existing_df.unionByName(
            get_latest_figures(lines_df), allowMissingColumns=True
        )
        committed_count = F.max(F.when(F.col("batch_no") == batch_id, F.col("n_lines")))
        latest_df = last_per_key(
            combined_df,
            FIGURE_KEY,
            DELIVERY_ORDER,
            total=F.coalesce(committed_count, F.sum("n_lines")),
        )
        figures.upsert(
            latest_df.withColumns(
                {"n_lines": F.col("total"), "batch_no": F.lit(batch_id)}
            )
        )

    return start_foreach_batch_with_id(
        deliveries, upsert_batch, figures.folder, keep_running
    )


def read_delivered_figures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest delivered value of each figure as of the last completed micro-batch."""
    return (
        _open_delivered_table(spark, output_dir).read().drop("delivered_at", "batch_no")
    )


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the quarantined lines with their rejection reason (``verdict``) and raw text."""
    return _open_quarantine_table(spark, output_dir).read()


def _open_place_aggregates_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/place_tallies",
        _TALLY_SCHEMA,
        (*PLACE_KEY, "measure_name"),
    )


def _open_delivered_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/delivered_figures", _DELIVERED_SCHEMA, FIGURE_KEY
    )


def _open_quarantine_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/refused_lines",
        _REFUSED_SCHEMA,
        ("delivery_id", "line_no"),
    )
