"""Data entry monitoring: aggregate the stream of cell edits into daily counts per county."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caregauge.functions.numbers import parse_number
from caregauge.operators.partitions import range_filter
from caregauge.sources.folders import materialize
from caregauge.sources.keyed_table import KeyedTable
from caregauge.streaming.runner import start_foreach_batch

_COUNTY_DAY_KEY = ("county_id", "edit_day")
_SESSION_DAY_KEY = ("edit_day", "session_id")
_COUNT_COLUMNS = ("n_edits", "n_unreadable", "n_late")
_SESSION_DAY_SCHEMA = "session_id bigint, edit_day date, county_id bigint, n_edits bigint, n_unreadable bigint, n_late bigint"
_COUNTY_DAY_SCHEMA = "county_id bigint, edit_day date, n_edits bigint, n_sessions bigint, n_unreadable bigint, n_late bigint"


def start_edit_activity(
    edits: DataFrame,
    sessions: DataFrame,
    output_dir: str,
    late_threshold: timedelta = timedelta(hours=1),
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that maintains daily counts of edits, sessions, unparseable values and late arrivals per county.

    State is aggregated by session and day. Rolling those rows up gives an exact distinct session count without
    storing a set of sessions in any row. Each micro-batch reads only the session ID range covered by its edits.
    """
    spark = sessions.sparkSession
    session_day_path = f"{output_dir}/session_activity"
    session_day_table = KeyedTable(
        spark, session_day_path, _SESSION_DAY_SCHEMA, _SESSION_DAY_KEY
    )
    county_day_table = _open_activity_table(spark, output_dir)
    flagged_df = edits.select(
        "edit_id",
        "session_id",
        F.to_date("edited_at").alias("edit_day"),
        F.lit(1).alias("n_edits"),
        parse_number(F.col("raw_value")).isNull().cast("int").alias("n_unreadable"),
        (F.col("received_at") - F.col("edited_at") > F.lit(late_threshold))
        .cast("int")
        .alias("n_late"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        county_lookup_df = sessions.filter(range_filter(batch_df, "session_id")).select(
            "session_id", "county_id"
        )
        enriched_df = batch_df.join(county_lookup_df, "session_id", "left")
        upserted_df = session_day_table.upsert(
            enriched_df, delete_where=F.col("county_id").isNull()
        )
        day_filter = range_filter(upserted_df, "edit_day")
        affected_df = session_day_table.read(
            matching=upserted_df.select(*_COUNTY_DAY_KEY).distinct()
        ).filter(day_filter)
        county_day_table.upsert(
            affected_df.groupBy(*_COUNTY_DAY_KEY).agg(
                F.count("*").alias("n_sessions"), *sum_exprs
            )
        )

    counts_df = (
        flagged_df.dropDuplicates(["edit_id"])
        .groupBy(*_SESSION_DAY_KEY)
        .agg(*sum_exprs)
    )
    return start_foreach_batch(
        counts_df, upsert_batch, county_day_table.folder, keep_running
    )


def read_edit_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the daily counts as of the last completed micro-batch."""
    return _open_activity_table(spark, output_dir).read()


def _open_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/edit_activity", _COUNTY_DAY_SCHEMA, _COUNTY_DAY_KEY
    )
