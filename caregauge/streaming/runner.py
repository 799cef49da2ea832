"""Helpers for starting streaming queries and reading folders and stored tables as streams."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caregauge.sources.folders import count_files, create_scratch_folder, scratch_scope
from caregauge.sources.tables import SCHEMAS, Tables

MIN_REPLAY_BATCHES = 3
_MAX_FILES_PER_CORE = 16
_MIN_ROWS_PER_FILE = 500
_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 16

# Streaming state is never evicted here, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the declared schema of ``table_name``."""
    files_per_batch = (
        files_per_batch or _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(tables: Tables, table_name: str) -> DataFrame:
    """Stream an entire stored table in several bounded micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first rewritten as smaller files.
    """
    spark = tables.spark
    folder = tables.path(table_name)
    df = tables.read(table_name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = count_files(df)
    if n_files < MIN_REPLAY_BATCHES:
        n_rows = df.count()
        rows_per_batch = max(n_rows // MIN_REPLAY_BATCHES, 1)
        files_per_batch = min(math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE), n_cores)
        folder = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
        df.write.option(
            "maxRecordsPerFile",
            math.ceil(n_rows / MIN_REPLAY_BATCHES / files_per_batch),
        ).parquet(folder)
        n_files = count_files(spark.read.schema(df.schema).parquet(folder))
    return read_folder_stream(
        spark,
        folder,
        table_name,
        min(max(n_files // MIN_REPLAY_BATCHES, 1), _MAX_FILES_PER_CORE * n_cores),
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output_folder: str,
    keep_running: bool,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's new or updated rows to ``process_batch``."""
    return start_foreach_batch_with_id(
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        output_folder,
        keep_running,
    )


def start_foreach_batch_with_id(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_folder: str,
    keep_running: bool,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but also pass the batch id, which is stable across retries.

    The checkpoint is stored next to the output, and state uses RocksDB regardless of the session default. Scratch
    tables are removed after each batch. Unless ``keep_running`` is set, the query stops once it has caught up.
    """
    spark = stream_df.sparkSession

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_and_clean_up
    )
    writer = writer.option("checkpointLocation", f"{output_folder}.checkpoint")
    # A query copies the session config on start, so the caller's config can be restored immediately.
    stream_conf = _ROCKSDB_STATE_CONF | {_PARTITIONS: _get_state_partition_count(spark)}
    original_conf = {key: spark.conf.get(key, None) for key in stream_conf}
    try:
        _apply_spark_conf(spark, stream_conf)
        return (writer if keep_running else writer.trigger(availableNow=True)).start()
    finally:
        _apply_spark_conf(spark, original_conf)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        while active_queries := [query for query in queries if query.isActive]:
            active_queries[0].awaitTermination(1)
            _raise_if_failed(queries)
        _raise_if_failed(queries)
    finally:
        for query in queries:
            query.stop()


def _get_state_partition_count(spark: SparkSession) -> str:
    """Return the configured shuffle partition count, defaulting to one per core with a lower bound.

    Each state partition opens its own RocksDB instance, and state partitions are never coalesced.
    """
    default_count = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return spark.conf.get(_PARTITIONS, None) or str(default_count)


def _apply_spark_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _raise_if_failed(queries: tuple[StreamingQuery, ...]) -> None:
    for query in queries:
        if error := query.exception():
            raise error
