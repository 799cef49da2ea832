"""Hadoop file system utilities for scratch directories and output completion markers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")
# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = (
    r"(?s)\{path=(.*); isDirectory=false; length=(\d+);.*; modification_time=(-?\d+);"
)
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which is removed when its scope or the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    scratch_dir = f"{root.rstrip('/')}/caregauge-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _SCOPED_FOLDERS.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Anything that reads them must not outlive it."""
    scratch_dirs: list[str] = []
    token = _SCOPED_FOLDERS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading it back.

    The table survives executor loss, truncates the lineage of iterative jobs, and gives the planner accurate
    size statistics, so Spark broadcasts it only if it is small.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, "step"), "rows")


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to ``output_dir/name``, overwriting existing output, and read the table back."""
    output_path = f"{output_dir}/{name}"
    with (
        _enable_concurrent_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        rows.write.parquet(
            output_path, mode="overwrite", partitionBy=list(partition_by) or None
        )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(output_path)
        .select(*rows.columns)
    )


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_files(scan_df: DataFrame) -> int:
    """Count the input files of a scan without transferring their paths out of the JVM."""
    return len(scan_df._jdf.inputFiles())


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of every file listed by an untransformed scan.

    The listing stays in the JVM, and no file is accessed again.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    statuses = scan_df._jdf.queryExecution().analyzed().relation().location().allFiles()
    serialized_statuses = statuses.addString(
        jvm.scala.collection.mutable.StringBuilder(), "\0"
    )
    status_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        jvm.java.util.regex.Pattern.compile("\0").split(serialized_statuses)
    )
    status_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(status_seq)
    )
    status_ds = spark._jsparkSession.createDataset(
        status_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path, length, mtime_ms = (
        F.regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    files_df = DataFrame(status_ds.toDF(), spark).filter(F.col("value") != "")
    return files_df.select(
        path, length.cast("bigint"), F.timestamp_millis(mtime_ms.cast("bigint"))
    ).toDF("path", "length", "modificationTime")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_finished(spark: SparkSession, directory: str, fingerprint: str = "") -> None:
    """Write a completion marker to a directory. ``fingerprint`` identifies the inputs it was built from."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{directory}/_FINISHED{fingerprint}"
    )
    file_system.create(hadoop_path, True).close()


def is_finished(spark: SparkSession, directory: str, fingerprint: str = "") -> bool:
    """Return whether :func:`mark_finished` has written a marker for this directory and fingerprint."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{directory}/_FINISHED{fingerprint}"
    )
    return file_system.exists(hadoop_path)


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return (
        files_df.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write to several partition directories at once, unless the session already sets this option.

    By default a task first sorts all its rows by partition, which takes far more memory than the size of its input.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
