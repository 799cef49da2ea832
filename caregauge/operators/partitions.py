"""Filters for data skipping and repartitioning helpers that keep all cores busy."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.ordered import has_large_group

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 500_000


def range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate for the min/max range of ``column`` in ``df``.

    Unlike a join, it is pushed down to the Parquet scan. If the column increases over time, as ids and dates do,
    a batch of recent rows can then skip the older data in the tables it is joined with.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(low), F.lit(high))


def in_list_or_range_filter(
    df: DataFrame, column: str, max_values: int = 1_000
) -> Column:
    """Build an IN predicate for sparse integer ids, falling back to :func:`range_filter` above ``max_values``."""
    values = [
        f"{value:d}"
        for (value,) in df.select(column).dropna().distinct().take(max_values + 1)
    ]
    if len(values) > max_values:
        return range_filter(df, column)
    # Column.isin would make several JVM calls per value.
    return F.expr(f"`{column}` IN ({', '.join(values) or 'NULL'})")


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle.

    Spark sizes scan tasks by bytes on disk, which is a poor estimate of the work for unparsed text or rows that
    fan out in a join. A large table already has enough splits and is never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_key)
        if 2 * df.rdd.getNumPartitions() < n_cores
        else df
    )


def repartition_bounded_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, scaling the partition count with the table so that partition size stays bounded.

    Aggregations on these keys then need no further shuffle, and no task holds a whole scan split, whose size on
    disk is a poor estimate of its row count. Rows with the same key stay together, so the keys should not be skewed.
    """
    n_rows = df.count()
    n_shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        math.ceil(n_rows / _MAX_TASK_ROWS),
        min(n_rows // _MIN_TASK_ROWS, n_shuffle_partitions),
        1,
    )
    return df.repartitionByRange(n_partitions, *keys)


def repartition_skewed_ranges(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Apply :func:`repartition_bounded_ranges` to possibly skewed keys, using ``row_id`` to split hot keys.

    If even a single id has too many duplicates for one task, ``df`` is returned unchanged so that each task can
    aggregate its own rows map-side. Scans ``df`` more than once.
    """
    for partition_keys in (keys, [*keys, row_id]):
        if not has_large_group(df, partition_keys):
            return repartition_bounded_ranges(df, partition_keys)
    return df
