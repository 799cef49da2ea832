"""Equi-join helpers. None forces a broadcast; Spark decides that from its own size estimates."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BROADCAST_ROWS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, keeping one copy of each join key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys)
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to the group's rows, without sending a whole group to one task.

    A window would sort a skewed group in a single task. So would a plain join, because it reuses the
    aggregate's partitioning, which adaptive query execution (AQE) cannot split. Null-safe keys give each side
    its own shuffle, which AQE can split. They also avoid adding a null filter to only one side, so the
    two sides can still reuse their common stages.
    """
    return join_null_safe(df, aggregates, keys, how)


def fan_out_join(
    left: DataFrame,
    id_column: str,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = 8,
) -> DataFrame:
    """Run a salted many-to-many join, spreading keys with many ``left`` rows across tasks.

    AQE splits a skewed join by input size, not by output fan-out. Here each key gets one salt per ``rows_per_salt``
    left rows, and its right rows are replicated for each salt, which costs ``1 / rows_per_salt`` of the output.
    Both sides and the salt counts grow with the input, so none of them is broadcast.
    """
    salts = prevent_broadcast(
        left.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
    )
    salted = join_group_aggregates(left, salts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(id_column), "_salts")
    )
    replicated = join_group_aggregates(right, salts, keys).withColumn(
        "_salt", _explode_range(F.col("_salts"))
    )
    return (
        salted.drop("_salts")
        .join(prevent_broadcast(replicated.drop("_salts")), [*keys, "_salt"])
        .drop("_salt")
    )


def partitioned_cross_join(
    left: DataFrame, id_column: str, right: DataFrame
) -> DataFrame:
    """Cross join block by block, for results that need the full Cartesian product. Neither side must fit in memory."""
    n_blocks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = left.withColumn("_block", F.pmod(F.xxhash64(id_column), n_blocks))
    replicated = right.withColumn("_block", _explode_range(F.lit(n_blocks)))
    return bucketed.join(prevent_broadcast(replicated), "_block").drop("_block")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates exploded rows from their input size and may broadcast far too many."""
    return df.hint("merge")


def hint_shuffle_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffle hash join with ``df``, whose keys are unique, as the build side. The probe side is not sorted.

    A hash table cannot spill, so this falls back to a sort-merge join if a partition would be too large to broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if n_rows <= n_partitions * _MAX_BROADCAST_ROWS
        else prevent_broadcast(df)
    )


def hint_shuffle_hash_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Apply :func:`hint_shuffle_hash` if the row count is high. File-size estimates understate repetitive text."""
    return df if n_rows <= _MAX_BROADCAST_ROWS else hint_shuffle_hash(df, n_rows)


def hint_broadcast_or_hash(df: DataFrame) -> DataFrame:
    """Apply :func:`hint_shuffle_hash` to a stored table if it exceeds Spark's auto-broadcast threshold."""
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df if n_bytes <= threshold else hint_shuffle_hash(df, df.count())


def join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str, null_safe: bool = False
) -> DataFrame:
    """Join all DataFrames on ``keys``: ``inner`` keeps keys present in all of them, ``full`` those in any."""
    if null_safe:
        return reduce(lambda left, right: join_null_safe(left, right, keys, how), dfs)
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), stop - 1))
