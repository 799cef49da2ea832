"""Compute min/max key ranges per group and find the ranges that contain given keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.ordered import with_running_columns, running_total

_LOW, _WANTED, _HIGH = -1, 0, 1


def key_ranges(
    df: DataFrame, group_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``low`` and ``high`` key as structs. Keys sort lexicographically, with nulls first."""
    return df.groupBy(*group_by).agg(
        F.min(F.struct(*keys)).alias("low"), F.max(F.struct(*keys)).alias("high")
    )


def find_matching_ranges(ranges: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the groups from :func:`key_ranges` whose range contains a key prefix from ``lookup_keys``.

    Uses a sweep line: endpoints and lookup keys are sorted together, and a range matches if the running key count
    increases between its endpoints. Ranges may therefore overlap, and no range is compared with every key.
    """
    keys = lookup_keys.columns
    group_by = ranges.drop("low", "high").columns
    endpoints = (
        F.struct(*(f"{bound}.{key}" for key in keys), F.lit(event_type).alias("_edge"))
        for bound, event_type in (("low", _LOW), ("high", _HIGH))
    )
    points = lookup_keys.distinct().withColumn("_edge", F.lit(_WANTED))
    events = ranges.select(*group_by, F.inline(F.array(*endpoints))).unionByName(
        points, allowMissingColumns=True
    )
    is_key = F.col("_edge") == _WANTED
    running = with_running_columns(
        events,
        [],
        [*keys, "_edge", *group_by],
        _passed=running_total(is_key.cast("int")),
    )
    matches = (
        running.filter(~is_key)
        .groupBy(*group_by)
        .agg(F.sum(F.col("_passed") * F.col("_edge")).alias("_held"))
    )
    return matches.filter(F.col("_held") > 0).select(*group_by)
