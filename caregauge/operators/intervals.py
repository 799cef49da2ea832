"""Find overlapping time intervals with a binned range join, avoiding all-pairs comparison within a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import join_null_safe, prevent_broadcast
from caregauge.sources.folders import materialize

_MIN_BIN_SECONDS = 64
_BIN_GROWTH_FACTOR = 8.0


def find_conflicting_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return pairs of spans with equal keys and different values that overlap, endpoints included.

    ``spans`` has ``span_id``, ``start``, ``end`` (both ``timestamp_ntz``) and ``value``. The result has
    the keys and the structs ``a`` and ``b`` of ``span_id`` and ``value``, with the lower id in ``a``.

    When two spans overlap, the later one starts inside the earlier one. Each span is assigned to time bins
    about as wide as itself, so it covers at most two, and each start time probes one bin of every width.
    Start times are first joined to the bin's distinct values, so spans with equal values are never paired.
    """
    start = _epoch_seconds(F.col("start"))
    end = _epoch_seconds(F.greatest("start", "end"))
    level = F.ceil(
        F.log(
            _BIN_GROWTH_FACTOR, F.greatest((end - start) / _MIN_BIN_SECONDS, F.lit(1.0))
        )
    )
    spans = materialize(
        spans.withColumn(
            "width",
            (_MIN_BIN_SECONDS * F.pow(_BIN_GROWTH_FACTOR, level)).cast("bigint"),
        )
    )
    # Bin widths grow geometrically, so about a dozen cover the whole timestamp range.
    widths = [row.width for row in spans.select("width").distinct().collect()]

    bin_keys = [*keys, "width", "slot"]
    first_bin = F.floor(start / F.col("width"))
    last_bin = F.floor(end / F.col("width"))
    binned = spans.withColumn("slot", F.explode(F.sequence(first_bin, last_bin)))
    bounds = binned.groupBy(*bin_keys, "value").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    probes = spans.withColumn(
        "width", F.explode(F.lit(widths).cast("array<bigint>"))
    ).select(
        *keys,
        "width",
        first_bin.alias("slot"),
        F.struct("span_id", "start", "end", "value").alias("later")
    )

    later = F.col("later")
    candidates = probes.join(prevent_broadcast(bounds), bin_keys).filter(
        ~later["value"].eqNullSafe(F.col("value"))
        & later["start"].between(F.col("first_start"), F.col("last_end"))
    )
    pairs = join_null_safe(
        candidates, prevent_broadcast(binned), [*bin_keys, "value"]
    ).filter(
        (F.struct("start", "span_id") < F.struct("later.start", "later.span_id"))
        & (later["start"] <= F.col("end"))
        & (F.col("start") <= later["end"])
    )
    span_structs = F.struct("span_id", "value"), F.struct(
        "later.span_id", "later.value"
    )
    return pairs.select(
        *keys, F.least(*span_structs).alias("a"), F.greatest(*span_structs).alias("b")
    )


def _epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
