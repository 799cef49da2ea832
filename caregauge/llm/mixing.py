"""Mix sources to target weights, using only built-in DataFrame functions.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006): each document gets an
exponential key divided by its quality, and documents are selected in ascending key order until the target is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm.words import word_count
from caregauge.operators.joins import join_null_safe
from caregauge.operators.ordered import with_running_columns, position, running_total
from caregauge.sources.folders import materialize

_MIN_QUALITY = 1e-6
_MIN_BANDS_PER_LOG_UNIT = 256
_ROWS_PER_BAND = 2_000


@dataclass(frozen=True)
class MixtureConfig:
    """Allocates ``budget`` times the corpus size across sources by weight, capped at ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is
    assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def prose_quality(text: Column) -> Column:
    """Compute a cheap quality score from 0 to 1 that decreases with the fraction of digits and symbols in the text."""
    noise_count = F.regexp_count(text, F.lit(r"[#-&*+/-9<->@\[-`{-~]"))
    return F.pow(1 - F.try_divide(noise_count, F.octet_length(text)), 4)


def compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute ``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Uses water-filling: any allocation above a source's cap is redistributed by weight until no target exceeds
    its cap. Each target is ``min(cap, level * weight)`` for a common water level, which is derived from running
    totals over the sources in the order they reach their caps.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_weights(sources, config.weights).withColumn(
        "cap", F.col("source_size") * config.max_epochs
    )
    weight, cap = F.col("weight"), F.col("cap")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_cols = {"caps": running_total(cap), "weights": running_total(weight)}
    cumulative = with_running_columns(
        sources.filter(weight > 0), [], [cap / weight, "source"], **running_cols
    )
    remaining_budget = config.budget * (total_size or 0) - (F.col("caps") - cap)
    water_level = cumulative.agg(
        F.max(remaining_budget / (F.lit(total_weight) - F.col("weights") + weight))
    ).first()[0]
    return materialize(
        sources.select(
            "source",
            "source_size",
            F.least(cap, (water_level or 0.0) * weight).alias("target"),
        )
    )


def plan_mix(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for each row.

    ``size`` defaults to the word count of ``text``, and ``quality`` to its :func:`prose_quality`. Documents are
    never split, so a source's total differs from its target by at most half a document. Sampling keys are hashes
    of the id and seed, so results are deterministic regardless of partitioning.

    Null is a valid source. A null size is treated as 0, and documents of size 0 are never selected. Documents
    with null or non-positive quality are sampled last. Duplicate rows and null ids count as separate documents.
    Their keys tie, and as many as fit the target are selected, shortest first.
    """
    return _with_copy_counts(
        materialize(_with_sampling_keys(docs, config, size, quality).drop("row")),
        config,
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_corpus(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated ``copies`` times per :func:`plan_mix`."""
    planned = _with_copy_counts(
        _with_sampling_keys(docs, config, size, quality), config
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = with_running_columns(
        sources, [], [source.asc_nulls_last()], place=position()
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_sampling_keys(
    docs: DataFrame, config: MixtureConfig, size: Column | None, quality: Column | None
) -> DataFrame:
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    quality = prose_quality(F.col("text")) if quality is None else quality
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    log_key = F.log(-F.log(uniform)) - F.log(
        F.greatest(F.nanvl(quality, F.lit(0)), F.lit(_MIN_QUALITY))
    )
    keyed_docs = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        log_key.alias("key"),
        F.struct("*").alias("row"),
    )
    return keyed_docs.withColumn(
        "band", F.floor(F.col("key") * _bands_per_log_unit(docs))
    )


def _bands_per_log_unit(docs: DataFrame) -> int:
    """Choose a band resolution that bounds the rows per band in the largest source.

    The bound holds because the density of the log key is at most 1/e for any quality.
    """
    max_source_rows = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    return max(
        math.ceil(max_source_rows / math.e / _ROWS_PER_BAND), _MIN_BANDS_PER_LOG_UNIT
    )


def _with_copy_counts(keyed_docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``copies`` using a two-level prefix sum, across and within key bands, so no task sorts a whole source."""
    band_sizes = materialize(
        keyed_docs.groupBy("source", "band").agg(F.sum("size").alias("size"))
    )
    cumulative = with_running_columns(
        band_sizes, ["source"], ["band"], through=running_total(F.col("size"))
    )
    offsets = cumulative.select(
        "source", "band", (F.col("through") - F.col("size")).alias("offset")
    )
    offsets = join_null_safe(
        offsets, compute_source_targets(band_sizes, config), ["source"]
    )

    size, target = F.col("size"), F.col("target")
    band_window = Window.partitionBy("source", "band").orderBy("key", "doc_id", "size")
    running_window = band_window.rowsBetween(Window.unboundedPreceding, 0)
    midpoint = F.col("offset") + F.sum(size).over(running_window) - size / 2
    full_epochs = F.floor(F.try_divide(target, "source_size"))
    is_sampled = full_epochs * F.col("source_size") + midpoint <= target
    # Each band's offset row has a null key and sorts first, so forward-filling from it avoids a join's shuffle.
    combined = keyed_docs.unionByName(offsets, allowMissingColumns=True)
    filled = combined.withColumns(
        {
            name: F.first(name).over(running_window)
            for name in ("offset", "source_size", "target")
        }
    )
    copies = F.when(size > 0, full_epochs + is_sampled.cast("int")).otherwise(0)
    return filled.withColumn("copies", copies).filter(size.isNotNull())
