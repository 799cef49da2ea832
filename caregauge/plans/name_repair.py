"""Standardize state, place and measure names so that exact-match joins do not drop their observations."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import (
    hint_broadcast_or_hash,
    join_null_safe,
    join_group_aggregates,
)
from caregauge.operators.partitions import repartition_skewed_ranges
from caregauge.operators.picks import first_per_key, top_per_group
from caregauge.plans.observations import PLACE_KEY
from caregauge.sources.folders import materialize

NAME_COLUMNS = (*PLACE_KEY, "measure_name")
OLD_NAME_COLUMNS = tuple(f"old_{name}" for name in NAME_COLUMNS)

# Common data entry variants and their normalized forms. Replacements are applied in order.
_NAME_REPLACEMENTS = {"’": "'", "≥": ">=", "yrs": "years", " ": "", "\t": ""}


def name_repairs(
    observations: DataFrame, catalog: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return a mapping from original (``old_*``) to canonical names for the name combinations that change.

    Spellings with the same normalized form map to the one in the counties or catalog table, falling back to the one
    with the most observations. Places are compared within their repaired state. Reference names and nulls are unchanged.
    """
    names = materialize(_count_spellings(observations))
    for name, reference_df in (("state_name", counties), ("measure_name", catalog)):
        names = _with_canonical_name(names, name, reference_df.select(name))
    names = _with_canonical_name(
        materialize(names), "place_name", within=["state_name"]
    )
    is_unchanged = F.array(*NAME_COLUMNS).eqNullSafe(F.array(*OLD_NAME_COLUMNS))
    return materialize(
        names.filter(~is_unchanged).select(*NAME_COLUMNS, *OLD_NAME_COLUMNS)
    )


def apply_name_repairs(observations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace names with their canonical spellings, preserving all rows and all other columns."""
    original = observations.withColumnsRenamed(
        dict(zip(NAME_COLUMNS, OLD_NAME_COLUMNS))
    )
    joined = join_null_safe(
        original, hint_broadcast_or_hash(repairs), OLD_NAME_COLUMNS, "left"
    )
    repaired_cols = {
        name: F.coalesce(name, old_name)
        for name, old_name in zip(NAME_COLUMNS, OLD_NAME_COLUMNS)
    }
    return joined.withColumns(repaired_cols).select(observations.columns)


def find_renamed_observations(observations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return each ``obs_id`` affected by a repair, with its new and old names."""
    original = observations.select("obs_id", *NAME_COLUMNS).toDF(
        "obs_id", *OLD_NAME_COLUMNS
    )
    renamed = join_null_safe(
        original, hint_broadcast_or_hash(repairs), OLD_NAME_COLUMNS
    )
    return renamed.select("obs_id", *NAME_COLUMNS, *OLD_NAME_COLUMNS).distinct()


def _count_spellings(observations: DataFrame) -> DataFrame:
    """Count the distinct observation IDs for each combination of original names, as ``votes``.

    Deduplicates with one sort per bounded range partition. A distinct count would hold every ID in two hash tables.
    """
    partitioned = repartition_skewed_ranges(
        observations.select(*NAME_COLUMNS, "obs_id"), NAME_COLUMNS, "obs_id"
    )
    deduplicated = top_per_group(
        partitioned, ["obs_id", *NAME_COLUMNS], ["obs_id"], 1, "copy_no"
    )
    return (
        deduplicated.groupBy(*NAME_COLUMNS)
        .agg(F.count("obs_id"))
        .toDF(*OLD_NAME_COLUMNS, "votes")
    )


def _normalize_name(name: Column) -> Column:
    @F.arrow_udf("string")
    def normalize_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFKC", value)
                for value in names.to_pylist()
            ],
            pa.string(),
        )

    normalized = F.lower(normalize_nfkc(name))
    for variant, replacement in _NAME_REPLACEMENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(replacement))
    return normalized


def _with_canonical_name(
    names: DataFrame,
    name: str,
    reference_df: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name`` with the canonical spelling. Only distinct spellings are normalized and compared."""
    old_name = f"old_{name}"
    candidates = names.select(
        *within, old_name, "votes", F.lit(True).alias("unlisted")
    ).dropna()
    if reference_df is not None:
        candidates = candidates.union(reference_df.select(name, F.lit(0), F.lit(False)))
    spellings = candidates.groupBy(*within, old_name).agg(
        F.when(F.every("unlisted"), -F.sum("votes")).alias("standing")
    )
    spellings = materialize(
        spellings.withColumn("fold", _normalize_name(F.col(old_name)))
    )
    canonical = (
        first_per_key(spellings, [*within, "fold"], ["standing", old_name])
        .drop("standing")
        .withColumnRenamed(old_name, name)
    )
    repairs = join_group_aggregates(
        spellings.filter(F.col("standing").isNotNull()), canonical, [*within, "fold"]
    )
    joined = join_group_aggregates(
        names, repairs.select(*within, old_name, name), [*within, old_name], "left"
    )
    return joined.withColumn(name, F.coalesce(name, old_name))
