"""Build the band profile: poverty and insurance figures by county, year and age band.

The profile is derived from *slots*, intermediate rows keyed by county, year and band. For each report kind, a slot
holds the latest download and that file's figures for the band, which are null if the file lacks the band.
Merging keeps the latest download, so slots can be built incrementally and in any order.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.labels import level_rank
from caregauge.operators.joins import join_all
from caregauge.plans.bands import extract_file_bands
from caregauge.plans.exports import DOWNLOAD_ORDER, REPORT_KEY
from caregauge.plans.recipes import BANDS, KINDS, RECIPES, Recipe, recipe_kinds

SLOT_KEY = ("county_id", "survey_year", "band")
FIGURE_COLUMNS = (
    "total_pop",
    *(f"{kind}_{figure}" for kind in KINDS for figure in ("count", "percent")),
)

_SLOT_KEY_SCHEMA = "county_id bigint, survey_year int, band string"
_DOWNLOAD_TYPE = (
    "struct<downloaded_at: timestamp_ntz, file_id: bigint, "
    "figures: struct<band_total: double, band_count: double, band_percent: double>>"
)
SLOT_SCHEMA = ", ".join(
    [_SLOT_KEY_SCHEMA, *(f"{kind} {_DOWNLOAD_TYPE}" for kind in KINDS)]
)
PROFILE_SCHEMA = ", ".join(
    [
        _SLOT_KEY_SCHEMA,
        "band_rank int",
        *(f"{figure} double" for figure in FIGURE_COLUMNS),
    ]
)

CHANGE_TOLERANCE = 1e-9


def band_profile(exports: DataFrame, recipes: Sequence[Recipe] = RECIPES) -> DataFrame:
    """Return one row per county, year and band found in the latest export of any report kind."""
    return profile_from_slots(slots_from_exports(exports, recipes))


def slots_from_exports(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Build slots from raw exports.

    Files are reduced to bands before deduplication to avoid shuffling their text. Every file emits
    all four slots, so a malformed download still supersedes an older one.
    """
    files = exports.select(*REPORT_KEY, *DOWNLOAD_ORDER, "file_text")
    return slots_from_bands(
        extract_file_bands(files, recipes, every_band=True), recipes
    )


def slots_from_bands(
    bands: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Build slots from parsed files that already have one row for every band."""
    figures = F.when(
        F.col("line_no").isNotNull(),
        F.struct("band_total", "band_count", "band_percent"),
    )
    download = F.struct(*DOWNLOAD_ORDER, figures.alias("figures"))
    downloads_by_kind = (
        F.when(F.col("report_kind") == kind, download).alias(kind)
        for kind in recipe_kinds(recipes)
    )
    return merge_slots(bands.select(*SLOT_KEY, *downloads_by_kind))


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge to one row per slot key, keeping the latest download of each report kind."""
    return slots.groupBy(*SLOT_KEY).agg(
        *(F.max(kind).alias(kind) for kind in _kind_columns(slots))
    )


def profile_from_slots(slots: DataFrame) -> DataFrame:
    """Flatten non-empty slots into profile rows with a count and a percent column per report kind."""
    figures = {kind: F.col(f"{kind}.figures") for kind in _kind_columns(slots)}
    return slots.filter(F.coalesce(*figures.values()).isNotNull()).select(
        *SLOT_KEY,
        level_rank(F.col("band"), BANDS).alias("band_rank"),
        F.coalesce(*(figures[kind]["band_total"] for kind in figures)).alias(
            "total_pop"
        ),
        *(
            figures[kind][f"band_{name}"].alias(f"{kind}_{name}")
            for kind in figures
            for name in ("count", "percent")
        ),
    )


def diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each row as ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Deleted rows keep their old values."""
    before, after = F.col("before"), F.col("after")

    def has_changed(name: str) -> Column:
        exceeds_tolerance = F.abs(before[name] - after[name]) > CHANGE_TOLERANCE
        return (before[name].isNull() != after[name].isNull()) | exceeds_tolerance

    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(reduce(operator.or_, map(has_changed, FIGURE_COLUMNS)), "updated")
        .otherwise("unchanged")
    )
    snapshots = [
        df.select(*SLOT_KEY, F.struct(*FIGURE_COLUMNS).alias(name))
        for name, df in (("before", old), ("after", new))
    ]
    changes = join_all(snapshots, SLOT_KEY, "full").withColumns(
        {"change_type": change_type, "shown": F.coalesce(after, before)}
    )
    return changes.select(*SLOT_KEY, "change_type", "shown.*")


def _kind_columns(slots: DataFrame) -> list[str]:
    return [name for name in slots.columns if name not in SLOT_KEY]
