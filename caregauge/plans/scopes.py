"""Compute local, state and national totals for all counties at once.

A county is a manually maintained list of places in one state. These functions take *place rows*: ``PLACE_KEY``,
the ``group_keys`` columns, and any number of additive columns. Each scope sums the additive columns, so the
observations are scanned and aggregated only once for all three.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.operators.joins import join_null_safe, join_group_aggregates
from caregauge.plans.observations import PLACE_KEY


def county_members(counties: DataFrame, county_places: DataFrame) -> DataFrame:
    """Return the distinct places in each known county. A place on a border can belong to several counties."""
    memberships = county_places.select("county_id", "place_name").distinct()
    return memberships.join(
        counties.select("county_id", "state_name"), "county_id"
    ).dropna(subset=list(PLACE_KEY))


def local_totals(
    place_rows: DataFrame, members: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum the additive columns into a ``local`` struct for each county with at least one place row."""
    # Members have no null keys, but a regular equi-join would push a null filter down to only this
    # consumer of place_rows, preventing the consumers from sharing one scan.
    return (
        join_null_safe(place_rows, members, PLACE_KEY)
        .groupBy("county_id", "state_name", *group_keys)
        .agg(
            F.struct(
                *(
                    F.sum(name).alias(name)
                    for name in _additive_columns(place_rows, group_keys)
                )
            ).alias("local")
        )
    )


def wider_totals(place_rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return ``state`` and ``national`` structs of sums for each state. Window partitions hold one row per state."""
    additive_columns = _additive_columns(place_rows, group_keys)
    national_window = Window.partitionBy(*group_keys)
    state_totals = place_rows.groupBy("state_name", *group_keys).agg(
        *(F.sum(name).alias(name) for name in additive_columns)
    )
    return state_totals.select(
        "state_name",
        *group_keys,
        F.struct(*additive_columns).alias("state"),
        F.struct(
            *(
                F.sum(name).over(national_window).alias(name)
                for name in additive_columns
            )
        ).alias("national"),
    )


def scope_totals(
    place_rows: DataFrame, members: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Join the ``local``, ``state`` and ``national`` totals. Each scope includes the narrower ones."""
    return join_group_aggregates(
        local_totals(place_rows, members, group_keys),
        wider_totals(place_rows, group_keys),
        ["state_name", *group_keys],
    )


def _additive_columns(place_rows: DataFrame, group_keys: Sequence[str]) -> list[str]:
    return [
        name for name in place_rows.columns if name not in (*PLACE_KEY, *group_keys)
    ]
