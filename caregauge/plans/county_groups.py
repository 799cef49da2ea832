"""Group counties by shared places and by similarity of rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.components import connected_components
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.kmeans import kmeans
from caregauge.operators.neighbours import nearest_neighbours
from caregauge.plans.headlines import get_latest_rates
from caregauge.plans.observations import PLACE_KEY
from caregauge.plans.recipes import KINDS
from caregauge.plans.scopes import county_members
from caregauge.sources.folders import materialize

RATE_COLUMNS = tuple(f"{kind}_percent" for kind in KINDS)


def service_areas(counties: DataFrame, county_places: DataFrame) -> DataFrame:
    """Assign each county to a service area: a connected component of counties that share places.

    ``area_id`` is the lowest county id in the component. Each county that lists a place gets an edge to the
    lowest-id county listing it, so the number of edges per place is linear in the number of counties.
    """
    members = county_members(counties, county_places)
    min_county_ids = members.groupBy(*PLACE_KEY).agg(
        F.min("county_id").alias("first_lister")
    )
    edges = materialize(
        join_group_aggregates(members, min_county_ids, PLACE_KEY).select(
            "county_id", "first_lister"
        )
    )
    components = connected_components(
        edges, "county_id", "first_lister"
    ).withColumnRenamed("node", "county_id")
    # Count each place only under its lowest county id to avoid double counting within an area.
    place_counts = (
        edges.filter(F.col("county_id") == F.col("first_lister"))
        .groupBy("county_id")
        .count()
    )
    county_areas = materialize(
        counties.join(components, "county_id", "left")
        .join(place_counts, "county_id", "left")
        .select(
            "county_id", F.coalesce("component", "county_id").alias("area_id"), "count"
        )
    )
    area_totals = county_areas.groupBy("area_id").agg(
        F.count("*").alias("area_counties"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("area_places"),
    )
    return join_group_aggregates(county_areas, area_totals, ["area_id"]).drop("count")


def find_peer_counties(exports: DataFrame, k: int = 5) -> DataFrame:
    """Find each county's ``k`` nearest neighbours nationwide by poverty and insurance rates."""
    peers = nearest_neighbours(
        materialize(get_latest_rates(exports)),
        "county_id",
        RATE_COLUMNS,
        k,
        extent=100.0,
    )
    return peers.withColumnsRenamed(
        {"rank": "peer_rank", "neighbour": "peer_county_id"}
    )


def cluster_counties(exports: DataFrame, k: int = 5) -> DataFrame:
    """Assign counties to ``k`` k-means clusters by poverty and insurance rates, numbered by ascending poverty."""
    return kmeans(get_latest_rates(exports), "county_id", RATE_COLUMNS, k).drop(
        *RATE_COLUMNS
    )
