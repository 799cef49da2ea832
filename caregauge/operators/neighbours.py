"""Exact k-nearest neighbours in low dimensions, using equi-joins on grid cells.

The points adjacent to a location on a Z-order curve give an upper bound on its search radius. The
location then searches the few cells that this radius intersects, on a grid whose cell width is close to
the radius. Dense regions use fine grids and sparse regions coarse ones, so the work per point does
not grow with local density.

Each cell indexes only the bounding boxes of short runs of consecutive points on the curve. The boxes tighten
the radius before any points are joined, so even an outlier with a huge radius scans only a few runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.geometry import EPSILON, euclidean_norm, z_order
from caregauge.operators.joins import fan_out_join, join_group_aggregates
from caregauge.operators.picks import top_per_group
from caregauge.sources.folders import materialize

_RUN_LENGTH = 16
_RUNS_PER_TASK = 1024


def nearest_neighbours(
    points: DataFrame, id_column: str, coordinates: Sequence[str], k: int, extent: float
) -> DataFrame:
    """Return ``rank``, ``neighbour`` and ``distance`` for each point's ``k`` nearest neighbours, breaking ties by id.

    Supports up to five coordinates, each between 0 and ``extent``.
    """
    n_nearest = k + 1
    # Ties are broken by id, so only the first k + 1 points at a location can be a neighbour of any point.
    targets = top_per_group(
        points.select(id_column, *coordinates),
        coordinates,
        [id_column],
        n_nearest,
        "_copy_no",
    )
    targets = materialize(_with_search_radius(targets, coordinates, n_nearest, extent))
    locations = targets.filter(F.col("_copy_no") == 1).select(
        *coordinates, "_radius", "_width"
    )
    target = F.struct(
        F.col(id_column).alias("neighbour"), F.struct(*coordinates).alias("_other")
    )
    runs = targets.groupBy("_run").agg(
        F.collect_list(target).alias("_in"),
        F.struct(*(F.min(name).alias(name) for name in coordinates)).alias("_low"),
        F.struct(*(F.max(name).alias(name) for name in coordinates)).alias("_high"),
    )
    candidates = (
        join_group_aggregates(
            _runs_in_reach(locations, runs, coordinates, n_nearest),
            runs.select("_run", "_in"),
            ["_run"],
        )
        .select(*coordinates, "_radius", F.inline("_in"))
        .withColumn("distance", _distance_to(F.col("_other"), coordinates))
        .filter(F.col("distance") <= F.col("_radius"))
    )
    nearest = (
        top_per_group(
            candidates, coordinates, ["distance", "neighbour"], n_nearest, "rank"
        )
        .groupBy(*coordinates)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "_nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter(
            "_nearest", lambda candidate: candidate["neighbour"] != F.col(id_column)
        ),
        1,
        k,
    )
    return (
        join_group_aggregates(points, nearest, coordinates)
        .select(id_column, F.posexplode(neighbours).alias("_index", "_found"))
        .select(
            id_column,
            (F.col("_index") + 1).alias("rank"),
            "_found.neighbour",
            "_found.distance",
        )
    )


def _distance_to(other: Column, coordinates: Sequence[str]) -> Column:
    return euclidean_norm(F.col(name) - other[name] for name in coordinates)


def _runs_in_reach(
    locations: DataFrame, runs: DataFrame, coordinates: Sequence[str], wanted: int
) -> DataFrame:
    """Tighten each location's ``_radius`` and pair the location with every ``_run`` whose bounding box is in range."""
    # Cell widths are powers of two between EPSILON and the extent, so there are a few dozen at most.
    widths = F.lit(
        [width for (width,) in locations.select("_width").distinct().collect()]
    ).cast("array<double>")
    cells = [f"_{name}_cell" for name in coordinates]

    def to_cell(point: Column) -> Column:
        return F.struct(
            *(
                F.floor(point[name] / F.col("_width")).alias(cell)
                for name, cell in zip(coordinates, cells)
            )
        )

    occupied_cells = F.inline(F.array_distinct(F.transform("_in._other", to_cell)))
    boxes = runs.withColumns(
        {"_width": F.explode(widths), "_suffices": F.size("_in") >= wanted}
    )
    grid_index = boxes.select(
        "_run", "_low", "_high", "_suffices", "_width", occupied_cells
    )
    probes = _explode_search_cells(locations, coordinates, cells)
    pairs = fan_out_join(grid_index, "_run", probes, ["_width", *cells], _RUNS_PER_TASK)
    offsets = [
        (F.col("_low")[name] - F.col(name), F.col(name) - F.col("_high")[name])
        for name in coordinates
    ]
    min_dist = euclidean_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in offsets
    )
    max_dist = (
        euclidean_norm(F.least(below, above) for below, above in offsets) + EPSILON
    )
    radius = F.least("_radius", F.when(F.col("_suffices"), max_dist))
    pairs = pairs.filter(min_dist <= F.col("_radius")).select(
        *coordinates, "_run", min_dist.alias("_near"), radius.alias("_radius")
    )
    pairs = materialize(pairs.distinct())
    min_radii = pairs.groupBy(*coordinates).agg(F.min("_radius").alias("_radius"))
    return join_group_aggregates(pairs.drop("_radius"), min_radii, coordinates).filter(
        F.col("_near") <= F.col("_radius")
    )


def _with_search_radius(
    targets: DataFrame, coordinates: Sequence[str], wanted: int, extent: float
) -> DataFrame:
    """Add a ``_radius`` guaranteed to contain ``wanted`` targets, the search grid's cell ``_width``, and a ``_run`` id.

    Any ``wanted`` targets give a valid upper bound on the radius, so partition boundaries do not affect correctness.
    """
    curve_window = Window.partitionBy("_block").orderBy("_curve", *coordinates)
    sliding_window = curve_window.rowsBetween(-2 * wanted, 2 * wanted)
    run_index = F.floor(F.row_number().over(curve_window) / max(wanted, _RUN_LENGTH))
    distances = F.sort_array(
        F.transform("_nearby", lambda other: _distance_to(other, coordinates))
    )
    max_radius = F.lit(extent * len(coordinates) ** 0.5)
    return (
        targets.withColumn(
            "_curve", z_order([F.col(name) / extent for name in coordinates])
        )
        .repartitionByRange("_curve", *coordinates)
        .withColumn("_block", F.spark_partition_id())
        .withColumn(
            "_nearby", F.collect_list(F.struct(*coordinates)).over(sliding_window)
        )
        .withColumn("_run", F.shiftleft(F.col("_block").cast("bigint"), 32) + run_index)
        .withColumn(
            "_radius", F.coalesce(F.get(distances, wanted - 1), max_radius) + EPSILON
        )
        .withColumn("_width", F.pow(2.0, F.ceil(F.log2("_radius"))))
        .drop("_curve", "_block", "_nearby")
    )


def _explode_search_cells(
    locations: DataFrame, coordinates: Sequence[str], cells: Sequence[str]
) -> DataFrame:
    """Return one row per grid cell that a location's radius intersects, at most three along each axis."""
    radius, width = F.col("_radius"), F.col("_width")
    axis_distances = []
    for name, cell in zip(coordinates, cells):
        coord = F.col(name)
        cell_range = F.sequence(
            F.floor((coord - radius) / width), F.floor((coord + radius) / width)
        )
        locations = locations.withColumn(cell, F.explode(cell_range))
        axis_distances.append(
            F.greatest(
                F.col(cell) * width - coord,
                coord - (F.col(cell) + 1) * width,
                F.lit(0.0),
            )
        )
    return locations.filter(euclidean_norm(axis_distances) <= radius)
