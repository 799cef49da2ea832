"""Repeatable k-means.

MLlib seeds its clusters from a sample that depends on partitioning. Here the start is a cut into groups
of equal size and the means are exact, so the same points give the same clusters on any cluster, and the
result is never worse than that cut. Each pass is one aggregation that returns a row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caregauge.functions.aggregates import exact_mean
from caregauge.functions.geometry import EPSILON, euclidean_norm
from caregauge.operators.ordered import with_running_columns, position
from caregauge.sources.folders import materialize

Centroid = tuple[float, ...]


def kmeans(
    points: DataFrame,
    id_column: str,
    coordinates: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> DataFrame:
    """Add ``cluster_no``, from 1 by the mean of the first coordinate, and ``distance`` to the cluster's mean.

    There are ``k`` non-empty clusters, or one for each distinct point if those are fewer. At most the share
    ``tolerance`` of the points is nearer to another cluster's mean than to its own.
    """
    points = materialize(points)
    n_points = points.count()
    if n_points == 0:
        return points.withColumns(
            {
                "cluster_no": F.lit(None).cast("int"),
                "distance": F.lit(None).cast("double"),
            }
        )

    mean = F.struct(*(exact_mean(F.col(name)) for name in coordinates)).alias("mean")
    cuts = _split_into_quantiles(points, [coordinates[0], id_column], n_points, k).agg(
        mean
    )
    centres = sorted(tuple(row.mean) for row in cuts.collect())

    # The last pass's assignment, if it filled every cluster. The centres are then the means of its clusters.
    candidate = None
    for _ in range(max_passes):
        assignment = _nearest(centres, coordinates)["cluster"]
        moved = F.lit(True) if candidate is None else F.col("_cluster") != candidate
        assigned = points.withColumn("_cluster", assignment).groupBy("_cluster")
        clusters = sorted(
            assigned.agg(mean, F.count_if(moved).alias("moved")).collect()
        )
        if (
            candidate is not None
            and sum(row.moved for row in clusters) <= tolerance * n_points
        ):
            return _label_points(points, candidate, centres, coordinates)

        candidate = assignment if len(clusters) == len(centres) else None
        centres = [tuple(row.mean) for row in clusters]
        if len(centres) < k and (seed := _farthest_point(points, centres, coordinates)):
            candidate, centres = None, [*centres, seed]
    raise RuntimeError(f"k-means did not settle in {max_passes} passes")


def _split_into_quantiles(
    points: DataFrame, order: Sequence[str], n_points: int, k: int
) -> GroupedData:
    ranked = with_running_columns(
        points.withColumn("_all", F.lit(0)),
        ["_all"],
        order,
        split=True,
        _rank=position(),
    )
    return ranked.groupBy(F.floor((F.col("_rank") - 1) * k / n_points))


def _distance(centre: Sequence[float | Column], coordinates: Sequence[str]) -> Column:
    return euclidean_norm(F.col(name) - at for name, at in zip(coordinates, centre))


def _nearest(centres: Sequence[Centroid], coordinates: Sequence[str]) -> Column:
    """The ``distance`` to the nearest centre, and that centre's index as ``cluster``."""
    options = (
        F.struct(
            _distance(centre, coordinates).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centre in enumerate(centres)
    )
    return F.array_min(F.array(*options))


def _farthest_point(
    points: DataFrame, centres: Sequence[Centroid], coordinates: Sequence[str]
) -> Centroid | None:
    """A seed for an empty cluster; none if every point already lies on a centre."""
    distance, *point = points.agg(
        F.max(F.struct(_nearest(centres, coordinates)["distance"], *coordinates))
    ).first()[0]
    return tuple(point) if distance > len(coordinates) * EPSILON else None


def _label_points(
    points: DataFrame,
    assignment: Column,
    means: Sequence[Centroid],
    coordinates: Sequence[str],
) -> DataFrame:
    in_sequence = sorted(range(len(means)), key=lambda cluster: means[cluster])
    cluster_no = F.array_position(F.lit(in_sequence), assignment).cast("int")
    own_mean = F.element_at(
        F.lit([list(means[cluster]) for cluster in in_sequence]), F.col("cluster_no")
    )
    distance = _distance(
        [own_mean[axis] for axis in range(len(coordinates))], coordinates
    )
    return points.withColumn("cluster_no", cluster_no).withColumn("distance", distance)
