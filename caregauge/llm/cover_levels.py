"""Build the upper levels of a cover tree as DataFrames.

A node is a ball centred on one of its points. Its children form an epsilon-net at half its radius: every point is
within that distance of a child's centre, the centres are further apart than that, and the node's own centre is one
of them. Nets are built iteratively. Each round samples candidate centres from the unassigned points, drops those too
close to another candidate, and assigns points to the remaining centres. The sample size grows geometrically, so few
rounds are needed.

A node is identified by its centre's id and its level. It becomes a leaf once it fits in a task, or once all its
points are known to link with each other.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from caregauge.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    greedy_net,
    row_chunks,
    normalize_vectors,
)
from caregauge.llm.words import splitmix64
from caregauge.operators.joins import join_group_aggregates
from caregauge.sources.folders import materialize

_SAMPLE_GROWTH_FACTOR = 8
_DISTANCE_SENTINEL = 3.0
_CENTRE_CANDIDATE_SCHEMA = "id bigint, centre bigint, distance double"


@dataclass(frozen=True)
class CoverLevels:
    """The upper levels of a cover tree.

    Attributes:
        points: The input points, each with the ``path`` of centre ids from its root to its leaf.
        nodes: One DataFrame per level, with each node's ``level``, centre ``id`` and ``vector``, ``parent`` id,
            ``radius``, ``n_points``, ``weight`` (the point count including duplicates) and ``inner`` (non-leaf) flag.
    """

    points: DataFrame
    nodes: list[DataFrame]


def build_levels(points: DataFrame, cell_rows: int, leaf_radius: float) -> CoverLevels:
    """Build one tree per vector dimension from deduplicated points with ``id``, ``copies`` and ``vector`` columns."""
    root_columns = {
        "group": F.size("vector").cast("bigint"),
        "limit": F.lit(_DISTANCE_SENTINEL),
    }
    pending = points.withColumns(
        root_columns | {"path": F.array().cast("array<bigint>")}
    )
    leaf_point_dfs = []
    levels = []
    is_inner = (F.col("n_points") > cell_rows) & (
        F.col("radius") > max(leaf_radius, DISTANCE_TOLERANCE)
    )
    for level in count():
        assigned = _assign_centres(pending, cell_rows).withColumn(
            "path", F.array_append("path", F.col("centre"))
        )
        node_stats = assigned.groupBy(
            F.col("centre").alias("id"), F.col("group").alias("parent")
        ).agg(
            F.max("distance").alias("radius"),
            F.count("*").alias("n_points"),
            F.sum("copies").alias("weight"),
        )
        nodes = node_stats.join(
            assigned.filter("id = centre").select("id", "vector"), "id"
        )
        levels.append(
            materialize(nodes.withColumns({"level": F.lit(level), "inner": is_inner}))
        )
        if levels[-1].filter("inner").isEmpty():
            return CoverLevels(
                reduce(
                    DataFrame.union,
                    leaf_point_dfs,
                    assigned.select(*points.columns, "path"),
                ),
                levels,
            )
        child_limits = (
            levels[-1]
            .filter("inner")
            .select(F.col("id").alias("centre"), (F.col("radius") / 2).alias("limit"))
        )
        with_limits = join_group_aggregates(
            assigned.drop("group", "limit", "distance"),
            child_limits,
            ["centre"],
            "left",
        )
        with_limits = materialize(with_limits.withColumnRenamed("centre", "group"))
        leaf_point_dfs.append(
            with_limits.filter("limit IS NULL").select(*points.columns, "path")
        )
        pending = with_limits.dropna(subset="limit")


def group_into_tiles(df: DataFrame, cell_rows: int) -> GroupedData:
    """Partition each ``group`` into tiles (pairs of bounded-size blocks) so that every pair to compare shares a tile.

    Rows where ``on_right`` is false are compared with rows where it is true. If it is null, the group is compared
    with itself, and a ``diagonal`` tile represents the pairs among its left rows.
    """
    on_right = F.col("on_right")
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    n_left, n_right = (
        F.ceil(F.count_if(~on_right.eqNullSafe(opposite)) / cell_rows)
        for opposite in (True, False)
    )
    block_counts = (
        df.groupBy("group")
        .agg(n_left.alias("n_left"), n_right.alias("n_right"))
        .filter("n_left * n_right > 0")
    )
    n_own_blocks = F.when(on_right, F.col("n_right")).otherwise(F.col("n_left"))
    replicated = join_group_aggregates(df, block_counts, ["group"]).select(
        *df.columns,
        F.when(F.col("id") == F.col("group"), 0)
        .otherwise(F.pmod(F.xxhash64("id"), n_own_blocks))
        .alias("own_block"),
        F.explode(
            F.sequence(F.lit(0), F.col("n_left") + F.col("n_right") - n_own_blocks - 1)
        ).alias("other_block"),
    )
    with_sides = replicated.withColumns(
        {
            "on_right": F.coalesce(on_right, other_block < own_block),
            "diagonal": on_right.isNull() & (own_block == other_block),
        }
    )
    block_keys = {
        "left_block": F.when(on_right, other_block).otherwise(own_block),
        "right_block": F.when(on_right, own_block).otherwise(other_block),
    }
    return (
        with_sides.withColumns(block_keys)
        .drop("own_block", "other_block")
        .groupBy("group", *block_keys)
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its left and right rows."""
    return tile.filter(pc.invert(tile["on_right"])), tile.filter(tile["on_right"])


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column of a non-empty table to a float64 matrix."""
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _assign_centres(points: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each point a ``centre`` from its ``group`` and add the ``distance`` to it, which is at most ``limit``."""
    assigned_dfs = []
    for round_no in count():
        group_sizes = points.groupBy("group").count()
        sample_bucket = F.pmod(F.xxhash64("id", "path", F.lit(round_no)), "count")
        is_sampled = (
            sample_bucket < cell_rows * float(_SAMPLE_GROWTH_FACTOR) ** round_no
        ) | (F.col("id") == F.col("group"))
        tile_columns = ["group", "limit", "id", "vector"]
        candidates = (
            join_group_aggregates(points, group_sizes, ["group"])
            .filter(is_sampled)
            .select(tile_columns)
        )
        candidate_tiles = group_into_tiles(
            candidates.withColumn("on_right", F.lit(None).cast("boolean")), cell_rows
        )
        centres = materialize(
            candidates.join(
                candidate_tiles.applyInArrow(_find_redundant_candidates, "id bigint"),
                "id",
                "anti",
            )
        )

        non_centres = (
            points.select(tile_columns)
            .join(centres.select("id"), "id", "anti")
            .withColumn("on_right", F.lit(False))
        )
        tiles = group_into_tiles(
            non_centres.unionByName(centres.withColumn("on_right", F.lit(True))),
            cell_rows,
        )
        matches = tiles.applyInArrow(
            lambda tile: _find_nearest_centres(*split_tile(tile)),
            _CENTRE_CANDIDATE_SCHEMA,
        )
        matches = matches.union(centres.select("id", "id", F.lit(0.0)))
        nearest = (
            matches.groupBy("id")
            .agg(F.min(F.struct("distance", "centre")).alias("best"))
            .select("id", "best.*")
        )
        with_centres = materialize(points.join(nearest, "id", "left"))
        assigned_dfs.append(with_centres.dropna(subset="centre"))
        points = with_centres.filter("centre IS NULL").select(points.columns)
        if points.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)


def _find_redundant_candidates(tile: pa.Table) -> pa.Table:
    """Return the ids of candidates within ``limit`` of an earlier candidate.

    The group's own centre is ordered first, and the rest are ordered by block number.
    """
    if not tile["diagonal"][0].as_py():
        earlier, later = split_tile(tile)
        return _find_nearest_centres(later, earlier).select(["id"])
    ids = tile["id"].to_numpy()
    order = np.lexsort([splitmix64(ids), ids != tile["group"].to_numpy()])
    assignments = greedy_net(
        normalize_vectors(to_vector_matrix(tile))[order], tile["limit"][0].as_py()
    )
    return pa.table({"id": ids[order[assignments != np.arange(len(ids))]]})


def _find_nearest_centres(left: pa.Table, right: pa.Table) -> pa.Table:
    """Return each left row's nearest right row and the distance to it, omitting matches beyond ``limit``."""
    if not (len(left) and len(right)):
        return pa.table(
            {"id": left["id"][:0], "centre": right["id"][:0], "distance": np.empty(0)}
        )
    points = normalize_vectors(to_vector_matrix(left))
    centres = normalize_vectors(to_vector_matrix(right))
    chunks = row_chunks(np.arange(len(points)), len(centres))
    nearest = np.concatenate(
        [(points[rows] @ centres.T).argmax(axis=1) for rows in chunks]
    )
    distances = np.linalg.norm(points - centres[nearest], axis=1)
    matches = pa.table(
        {"id": left["id"], "centre": right["id"].take(nearest), "distance": distances}
    )
    return matches.filter(distances <= left["limit"][0].as_py())
