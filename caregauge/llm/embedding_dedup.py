"""Exact near-duplicate detection on embeddings, using dual-tree traversal of a cover tree.

Spark traverses pairs of nodes from :mod:`cover_levels`, comparing only their centres and radii. A pair is pruned if
the lower bound on its distance is too large, and accepted in full if the upper bound is small enough, so a dense
cluster of near-duplicates is counted and connected without enumerating its pairs. Only undecided leaf pairs are
batched into tasks, which receive those leaves' points and continue the traversal in :mod:`cover_tree`.

The cost depends on how effective pruning is. Vectors spread uniformly over many dimensions each become their own
centre: the result is still exact and the tasks are balanced, but the cost is quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregauge.llm.batches import lengths_to_offsets, run_starts
from caregauge.llm.cover_levels import (
    CoverLevels,
    build_levels,
    split_tile,
    group_into_tiles,
    to_vector_matrix,
)
from caregauge.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    iter_linked_nodes,
    normalize_vectors,
    iter_candidate_pairs,
)
from caregauge.llm.forest import UnionFind
from caregauge.operators.components import connected_components
from caregauge.operators.joins import prevent_broadcast, join_group_aggregates
from caregauge.sources.folders import materialize

# Each row holds one of: neighbour counts for fully linked nodes, nodes to expand at the next level, or a leaf task.
_TILE_RESULT_SCHEMA = (
    "gains array<struct<level: int, centre: bigint, root: bigint, n_near: bigint>>, "
    "left array<bigint>, right array<bigint>, undecided binary, n_left_points bigint, n_right_points bigint"
)
_TASK_KEY = ["group", "left_piece", "right_piece"]


@dataclass(frozen=True)
class TraversalResult:
    """The links resolved in the upper levels of the tree, and the remaining leaf tasks.

    Attributes:
        gains: Neighbour count increments, keyed by node ``level`` and ``centre``. Every point under the node gains
            ``n_near`` neighbours (which may include itself) and is connected to the point ``root``.
        tasks: Batches of ``left`` and ``right`` leaves, with their point counts ``n_left_points`` and
            ``n_right_points`` and an ``undecided`` bitmask of the leaf pairs still to compare.
    """

    gains: DataFrame
    tasks: DataFrame


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.9, cell_rows: int = 8192
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id``, with ``n_links``, ``component_id`` (the lowest id in the component) and ``kept``.
    Two vectors are linked if their cosine similarity, in double precision, is greater than or equal to ``threshold``.
    No task holds more than a small multiple of ``cell_rows`` distinct vectors.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null id. Vectors
    of different dimensions are never linked. Rows that share an id are deduplicated by keeping the maximum vector.
    """
    rows = vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < np.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    rows = materialize(
        rows.withColumn("content", F.when(is_valid, F.md5(F.to_json("vector"))))
    )
    by_content = rows.dropna(subset="content").groupBy("content", "vector")
    points = materialize(
        by_content.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    max_distance = float(cosine_to_distance(threshold))
    tree = build_levels(
        points.drop("content"),
        cell_rows,
        leaf_radius=max_distance / 2 - DISTANCE_TOLERANCE,
    )
    traversal = traverse(tree, max_distance, cell_rows)
    ancestors = tree.points.select("id", F.posexplode("path").alias("level", "centre"))
    neighbour_counts = traversal.gains.groupBy("level", "centre").agg(
        F.sum("n_near").alias("n_near")
    )
    node_links = join_group_aggregates(
        ancestors, neighbour_counts, ["level", "centre"]
    ).select("id", "centre", "n_near")
    leaf_links = _run_leaf_tasks(tree, traversal.tasks, threshold, cell_rows)
    links = materialize(
        leaf_links.union(node_links).union(
            traversal.gains.select("centre", "root", F.lit(0))
        )
    )

    components = connected_components(links, "id", "root").toDF("id", "component")
    point_stats = (
        links.groupBy("id")
        .agg(F.sum("n_near").alias("n_near"))
        .join(components, "id", "left")
    )
    point_stats = points.select("id", "content").join(point_stats, "id")
    component = F.coalesce("component", "id", "vec_id")
    return join_group_aggregates(
        rows.drop("vector"), point_stats, ["content"], "left"
    ).select(
        "vec_id",
        F.coalesce(F.col("n_near") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def traverse(tree: CoverLevels, max_distance: float, cell_rows: int) -> TraversalResult:
    """Run a dual-tree traversal from each root paired with itself, linking points within ``max_distance``."""
    schema = to_arrow_schema(StructType.fromDDL(_TILE_RESULT_SCHEMA))

    def classify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_classify_node_pairs(tile, max_distance, cell_rows)), schema
        )

    frontier = tree.nodes[0].withColumns(
        {"group": F.col("id"), "on_right": F.lit(None).cast("boolean")}
    )
    level_results, leaves = [], []
    for nodes, children in zip(tree.nodes, [*tree.nodes[1:], None]):
        classified = group_into_tiles(frontier, cell_rows).applyInArrow(
            classify_tile, _TILE_RESULT_SCHEMA
        )
        level_results.append(
            materialize(classified.withColumn("group", F.monotonically_increasing_id()))
        )
        if children is not None:
            leaves.append(nodes.where("NOT inner").withColumn("parent", F.col("id")))
            pending = (
                level_results[-1]
                .where("left IS NOT NULL AND undecided IS NULL")
                .select("group", _members("parent"))
            )
            frontier = materialize(
                pending.drop("slot").join(
                    reduce(DataFrame.unionByName, leaves, children), "parent"
                )
            )
    rekeyed_dfs = (
        df.withColumn("group", F.col("group") * len(level_results) + level)
        for level, df in enumerate(level_results)
    )
    all_results = reduce(DataFrame.union, rekeyed_dfs)
    return TraversalResult(
        all_results.select(F.inline("gains")),
        all_results.dropna(subset="undecided").drop("gains"),
    )


def _members(output_col: str) -> Column:
    """Explode a tile result into one row per node. If ``right`` is null, the left nodes are marked for a self-join."""

    def to_structs(nodes_col: str, on_right: Column) -> Column:
        structs = F.transform(
            nodes_col,
            lambda node, index: F.struct(
                node.alias(output_col), index.alias("slot"), on_right
            ),
        )
        return F.coalesce(structs, F.array())

    left_flag = F.when(F.col("right").isNotNull(), False)
    return F.inline(
        F.concat(
            to_structs("left", left_flag.alias("on_right")),
            to_structs("right", F.lit(True).alias("on_right")),
        )
    )


def _classify_node_pairs(
    tile: pa.Table, max_distance: float, cell_rows: int
) -> Iterator[dict]:
    """Classify all node pairs in a tile, yielding neighbour counts, node expansions and leaf tasks."""
    is_diagonal = tile["diagonal"][0].as_py()
    ids, radius, weight, on_right = (
        tile[name].to_numpy() for name in ("id", "radius", "weight", "on_right")
    )
    left = np.flatnonzero(~on_right)
    right = np.flatnonzero(on_right | is_diagonal)
    centres = normalize_vectors(to_vector_matrix(tile))
    undecided = np.zeros((len(left), len(right)), bool)
    n_near = np.zeros_like(weight)
    union_find = UnionFind(len(tile))
    for a, b, all_linked in iter_candidate_pairs(
        centres[left], radius[left], centres[right], radius[right], max_distance
    ):
        is_canonical = (a <= b) | (not is_diagonal)
        undecided[a, b] = is_canonical & ~all_linked
        a = left[a[is_canonical & all_linked]]
        b = right[b[is_canonical & all_linked]]
        np.add.at(n_near, a, weight[b])
        np.add.at(n_near, b, weight[a] * (a != b))
        union_find.link(a, b)
    neighbour_counts = pa.table(
        {
            "level": tile["level"],
            "centre": ids,
            "root": ids[union_find.roots],
            "n_near": n_near,
        }
    )
    yield {"gains": neighbour_counts.filter(n_near > 0).to_pylist()}
    yield from _plan_node_expansions(tile.take(left), tile.take(right), undecided)
    yield from _plan_leaf_tasks(tile.take(left), tile.take(right), undecided, cell_rows)


def _plan_node_expansions(
    left: pa.Table, right: pa.Table, undecided: np.ndarray
) -> Iterator[dict]:
    """Yield each inner node with its undecided partners, and separately on its own if it is paired with itself.

    The yielded pairs are cleared from ``undecided`` in place.
    """
    for side, other_side, pair_mask in (
        (left, right, undecided),
        (right, left, undecided.T),
    ):
        for index in np.flatnonzero(side["inner"].to_numpy() & pair_mask.any(axis=1)):
            node = side["id"][index].as_py()
            partners = other_side["id"].to_numpy()[pair_mask[index]]
            pair_mask[index] = False
            if node in partners:
                yield {"left": [node]}
            if len(partners := partners[partners != node]):
                yield {"left": [node], "right": partners}


def _plan_leaf_tasks(
    left: pa.Table, right: pa.Table, undecided: np.ndarray, cell_rows: int
) -> Iterator[dict]:
    """Batch the undecided leaf pairs into tasks, each containing only the leaves it needs to compare."""
    left_sizes = left["n_points"].to_numpy()
    right_sizes = right["n_points"].to_numpy()
    for batch in _batch_leaves(undecided.any(axis=1), left_sizes, cell_rows):
        for columns in _batch_leaves(
            undecided[batch].any(axis=0), right_sizes, cell_rows
        ):
            rows = batch[undecided[np.ix_(batch, columns)].any(axis=1)]
            yield {
                "left": left["id"].to_numpy()[rows],
                "right": right["id"].to_numpy()[columns],
                "undecided": np.packbits(undecided[np.ix_(rows, columns)]).tobytes(),
                "n_left_points": left_sizes[rows].sum(),
                "n_right_points": right_sizes[columns].sum(),
            }


def _batch_leaves(
    mask: np.ndarray, sizes: np.ndarray, cell_rows: int
) -> Iterator[np.ndarray]:
    """Yield the selected leaves in batches of at most ``cell_rows`` points. An oversized leaf gets its own batch."""
    leaves = np.flatnonzero(mask)
    while len(leaves):
        batch, leaves = np.split(
            leaves,
            [
                max(
                    np.searchsorted(np.cumsum(sizes[leaves]), cell_rows, side="right"),
                    1,
                )
            ],
        )
        yield batch


def _run_leaf_tasks(
    tree: CoverLevels, tasks: DataFrame, threshold: float, cell_rows: int
) -> DataFrame:
    """Run the leaf tasks, returning rows of point ``id``, a connected ``root`` and the neighbour count ``n_near``.

    Oversized leaves are hash-partitioned across multiple tasks.
    """
    for side in ("left", "right"):
        partition_ids = F.sequence(
            F.lit(0), F.ceil(F.col(f"n_{side}_points") / cell_rows) - 1
        )
        tasks = tasks.withColumn(f"{side}_piece", F.explode(partition_ids))
    partition_id = F.when(F.col("on_right"), F.col("right_piece")).otherwise(
        F.col("left_piece")
    )
    task_leaves = tasks.select(*_TASK_KEY, _members("leaf")).withColumn(
        "piece", partition_id
    )
    leaf_sizes = (
        reduce(DataFrame.union, tree.nodes)
        .where("NOT inner")
        .select(F.col("id").alias("leaf"), "n_points")
    )
    points = join_group_aggregates(
        tree.points.withColumn("leaf", F.element_at("path", -1)), leaf_sizes, ["leaf"]
    )
    points = points.withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.ceil(F.col("n_points") / cell_rows))
    )
    task_points = points.drop("path", "n_points").join(
        prevent_broadcast(task_leaves), ["leaf", "piece"]
    )
    masks = tasks.select(*(F.col(name).alias(name) for name in _TASK_KEY), "undecided")
    cogrouped = task_points.groupBy(_TASK_KEY).cogroup(masks.groupBy(_TASK_KEY))
    schema = "id bigint, root bigint, n_near bigint"
    return cogrouped.applyInArrow(
        lambda members, task: _compute_leaf_links(members, task, threshold), schema
    )


class _LeafTrees:
    """In-memory cover trees for a batch of leaves, one per leaf, with each node's vector count including duplicates."""

    def __init__(self, members: pa.Table):
        is_centre = members["id"].to_numpy() == members["leaf"].to_numpy()
        members = members.take(np.lexsort([~is_centre, members["slot"].to_numpy()]))
        self.ids = members["id"].to_numpy()
        self.leaf = members["leaf"].to_numpy()
        self.roots = run_starts(self.leaf)
        self.tree = CoverTree.grow(to_vector_matrix(members), self.roots)
        cumulative_copies = lengths_to_offsets(
            members["copies"].to_numpy()[self.tree.order]
        )
        self.weight = (
            cumulative_copies[self.tree.start + self.tree.count]
            - cumulative_copies[self.tree.start]
        )


def _compute_leaf_links(
    members: pa.Table, task: pa.Table, threshold: float
) -> pa.Table:
    """Reduce a task's linked node pairs to a neighbour count and a union-find root for each point."""
    ids = np.unique(members["id"].to_numpy())
    n_near = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    if all(map(len, split_tile(members))):
        left, right = sides = list(map(_LeafTrees, split_tile(members)))
        pair_mask = np.unpackbits(np.frombuffer(task["undecided"][0].as_py(), np.uint8))
        vertices = [ids.searchsorted(side.ids) for side in sides]
        neighbour_counts = [0 * side.weight for side in sides]
        for a, b in iter_linked_nodes(
            left.tree,
            right.tree,
            threshold,
            *np.divmod(np.flatnonzero(pair_mask), len(right.roots)),
        ):
            a_centres = left.tree.centre[a]
            b_centres = right.tree.centre[b]
            np.add.at(neighbour_counts[0], a, right.weight[b])
            # Pairs within the same leaf are visited in both directions, so skip them here to avoid double counting.
            np.add.at(
                neighbour_counts[1],
                b,
                left.weight[a] * (left.leaf[a_centres] != right.leaf[b_centres]),
            )
            union_find.link(vertices[0][a_centres], vertices[1][b_centres])
        for side, side_counts, side_vertices in zip(sides, neighbour_counts, vertices):
            nodes = np.flatnonzero(side_counts)
            descendants = side_vertices[side.tree.points_under(nodes)]
            ancestors = np.repeat(nodes, side.tree.count[nodes])
            np.add.at(n_near, descendants, side_counts[ancestors])
            union_find.link(descendants, side_vertices[side.tree.centre[ancestors]])
    return pa.table(
        {"id": ids, "root": ids[union_find.roots], "n_near": n_near}
    ).filter(n_near > 0)
