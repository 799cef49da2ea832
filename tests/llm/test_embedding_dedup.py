import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caregauge.llm.cover_levels import build_levels
from caregauge.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    iter_linked_nodes,
    normalize_vectors,
)
from caregauge.llm.embedding_dedup import find_embedding_duplicates, traverse
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_unit_vectors(seed: int, dimensions: int, n: int) -> np.ndarray:
    """Generate unit vectors: random points, a tight cluster, a cluster as wide as the threshold, and exact duplicates."""
    rng = np.random.default_rng(seed)
    scattered = rng.normal(size=(n, dimensions))
    clusters = [
        scattered[i] + spread * rng.normal(size=(n // 2, dimensions))
        for i, spread in enumerate((0.01, 0.3))
    ]
    points = rng.permutation(
        np.vstack([scattered, *clusters, scattered[:9], scattered[[3] * 30]])
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_nodes_cover_their_points_and_radii_halve():
    points = generate_unit_vectors(0, 6, 300)
    tree = CoverTree.grow(points)
    for node in np.flatnonzero(tree.count > 1)[:, None]:
        point_ids = tree.points_under(node)
        children = tree.opened(node)
        assert (
            np.linalg.norm(points[point_ids] - tree.balls(node)[0], axis=1).max()
            <= tree.radius[node] + 1e-7
        )
        assert sorted(tree.points_under(children)) == sorted(point_ids)
        assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-7


@pytest.mark.parametrize(
    "dimensions, threshold", [(2, 0.99), (5, 0.9), (64, 0.9), (8, -0.5)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    points = generate_unit_vectors(1, dimensions, 300)
    left = CoverTree.grow(points[:400])
    right = CoverTree.grow(points[200:])
    is_similar = points[:400] @ points[200:].T >= threshold
    pair_counts = np.zeros((400, len(points) - 200), int)
    pairs = np.hstack(
        list(iter_linked_nodes(left, right, threshold, *np.zeros((2, 1), int)))
    ).T[:, :, None]
    for a, b in pairs:
        pair_counts[np.ix_(left.points_under(a), right.points_under(b))] += 1
    assert (pair_counts == is_similar).all() and len(pairs) < is_similar.sum()


def create_embedding_df(spark, points: np.ndarray):
    columns = {
        "id": np.arange(len(points)),
        "copies": np.ones(len(points), int),
        "vector": points.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))


def test_build_levels_produces_nested_nets_with_halving_radii(spark):
    points = generate_unit_vectors(3, 5, 200)
    tree = build_levels(
        create_embedding_df(spark, points), cell_rows=30, leaf_radius=0.2
    )
    levels = [collect_by_id(nodes, "id") for nodes in tree.nodes]
    paths = dict(collect_sorted_tuples(tree.points, "id", "path"))
    assert len(levels) > 2 and sorted(paths) == list(range(len(points)))
    for point_id, path in paths.items():
        nodes = [level[centre] for level, centre in zip(levels, path)]
        assert all(
            np.linalg.norm(points[point_id] - node.vector) <= node.radius + 1e-12
            for node in nodes
        )
        assert [node.inner for node in nodes] == [*[True] * (len(path) - 1), False]
    for parents, level in zip(levels, levels[1:]):
        for parent in (node for node in parents.values() if node.inner):
            children = [node.id for node in level.values() if node.parent == parent.id]
            distances = cosine_to_distance(
                points[children] @ points[children].T
            ) + 2 * np.eye(len(children))
            assert parent.id in children
            assert (
                max(level[child].radius for child in children)
                <= parent.radius / 2
                < distances.min()
            )


@pytest.mark.parametrize("spread, most", [(0.02, 0), (0.25, 0.1)])
def test_traversal_prunes_most_pairs_of_clustered_points(spark, spread, most):
    rng = np.random.default_rng(4)
    points = normalize_vectors(
        np.repeat(rng.normal(size=(300, 128)), 40, axis=0)
        + spread * rng.normal(size=(12_000, 128))
    )
    tree = build_levels(
        create_embedding_df(spark, points), cell_rows=1_000, leaf_radius=0.2
    )
    tasks = traverse(tree, float(cosine_to_distance(0.95)), cell_rows=1_000).tasks
    n_pairs = (
        tasks.agg(F.sum(F.col("n_left_points") * F.col("n_right_points"))).first()[0]
        or 0
    )
    assert n_pairs <= most * len(points) ** 2


@pytest.mark.parametrize("dimensions, cell_rows", [(4, 25), (32, 60)])
def test_matches_brute_force_with_multiple_levels(spark, dimensions, cell_rows):
    points = generate_unit_vectors(2, dimensions, 120)
    adjacency = {
        i: set(np.flatnonzero(row >= 0.9).tolist()) - {i}
        for i, row in enumerate(points @ points.T)
    }
    component_ids = find_connected_components(adjacency)
    rows = [(i, (point * (1 + i % 3)).tolist()) for i, point in enumerate(points)]
    result = find_embedding_duplicates(
        create_inline_table(spark, rows, SCHEMA), cell_rows=cell_rows
    )
    assert collect_sorted_tuples(result) == [
        (i, len(adjacency[i]), component_ids[i], component_ids[i] == i)
        for i in adjacency
    ]


def test_handles_edge_case_vectors_and_threshold_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    valid_rows = [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 0.0, -1.001]),
        (23, [3.0, 1.0]),
    ]
    valid_rows += [
        (24, [1e300, 1e300]),
        (25, [1e-300, 1e-300]),
        (25, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    below_threshold = 0.9 - 8e-15
    valid_rows += [
        (26, [1.0, 0.0, 0.0, 0.0]),
        (27, [below_threshold, (1 - below_threshold**2) ** 0.5, 0.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        create_inline_table(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA),
        "id vector kept",
    )
    assert collect_sorted_tuples(
        find_embedding_duplicates(vectors), "vec_id", "n_links", "component_id"
    ) == [
        (None, 0, None),
        *((i, 0, i) for i in range(len(invalid_vectors))),
        *[
            (20, 1, 20),
            (21, 1, 20),
            (22, 0, 22),
            (23, 0, 23),
            (24, 1, 24),
            (25, 1, 24),
            (26, 0, 26),
            (27, 0, 27),
        ],
    ]
    assert find_embedding_duplicates(vectors.limit(0)).collect() == []
