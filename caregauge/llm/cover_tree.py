"""In-memory cover trees that fit in a single task, and dual-tree traversal over them.

Points are unit vectors, and distances are Euclidean (chord lengths). See Beygelzimer, Kakade and Langford, "Cover
trees for nearest neighbor" (2006), and Curtin et al., "Tree-independent dual-tree algorithms" (2013).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from caregauge.llm.batches import concat_ranges, run_starts

# Margin for floating-point error in distance bounds. Pairs within it are checked by computing their cosine directly.
DISTANCE_TOLERANCE = 1e-6
_LEAF_SIZE = 8
_ROWS_AT_ONCE, _CELLS_AT_ONCE = 128, 1 << 19


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be finite and non-zero."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks that each form a matrix of bounded size with ``n_columns`` columns."""
    chunk_size = _CELLS_AT_ONCE // (n_columns + 1) + 1
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row so that squaring cannot overflow, using a power of two to avoid rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree, with the root nodes stored first.

    Node ``n`` covers the points ``order[start[n] : start[n] + count[n]]``, all within ``radius[n]`` of its centre.
    A node's children have at most half its radius, and their centres are points of the node that are further apart
    than that. A single point is a node of radius 0.
    """

    originals: np.ndarray
    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray, roots: Sequence[int] = (0,)) -> "CoverTree":
        """Build one tree per root, breadth-first. Each root covers the rows of ``vectors`` up to the next root."""
        points = normalize_vectors(vectors)
        nodes = list(zip(roots, roots, np.diff(roots, append=len(vectors))))
        order = np.arange(len(points))
        radii = []
        n_children = []
        for centre, start, count in nodes:
            radius, children = (
                _split_node(points, order, centre, start, count)
                if count > 1
                else (0.0, [])
            )
            nodes += children
            radii.append(radius)
            n_children.append(len(children))
        first_child = np.cumsum(n_children) - n_children + len(roots)
        node_arrays = np.array(radii), first_child, np.array(n_children)
        return cls(
            _rescale_vectors(vectors), points, order, *np.array(nodes).T, *node_arrays
        )

    def balls(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre vector and radius of each node."""
        return self.points[self.centre[nodes]], self.radius[nodes]

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """Expand each node into its children. Single-point nodes are returned unchanged."""
        n_children = self.n_children[nodes]
        return concat_ranges(
            np.where(n_children > 0, self.first_child[nodes], nodes),
            np.maximum(n_children, 1),
        )

    def points_under(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under each node, concatenated in node order."""
        return self.order[concat_ranges(self.start[nodes], self.count[nodes])]


def _split_node(
    points: np.ndarray, order: np.ndarray, centre: int, start: int, count: int
) -> tuple[float, list[tuple]]:
    """Return a node's radius and children, reordering ``order`` in place so that each child's points are contiguous."""
    members = order[start : start + count].copy()
    radius = float(cosine_to_distance((points[members] @ points[centre]).min()))
    if count <= _LEAF_SIZE or radius <= DISTANCE_TOLERANCE:
        return radius, [
            (member, start + offset, 1) for offset, member in enumerate(members)
        ]
    members = members[np.argsort(members != centre, kind="stable")]
    assignments = greedy_net(points[members], radius / 2)
    by_centre = np.argsort(assignments, kind="stable")
    order[start : start + count] = members[by_centre]
    offsets = run_starts(assignments[by_centre])
    return radius, list(
        zip(
            members[assignments[by_centre[offsets]]],
            start + offsets,
            np.diff(offsets, append=count),
        )
    )


def greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``. A point becomes a centre if no earlier centre covers it."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_radius = (
            points[uncovered[:_ROWS_AT_ONCE]] @ points[uncovered].T >= min_cosine
        )
        unassigned = np.ones(len(uncovered), bool)
        for row in np.flatnonzero(within_radius.sum(axis=1) > 1):
            if unassigned[row]:
                assignments[uncovered[within_radius[row] & unassigned]] = uncovered[row]
                unassigned &= ~within_radius[row]
        unassigned[:_ROWS_AT_ONCE] = False
        uncovered = uncovered[unassigned]
    return assignments


def iter_candidate_pairs(
    left: np.ndarray,
    left_radii: np.ndarray,
    right: np.ndarray,
    right_radii: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of left and right balls that may contain points within ``max_distance`` of each other.

    Each batch holds the left indices, the right indices, and a mask of the ball pairs whose points are all guaranteed
    to be within that distance.
    """
    for rows in row_chunks(np.argsort(left_radii), len(right)):
        cosines = left[rows] @ right.T
        candidates = np.flatnonzero(
            cosines
            >= 1
            - (max_distance + DISTANCE_TOLERANCE + left_radii[rows[-1]] + right_radii)
            ** 2
            / 2
        )
        a = rows[candidates // len(right)]
        b = candidates % len(right)
        distance = cosine_to_distance(cosines.flat[candidates])
        radius_sum = left_radii[a] + right_radii[b] + DISTANCE_TOLERANCE
        may_link = distance - radius_sum <= max_distance
        yield a[may_link], b[may_link], (distance + radius_sum <= max_distance)[
            may_link
        ]


def iter_linked_nodes(
    left: CoverTree,
    right: CoverTree,
    threshold: float,
    left_roots: np.ndarray,
    right_roots: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right nodes whose point pairs all have a cosine similarity of at least ``threshold``.

    Every matching point pair under the given root pairs is covered by exactly one yielded node pair. Node pairs that
    :func:`iter_candidate_pairs` leaves undecided are expanded, and undecided pairs of single points are checked
    against their original vectors.
    """
    max_distance, pending, (a, b) = (
        float(cosine_to_distance(threshold)),
        [],
        (left_roots, right_roots),
    )
    while len(a) or pending:
        group_by_left = left.count[a] >= right.count[b]
        pending += _group_partners_by_node(a[group_by_left], b[group_by_left])
        pending += [
            group[::-1]
            for group in _group_partners_by_node(b[~group_by_left], a[~group_by_left])
        ]
        left_nodes, right_nodes = (
            tree.opened(nodes) for tree, nodes in zip((left, right), pending.pop())
        )
        undecided = []
        for a, b, all_linked in iter_candidate_pairs(
            *left.balls(left_nodes), *right.balls(right_nodes), max_distance
        ):
            a, b = left_nodes[a], right_nodes[b]
            is_point_pair = (left.count[a] == 1) & (right.count[b] == 1)
            for borderline in row_chunks(
                np.flatnonzero(is_point_pair & ~all_linked), left.points.shape[1]
            ):
                x = left.originals[left.centre[a[borderline]]]
                y = right.originals[right.centre[b[borderline]]]
                all_linked[borderline] = (
                    _rowwise_dot(x, y)
                    / np.sqrt(_rowwise_dot(x, x) * _rowwise_dot(y, y))
                    >= threshold
                )
            if all_linked.any():
                yield a[all_linked], b[all_linked]
            undecided.append(
                np.stack([a, b])[:, ~all_linked & ~is_point_pair].astype(np.int32)
            )
        a, b = np.hstack(undecided)


def _rowwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * y).sum(axis=1)


def _group_partners_by_node(
    nodes: np.ndarray, partners: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group pairs by node, so that one matrix multiplication can expand all pairs in a group."""
    order = np.argsort(nodes)
    starts = run_starts(nodes[order])
    return list(zip(nodes[order[starts], None], np.split(partners[order], starts[1:])))
