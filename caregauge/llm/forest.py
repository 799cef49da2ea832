"""Task-local union-find, which lets a task emit a spanning forest instead of all its edges."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each node to the smallest node in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets containing the two endpoints of each edge."""
        while (unmerged := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[unmerged]]
            dst = self.roots[dst[unmerged]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed
