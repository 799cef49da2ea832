"""Persistent in-memory Merkle subtree, small enough to be processed by a single task.

Nodes are immutable. Updating a leaf copies its ancestors (path copying) and shares every other node with the
previous version (Driscoll, Sarnak, Sleator and Tarjan, "Making data structures persistent", 1989).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256


@dataclass(frozen=True)
class Node:
    """A Merkle tree node: a lowercase hex digest and the children it is computed from."""

    digest: str
    children: tuple["Node", ...] = ()

    @classmethod
    def above(cls, children: Sequence["Node"]) -> "Node":
        return cls(
            sha256(_concat_digests(children).encode()).hexdigest(), tuple(children)
        )


@dataclass(frozen=True)
class PersistentTree:
    """A tree with all leaves at depth ``height``. Only a level's last node may have fewer than ``fanout`` children."""

    root: Node
    height: int
    fanout: int

    @classmethod
    def grow(cls, digests: Sequence[str], height: int, fanout: int) -> "PersistentTree":
        """Build a tree from between 1 and ``fanout ** height`` leaf digests."""
        nodes = list(map(Node, digests))
        for _ in range(height):
            nodes = [
                Node.above(nodes[start : start + fanout])
                for start in range(0, len(nodes), fanout)
            ]
        (root,) = nodes
        return cls(root, height, fanout)

    def ancestors(self, position: int) -> list[tuple[Node, int]]:
        """Return a leaf's ancestors bottom-up, each paired with the index of the child on the path to the leaf."""
        node, path = self.root, []
        for level in reversed(range(self.height)):
            child_index = position // self.fanout**level % self.fanout
            path.append((node, child_index))
            node = node.children[child_index]
        return path[::-1]

    def with_leaf(self, position: int, digest: str) -> "PersistentTree":
        """Return a new tree with one leaf replaced, leaving this tree unchanged."""
        new_node = Node(digest)
        for node, child_index in self.ancestors(position):
            new_node = Node.above(
                (
                    *node.children[:child_index],
                    new_node,
                    *node.children[child_index + 1 :],
                )
            )
        return replace(self, root=new_node)

    def proofs(self) -> list[list[tuple[str, str]]]:
        """Return each leaf's inclusion proof: the concatenated left and right sibling digests per level, bottom-up."""
        frontier = [(self.root, [])]
        for _ in range(self.height):
            frontier = [
                (
                    child,
                    [
                        (
                            _concat_digests(node.children[:i]),
                            _concat_digests(node.children[i + 1 :]),
                        ),
                        *parent_proof,
                    ],
                )
                for node, parent_proof in frontier
                for i, child in enumerate(node.children)
            ]
        return [proof for _, proof in frontier]


def _concat_digests(nodes: Sequence[Node]) -> str:
    return "".join([node.digest for node in nodes])
