import random
from collections.abc import Callable
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from caregauge.llm.manifest import (
    LEAF_KEY,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from caregauge.llm.persistent_tree import PersistentTree
from caregauge.llm.queries import revision_audit
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(nodes: list[str], fanout: int) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_merkle_levels(
            [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)],
            fanout,
        ),
    ]


class ReferenceManifest:
    """In-memory reference manifest that stores each level of each Merkle tree as a list."""

    def __init__(self, rows: list[tuple], fanout: int = 16):
        self.fanout, self.rows = fanout, {}
        for row in sorted(
            rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
        ):
            self.rows.setdefault(row[1], []).append(row)
        self.sources = sorted(
            self.rows, key=lambda source: (source is not None, (source or "").encode())
        )
        self.trees = [
            build_merkle_levels(list(map(leaf_of, self.rows[source])), fanout)
            for source in self.sources
        ]
        self.top = build_merkle_levels([levels[-1][0] for levels in self.trees], fanout)
        self.root = self.top[-1][0]

    def addressed(self) -> list[tuple[int, int, tuple]]:
        return [
            (tree, *indexed_row)
            for tree, source in enumerate(self.sources)
            for indexed_row in enumerate(self.rows[source])
        ]

    def proof(self, tree: int, position: int) -> list[tuple[str, str]]:
        steps = []
        for levels, index in ((self.trees[tree], position), (self.top, tree)):
            for nodes in levels[:-1]:
                group_start = index - index % self.fanout
                steps.append(
                    (
                        "".join(nodes[group_start:index]),
                        "".join(nodes[index + 1 : group_start + self.fanout]),
                    )
                )
                index //= self.fanout
        return steps

    def rebuilt_root(self, tree: int, position: int, leaf: str) -> str:
        leaves = list(self.trees[tree][0])
        subroots = list(self.top[0])
        leaves[position] = leaf
        subroots[tree] = build_merkle_levels(leaves, self.fanout)[-1][0]
        return build_merkle_levels(subroots, self.fanout)[-1][0]


def reference_audit(
    rows: list[tuple], get_current_text: Callable[[tuple], str | None]
) -> list[tuple]:
    reference = ReferenceManifest(rows)
    audit_rows = []
    for tree, position, row in reference.addressed():
        proof_digest = digest(
            *(left + right for left, right in reference.proof(tree, position))
        )
        outcome = (
            reference.rebuilt_root(
                tree, position, leaf_of((*row[:4], get_current_text(row)))
            ),
            get_current_text(row) == row[4],
        )
        audit_rows.append(
            (
                row[0],
                leaf_of(row),
                reference.trees[tree][-1][0],
                reference.root,
                proof_digest,
                *outcome,
            )
        )
    return sorted(audit_rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate sources with row counts near powers of three, including nulls, duplicate rows and ids, and a very long text."""
    rng = random.Random(21)
    sizes = {
        "hot": 100,
        None: 28,
        "": 27,
        "Z": 10,
        "\uffff": 9,
        "😀": 4,
        "é": 3,
        "a": 2,
        "b": 1,
        "c": 1,
    }
    base_rows = [
        (rng.randrange(-99, 999), source, "en", 8, prose(rng, 1))
        for source in sizes
        for _ in range(sizes[source])
    ]
    return [
        *base_rows,
        *((None, "hot", None, None, text) for text in EDGE_CASE_TEXTS),
        base_rows[0],
        (5, "hot", "-", 0, "1:x"),
    ]


def test_leaf_update_copies_only_nodes_on_its_path():
    original = PersistentTree.grow(
        [digest(str(i)) for i in range(20)], height=3, fanout=3
    )
    original_digest = original.root.digest
    updated = original.with_leaf(10, digest("new"))
    for (old, slot), (new, _) in zip(
        original.ancestors(10), updated.ancestors(10), strict=True
    ):
        assert [a is b for a, b in zip(old.children, new.children)] == [
            i != slot for i in range(len(old.children))
        ]
    assert original.root.digest == original_digest != updated.root.digest
    assert updated.with_leaf(10, digest("10")) == original


@pytest.mark.parametrize(
    "shape",
    [TreeShape(fanout=3, block_height=1), TreeShape(fanout=3, block_height=2)],
    ids=str,
)
def test_proofs_and_versions_match_reference_manifest(spark, rows, shape):
    docs = with_conflicting_columns(
        create_inline_table(spark, rows, SCHEMA), "leaf tree position proof digest"
    )
    manifest = build_manifest(docs, shape, new_leaf=leaf_digest(lang=F.lit("xx")))
    reference = ReferenceManifest(rows, 3)
    proofs = manifest.proofs().withColumn(
        "folded", compute_root_from_proof("leaf", "proof")
    )
    assert manifest.root == reference.root
    assert collect_sorted_tuples(
        proofs, *LEAF_KEY, "doc_id", "leaf", "subroot", "proof", "folded"
    ) == [
        (
            tree,
            position,
            row[0],
            leaf_of(row),
            reference.trees[tree][-1][0],
            reference.proof(tree, position),
            reference.root,
        )
        for tree, position, row in reference.addressed()
    ]
    invalid_updates = create_inline_table(
        spark,
        [(0, 28, "x"), (99, 0, "x"), (0, 0, None)],
        "tree int, position int, new_leaf string",
    )
    versions = manifest.versions(
        manifest.leaves.select(invalid_updates.columns).union(invalid_updates)
    )
    assert collect_sorted_tuples(
        versions.select(*LEAF_KEY, "root", F.size("copied"))
    ) == [
        (
            tree,
            position,
            reference.rebuilt_root(tree, position, leaf_of((*row[:2], "xx", *row[3:]))),
            len(reference.proof(tree, position)) + 1,
        )
        for tree, position, row in reference.addressed()
    ]


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark, rows):
    single_row_manifest = build_manifest(create_inline_table(spark, rows[:1], SCHEMA))
    leaf = leaf_of(rows[0])
    assert collect_sorted_tuples(
        single_row_manifest.proofs(), "subroot", "root", "proof"
    ) == [(leaf, leaf, [])]
    empty = build_manifest(
        create_inline_table(spark, [], SCHEMA), new_leaf=leaf_digest()
    )
    assert (
        empty.root,
        empty.proofs().collect(),
        empty.versions(empty.leaves).collect(),
    ) == (None, [], [])


def test_audit_flags_exactly_the_revised_documents(spark):
    rows = [
        (
            doc_id,
            "small" if doc_id % 20 == 0 else "large",
            "en",
            1,
            f"text {doc_id % 3}",
        )
        for doc_id in range(300)
    ]
    docs = create_inline_table(spark, rows, SCHEMA).withColumn(
        "revised_text", F.when(F.col("doc_id") % 2 == 0, "text 0")
    )
    assert collect_sorted_tuples(revision_audit(docs)) == reference_audit(
        rows, lambda row: row[4] if row[0] % 2 else "text 0"
    )
