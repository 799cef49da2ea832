"""Merkle manifest of a corpus: a root hash that commits to every row, per-row inclusion proofs and cheap versioning.

Each source has a tree over its rows ordered by id, and a top-level tree combines the sources' *subroots*.
Each tree is partitioned into aligned *blocks*, complete subtrees that a task loads as a :class:`PersistentTree`.
The block roots of one tier are the members of the next, so a task processes one block at a time regardless of
source size. The text is read once and never shuffled.

Updating a leaf creates a new *version* of the manifest by path copying. A task copies the leaf's ancestors within
its block, and a join with the block's proof extends the copied path to the root. All other nodes are shared.
"""

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caregauge.llm.persistent_tree import PersistentTree
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.ordered import with_running_columns, position
from caregauge.sources.folders import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEAF_KEY = ["tree", "position"]

_BLOCK_KEY = ["tree", "block"]
_MEMBER_SCHEMA = "tree bigint, position bigint, n_members bigint, digest string"
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fanout`` children per node and ``block_height`` levels per block.

    ``block_height`` does not affect any digest.
    """

    fanout: int = 16
    block_height: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError(
                "a node needs room for two children, and a block at least one level"
            )

    @property
    def span(self) -> int:
        """The number of members in a full block."""
        return self.fanout**self.block_height

    def with_blocks(self, members: DataFrame) -> DataFrame:
        return members.withColumn("block", F.expr(f"position div {self.span}"))

    def by_block(self, members: DataFrame) -> GroupedData:
        return self.with_blocks(members).groupBy(_BLOCK_KEY)

    def grow(self, members: pa.Table) -> PersistentTree:
        """Build one block's tree. Only the block containing the overall root can be shorter than ``block_height``."""
        remaining_levels = next(
            levels
            for levels in count()
            if self.fanout**levels >= members["n_members"][0].as_py()
        )
        digests = members.sort_by("position")["digest"].to_pylist()
        return PersistentTree.grow(
            digests, min(remaining_levels, self.block_height), self.fanout
        )


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle tree of a corpus. ``root`` is None if the corpus is empty.

    Attributes:
        leaves: ``doc_id``, ``source`` and ``leaf`` digest of each row. The leaf key is the index of the source's
            ``tree`` and the row's ``position`` among that tree's ``n_members``, both zero-based.
        blocks: For each ``tree`` and leaf-level ``block``, the ``subroot`` and the ``proof`` from block to root.
        block_roots: For each ``tree`` and leaf-level ``block``, the ``digest`` of the block's own root.
    """

    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    block_roots: DataFrame
    shape: TreeShape

    def proofs(self) -> DataFrame:
        """Return each leaf's key, ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        Verify a proof with :func:`compute_root_from_proof`.
        """
        leaf_proofs = _with_proofs(self._members("doc_id"), self.blocks, self.shape)
        root = F.lit(self.root).cast("string").alias("root")
        return leaf_proofs.select(
            *LEAF_KEY, "doc_id", F.col("digest").alias("leaf"), "subroot", root, "proof"
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Compute an independent version for each row of ``changes``, which holds a leaf key and a ``new_leaf``.

        Returns the leaf key, the version's ``root``, and ``copied``: the digests of the nodes not shared with the
        manifest, ordered from leaf to root. Changes with null values or an unknown leaf key are dropped.
        """
        shape = self.shape
        changes = changes.select(*LEAF_KEY, "new_leaf").dropna()
        changes = changes.withColumns(
            {name: F.col(name).cast("bigint") for name in LEAF_KEY}
        )

        def copy_block_paths(members: pa.Table, updates: pa.Table) -> pa.Table:
            updates = updates.join(
                members.select(LEAF_KEY),
                LEAF_KEY,
                join_type="left semi",
                use_threads=False,
            )
            base_tree = shape.grow(members) if len(updates) else None
            copied_paths = []
            for leaf_index, new_leaf in zip(
                updates["position"].to_pylist(), updates["new_leaf"].to_pylist()
            ):
                new_tree = base_tree.with_leaf(leaf_index % shape.span, new_leaf)
                copied_paths.append(
                    [
                        new_leaf,
                        *(
                            node.digest
                            for node, _ in new_tree.ancestors(leaf_index % shape.span)
                        ),
                    ]
                )
            return updates.drop("new_leaf").append_column(
                "copied", pa.array(copied_paths, pa.list_(pa.string()))
            )

        cogrouped = shape.by_block(self._members()).cogroup(shape.by_block(changes))
        block_paths = cogrouped.applyInArrow(
            copy_block_paths,
            "tree bigint, position bigint, block bigint, copied array<string>",
        )
        path_to_root = F.aggregate(
            "proof",
            "copied",
            lambda path, step: F.array_append(
                path, _parent_digest(_last_element(path), step)
            ),
        )
        full_paths = block_paths.join(self.blocks, _BLOCK_KEY).select(
            *LEAF_KEY, path_to_root.alias("copied")
        )
        return full_paths.withColumn("root", _last_element(F.col("copied")))

    def _members(self, *extra_cols: str) -> DataFrame:
        return self.leaves.select(
            *LEAF_KEY, "n_members", F.col("leaf").alias("digest"), *extra_cols
        )


def leaf_digest(**overrides: Column) -> Column:
    """Compute a row's leaf digest, with optional column overrides.

    Nulls are encoded as ``-`` and other values as ``byte_length:value``.
    """
    values = [overrides.get(name, F.col(name)).cast("string") for name in LEAF_COLUMNS]
    fields = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*fields), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(proof, leaf, _parent_digest)


def build_manifest(
    docs: DataFrame, shape: TreeShape = TreeShape(), **extra_cols: Column
) -> Manifest:
    """Build a manifest over :data:`LEAF_COLUMNS`. Other columns are ignored; ``extra_cols`` are added to the leaves.

    Every row becomes a leaf, including duplicates, and text is hashed in full regardless of length. Null hashes
    differently from every value, including the empty string. Null sources and ids sort first, and ties on id are
    broken by leaf digest. The subroot of a single-row source is its leaf, and the root of a single-source corpus
    is its subroot.
    """
    extra_cols = {"leaf": leaf_digest(), **extra_cols}
    hashed = materialize(
        docs.withColumns(extra_cols).select("doc_id", "source", *extra_cols)
    )
    sources = hashed.groupBy("source").agg(F.count("*").alias("n_members"))
    sources = materialize(_with_row_index(sources, [], ["source"], "tree"))
    n_sources, max_members = sources.agg(F.count("*"), F.max("n_members")).first()
    leaves = _with_row_index(hashed, ["source"], ["doc_id", "leaf"], "position")
    leaves = materialize(join_group_aggregates(leaves, sources, ["source"]))

    members = leaves.select(*LEAF_KEY, "n_members", F.col("leaf").alias("digest"))
    *source_tiers, subroots = _build_upper_tiers(members, max_members or 0, shape)
    top_members = subroots.withColumns(
        {
            "tree": _bigint_literal(0),
            "position": F.col("tree"),
            "n_members": _bigint_literal(n_sources),
        }
    )
    *top_tiers, root = _build_upper_tiers(top_members, n_sources, shape)

    block_proofs = root.select(
        "tree",
        F.col("position").alias("block"),
        F.array().cast(_PROOF_TYPE).alias("proof"),
    )
    block_proofs = _with_proofs(
        top_members, _propagate_proofs(top_tiers, block_proofs, shape), shape
    ).select(
        F.col("position").alias("tree"),
        _bigint_literal(0).alias("block"),
        F.col("digest").alias("subroot"),
        "proof",
    )
    blocks = materialize(_propagate_proofs(source_tiers, block_proofs, shape))
    block_roots = [*source_tiers, subroots][0].select(
        "tree", F.col("position").alias("block"), "digest"
    )
    return Manifest(
        root.first().digest if n_sources else None, leaves, blocks, block_roots, shape
    )


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)


def _parent_digest(digest: Column, siblings: Column) -> Column:
    return F.sha2(F.concat(siblings["left"], digest, siblings["right"]), 256)


def _with_row_index(
    df: DataFrame, partition_by: list[str], order_by: list[str], index_col: str
) -> DataFrame:
    return with_running_columns(
        df, partition_by, order_by, split=True, **{index_col: position()}
    ).withColumn(index_col, F.col(index_col) - 1)


def _build_upper_tiers(
    members: DataFrame, max_members: int, shape: TreeShape
) -> list[DataFrame]:
    """Compute block roots tier by tier, bottom-up, until every tree is reduced to a single root."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        (member,) = block[:1].to_pylist()
        root_key = {"tree": member["tree"], "position": member["block"]}
        root = {
            "n_members": -(-member["n_members"] // shape.span),
            "digest": shape.grow(block).root.digest,
        }
        return pa.Table.from_pylist([root_key | root])

    roots = materialize(
        shape.by_block(members).applyInArrow(compute_block_root, _MEMBER_SCHEMA)
    )
    return [
        roots,
        *(
            _build_upper_tiers(roots, -(-max_members // shape.span), shape)
            if max_members > shape.span
            else ()
        ),
    ]


def _propagate_proofs(
    tiers: list[DataFrame], block_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate proofs top-down, from the highest tier's blocks to the blocks whose roots form the lowest tier."""
    for members in reversed(tiers):
        block_proofs = (
            _with_proofs(members, block_proofs, shape)
            .withColumnRenamed("position", "block")
            .select(block_proofs.columns)
        )
    return block_proofs


def _with_proofs(members: DataFrame, blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each member's ``proof`` (its in-block steps followed by the block's proof) and the block's other columns."""
    inherited_cols = [
        name for name in blocks.columns if name not in (*_BLOCK_KEY, "proof")
    ]

    def build_member_proofs(block: pa.Table, block_proof: pa.Table) -> pa.Table:
        (block_row,) = block_proof.to_pylist()
        upper_steps = [(step["left"], step["right"]) for step in block_row["proof"]]
        proofs = pa.array(
            [steps + upper_steps for steps in shape.grow(block).proofs()],
            _ARROW_PROOF_TYPE,
        )
        block = block.sort_by("position").drop("block")
        inherited_values = {
            name: [block_row[name]] * len(block) for name in inherited_cols
        }
        return pa.table(
            dict(zip(block.column_names, block.columns))
            | inherited_values
            | {"proof": proofs}
        )

    schema = f"{members.schema.toDDL()}, {blocks.drop(*_BLOCK_KEY).schema.toDDL()}"
    return (
        shape.by_block(members)
        .cogroup(blocks.groupBy(_BLOCK_KEY))
        .applyInArrow(build_member_proofs, schema)
    )
