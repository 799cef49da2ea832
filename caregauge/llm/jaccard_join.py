"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

Two sets can meet the threshold only if their prefixes (their rarest few shingles) overlap. Documents with the
same prefix and size pass or fail that filter together, so they are collapsed into a group. Pairs of groups
are filtered first, and only then are their members expanded and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

To avoid producing one row per pair for large clusters of near-duplicates, the join works at four levels:

- A *member* represents all documents with the same size and tokens, including exact duplicates.
- A *group* contains the members with the same size and prefix.
- A *side* is a subset of a cell, which is a cluster of groups with overlapping prefixes. Members similar enough
  to the cell's pivot to be guaranteed to match each other form the core, whose pairs need no verification;
  the cell's remaining members form a second side.
- A *block* is a bounded-size partition of a side. A task compares two blocks with overlapping prefixes (a tile)
  and emits only link counts and a spanning forest.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import concat_ranges
from caregauge.llm.forest import UnionFind
from caregauge.llm.shingle_sets import shingle_sets
from caregauge.operators.components import connected_components
from caregauge.operators.joins import prevent_broadcast, join_group_aggregates
from caregauge.sources.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

_MEMBER_LOAD, _BLOCK_LOAD = 1 << 8, 1 << 18
_TOKEN_BATCH_SIZE = 1024


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, count_links: bool = True
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the lowest id in the connected component. Disabling ``count_links``
    doubles the core radius, which reduces verification for large, loose clusters of near-duplicates.

    Null or empty texts have no shingles and no links. Duplicate rows count as one document. Different texts with
    the same id are parts of one document: their shingles are combined and their sizes summed. Rows with a null id
    produce a single row with no links or component. Long texts are not truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10_000)
    shingles = shingle_sets(docs, width)
    candidates = materialize(
        _with_prefixes(shingles.shared.join(shingles.sizes, "doc_id"), least)
    )
    members = _split_by_pivot_similarity(
        _members(candidates), (1 + least) / 2 if count_links else least
    )
    links = materialize(_links(members, least))

    components = connected_components(links, "member", "root").toDF(
        "member", "component"
    )
    member_stats = (
        links.groupBy("member")
        .agg(F.sum("n_links").alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    member_stats = member_stats.join(components, "member", "left").join(
        members.select("member", "content"), "member"
    )
    linked_docs = candidates.select("doc_id", "content").join(member_stats, "content")
    result = shingles.sizes.join(linked_docs, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "member", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, plus documents with a null id.

    Rows with the same id and text, e.g. from a shard loaded twice, are deduplicated deterministically.
    Only the tables identifying rows to drop persist after the call; the join's scratch tables are removed.
    """
    folder = create_scratch_folder(docs.sparkSession, "duplicates")
    text_hash = F.xxhash64(docs["text"])
    with scratch_scope(docs.sparkSession):
        components = near_duplicates(docs, threshold, width, count_links=False)
        ids_to_drop = write_table(
            components.filter("doc_id != component_id").select("doc_id"),
            folder,
            "surplus",
        )
    key_counts = docs.groupBy("doc_id", text_hash.alias("identity")).count()
    duplicate_keys = write_table(
        key_counts.filter(F.col("count") > 1), folder, "repeated"
    )
    if not duplicate_keys.isEmpty():
        is_duplicate = docs["doc_id"].eqNullSafe(duplicate_keys["doc_id"]) & (
            text_hash == duplicate_keys["identity"]
        )
        duplicate_groups = docs.join(duplicate_keys, is_duplicate, "left_semi").groupBy(
            "doc_id", text_hash
        )
        deduplicated = duplicate_groups.agg(
            F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*")))).alias("row")
        ).select("row.*")
        docs = docs.join(duplicate_keys, is_duplicate, "left_anti").union(deduplicated)
    return docs.join(ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti")


def _meets_threshold(overlap, union, least: Fraction):
    return overlap * least.denominator >= union * least.numerator


def _with_prefixes(shingles: DataFrame, least: Fraction) -> DataFrame:
    """Add each set's prefix length and group. Drop sets with no shared shingle in the prefix, as they cannot match."""
    n_prefix = F.size(
        F.filter(
            "remaining", lambda weight: _meets_threshold(weight, F.col("size"), least)
        )
    )
    return shingles.filter(
        _meets_threshold(F.col("remaining")[0], F.col("size"), least)
    ).withColumns(
        {
            "n_prefix": n_prefix,
            "group": F.xxhash64(
                "size", F.col("remaining")[0], F.slice("tokens", 1, n_prefix)
            ),
            "content": F.unhex(
                F.md5(F.concat_ws(",", "size", F.col("tokens").cast("array<string>")))
            ),
        }
    )


def _members(candidates: DataFrame) -> DataFrame:
    """Return one row per member, with ``cell`` set to the lowest group that shares a prefix token with its group."""
    groups = candidates.select(
        "group", F.slice("tokens", 1, F.col("n_prefix")).alias("prefix")
    ).distinct()
    postings = groups.select("group", F.explode("prefix").alias("token"))
    token_cells = postings.groupBy("token").agg(F.min("group").alias("cell"))
    cells = (
        join_group_aggregates(postings, prevent_broadcast(token_cells), ["token"])
        .groupBy("group")
        .min("cell")
    )
    first_values = [
        F.first(name).alias(name)
        for name in candidates.columns
        if name not in ("doc_id", "content")
    ]
    members = candidates.groupBy("content").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), *first_values
    )
    return materialize(
        join_group_aggregates(members, cells.toDF("group", "cell"), ["group"])
    )


def _split_by_pivot_similarity(
    members: DataFrame, core_similarity: Fraction
) -> DataFrame:
    """Split each cell by the members' similarity to its pivot, the member with the fewest rare shingles."""
    token_weights = F.map_from_arrays("tokens", "weights")
    centrality = F.struct(F.col("remaining")[0] / F.col("size"), "rarest", "member")
    pivots = members.groupBy("cell").agg(
        F.max_by(F.struct("size", "tokens", "weights"), centrality).alias("pivot")
    )
    shared_weights = F.map_zip_with(
        token_weights,
        F.map_from_arrays("pivot.tokens", "pivot.weights"),
        lambda _, weight, pivot_weight: F.when(
            weight == pivot_weight, weight
        ).otherwise(0),
    )
    overlap = F.aggregate(
        F.map_values(shared_weights), F.lit(0).cast("bigint"), F.try_add
    )
    with_overlap = join_group_aggregates(members, pivots, ["cell"]).withColumn(
        "overlap", overlap
    )
    union = F.col("size") + F.col("pivot.size") - F.col("overlap")
    side = F.struct(
        "cell", _meets_threshold(F.col("overlap"), union, core_similarity).alias("core")
    )
    return materialize(
        with_overlap.withColumn("side", side).drop("cell", "pivot", "overlap", "rarest")
    )


def _links(members: DataFrame, least: Fraction) -> DataFrame:
    """Return edges from ``member`` to a connected ``root``, with the ``n_links`` to add to each of its documents.

    By the triangle inequality, members within half the maximum Jaccard distance of a pivot all match each other.
    """
    sides = members.groupBy("side").agg(
        F.min("member").alias("root"),
        (F.sum("copies") - 1).alias("n_links"),
        F.ceil(F.sum(F.size("tokens") + _MEMBER_LOAD) / _BLOCK_LOAD).alias("n_blocks"),
    )
    members = materialize(join_group_aggregates(members, sides, ["side"]))
    block_key = F.struct(
        "side", F.pmod(F.xxhash64("member"), "n_blocks").alias("number")
    )
    member_struct = F.struct(
        "member", "copies", "group", "size", "n_prefix", "tokens", "weights"
    )
    blocks = members.groupBy(block_key.alias("block")).agg(
        F.collect_list(member_struct)
    )
    tiles = _find_candidate_block_pairs(members, least)
    for join_key in ("left", "right"):
        tiles = join_group_aggregates(
            tiles,
            prevent_broadcast(blocks.toDF(join_key, f"{join_key}_members")),
            [join_key],
        )
    tiles = tiles.select(
        "left_members",
        "right_members",
        (F.col("left") == F.col("right")).alias("diagonal"),
    )
    verified = tiles.mapInArrow(
        partial(_verify_tiles, least=least),
        "member bigint, root bigint, n_links bigint",
    )
    return verified.unionByName(
        members.filter("side.core").select("member", "root", "n_links")
    )


def _max_partner_size(remaining, size, least: Fraction):
    """Return the size of the largest set that can still match, given an overlap of at most ``remaining``."""
    return remaining * (least.numerator + least.denominator) / least.numerator - size


def _find_candidate_block_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """Return ``left`` and ``right`` block pairs for sides whose groups pass the prefix, length and position filters."""
    prefix = F.slice(F.arrays_zip("tokens", "remaining"), 1, F.col("n_prefix"))
    groups = members.select(
        "side", "n_blocks", "size", prefix.alias("prefix")
    ).distinct()
    postings = groups.select("side", "n_blocks", "size", F.inline("prefix")).groupBy(
        "tokens", "side", "n_blocks"
    )
    max_partner_size = _max_partner_size(F.col("remaining"), F.col("size"), least)
    postings = postings.agg(
        F.min("size").alias("size"), F.max(max_partner_size).alias("reach")
    )
    # The smaller set of a pair must allow a partner of its own size. This leaves few probes for tokens that end many sets.
    probes = postings.filter(F.col("size") <= F.col("reach")).alias("a")
    a, b = (F.struct(f"{alias}.side", f"{alias}.n_blocks") for alias in "ab")
    matches = probes.join(prevent_broadcast(postings).alias("b"), "tokens").filter(
        (F.col("a.size") <= F.col("b.reach"))
        & (F.col("b.size") <= F.col("a.reach"))
        & ~((a == b) & a["side"]["core"])
    )
    side_pairs = matches.select(
        F.least(a, b).alias("left"), F.greatest(a, b).alias("right")
    ).distinct()

    def build_block_keys(col_name: str) -> Column:
        block_numbers = F.sequence(F.lit(0), F.col(col_name)["n_blocks"] - 1)
        return F.transform(
            block_numbers,
            lambda number: F.struct(f"{col_name}.side", number.alias("number")),
        )

    left_exploded = side_pairs.withColumn(
        "left", F.explode(build_block_keys("left"))
    ).repartition("left")
    return left_exploded.withColumn(
        "right", F.explode(build_block_keys("right"))
    ).filter(F.col("left") <= F.col("right"))


class _Block:
    """A block's members as NumPy arrays, with the index of the first member of each group."""

    def __init__(self, members: pa.StructArray):
        self.ids, self.copies, groups, self.sizes, self.n_prefix = (
            members.field(name).to_numpy()
            for name in ("member", "copies", "group", "size", "n_prefix")
        )
        self.tokens, self.weights = (
            members.field(name).flatten().to_numpy() for name in ("tokens", "weights")
        )
        self.n_tokens = members.field("tokens").value_lengths().to_numpy()
        self.starts = np.cumsum(self.n_tokens) - self.n_tokens
        self.shared = np.add.reduceat(self.weights, self.starts)
        _, self.leaders, self.group_no = np.unique(
            groups, return_index=True, return_inverse=True
        )

    def entries(
        self, member_idx: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token, row and weight arrays for the leading tokens of the selected members, sorted by token."""
        offsets = concat_ranges(self.starts[member_idx], lengths[member_idx])
        rows = np.repeat(np.arange(len(member_idx)), lengths[member_idx])
        order = np.argsort(self.tokens[offsets])
        return self.tokens[offsets[order]], rows[order], self.weights[offsets[order]]


def _compute_overlaps(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute the total weight of the tokens shared by each pair of left and right rows."""

    def to_dense(
        entries: tuple[np.ndarray, ...], columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        token_range = slice(
            entries[0].searchsorted(columns[0]),
            entries[0].searchsorted(columns[-1], side="right"),
        )
        tokens, rows, weights = (array[token_range] for array in entries)
        col_idx = columns.searchsorted(tokens)
        matrix = np.zeros((n_rows, len(columns)))
        is_shared = columns[col_idx] == tokens
        matrix[rows[is_shared], col_idx[is_shared]] = weights[is_shared]
        return matrix

    shared_tokens = np.intersect1d(left[0], right[0])
    overlaps = np.zeros((left[1].max() + 1, right[1].max() + 1))
    for start in range(0, len(shared_tokens), _TOKEN_BATCH_SIZE):
        columns = shared_tokens[start : start + _TOKEN_BATCH_SIZE]
        overlaps += (
            to_dense(left, columns, overlaps.shape[0])
            @ np.sign(to_dense(right, columns, overlaps.shape[1])).T
        )
    return overlaps


def _compute_link_matrix(left: _Block, right: _Block, least: Fraction) -> np.ndarray:
    """Compute the left-right adjacency matrix: filter group pairs, expand the candidates to members, and verify."""
    a, b = left.leaders, right.leaders
    is_candidate = (
        _compute_overlaps(
            left.entries(a, left.n_prefix), right.entries(b, right.n_prefix)
        )
        > 0
    )
    is_candidate &= (
        right.sizes[b]
        <= _max_partner_size(left.shared[a], left.sizes[a], least)[:, None]
    )
    is_candidate &= left.sizes[a][:, None] <= _max_partner_size(
        right.shared[b], right.sizes[b], least
    )
    adjacency = is_candidate[np.ix_(left.group_no, right.group_no)]
    a = np.flatnonzero(adjacency.any(axis=1))
    b = np.flatnonzero(adjacency.any(axis=0))
    if len(a):
        overlap = _compute_overlaps(
            left.entries(a, left.n_tokens), right.entries(b, right.n_tokens)
        )
        adjacency[np.ix_(a, b)] &= _meets_threshold(
            overlap, left.sizes[a][:, None] + right.sizes[b] - overlap, least
        )
    return adjacency


def _compute_tile_links(
    left: _Block, right: _Block, is_diagonal: bool, least: Fraction
) -> np.ndarray:
    adjacency = _compute_link_matrix(left, right, least)
    ids = np.concatenate([left.ids, right.ids])
    distinct_ids, node_idx = np.unique(ids, return_inverse=True)
    a, b = np.nonzero(adjacency)
    union_find = UnionFind(len(distinct_ids))
    union_find.link(node_idx[a], node_idx[len(left.ids) + b])
    if is_diagonal:
        n_links = np.concatenate(
            [
                adjacency @ right.copies - adjacency.diagonal(),
                np.zeros_like(right.copies),
            ]
        )
    else:
        n_links = np.concatenate([adjacency @ right.copies, left.copies @ adjacency])
    return np.stack([ids, distinct_ids[union_find.roots[node_idx]], n_links])[
        :, n_links > 0
    ]


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_links = [np.empty((3, 0), np.int64)]
        for left_members, right_members, is_diagonal in zip(
            batch[0], batch[1], batch[2].to_pylist()
        ):
            left = _Block(left_members.values)
            tile_links.append(
                _compute_tile_links(
                    left,
                    left if is_diagonal else _Block(right_members.values),
                    is_diagonal,
                    least,
                )
            )
        yield pa.record_batch(
            list(np.hstack(tile_links)), ["member", "root", "n_links"]
        )
