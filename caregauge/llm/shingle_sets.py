"""Compact word-shingle set representation of documents for similarity joins.

A shingle unique to one document cannot contribute to an intersection, so it is only counted. Shingles that occur
in exactly the same documents are merged into one *token*, weighted by the number of shingles merged. Set and
intersection sizes stay exact, while two near-duplicates shrink from hundreds of shingles to a few tokens.

Building the inverted index requires shuffling all (shingle, document) postings. They are serialized as packed
columns, at about seven bytes per posting, and shingles are identified by 52-bit hashes.

A shingle's postings normally go to a single bucket. To limit skew, a sender with many postings for one shingle
treats it as *hot*: it salts the partition key to scatter those postings across buckets, and sends only a marker to
the shingle's own bucket. Each bucket therefore receives few postings per shingle from each sender, however many
shingles are hot. The partial posting lists of hot shingles are materialized as a table, then aggregated and joined
without being collected into a single list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    with_kernel_columns,
    concat_ranges,
    run_starts,
    iter_slices,
    sanitize_text,
)
from caregauge.llm.routing import PACKET_SCHEMA, Router
from caregauge.llm.words import Words, splitmix64
from caregauge.operators.joins import join_group_aggregates
from caregauge.sources.folders import materialize

_TEXT_INDEX_BITS = 12
_SLICE_LIMITS = {"max_bytes": 1 << 21, "max_rows": 1 << _TEXT_INDEX_BITS}
_POSTINGS_PER_BUCKET = 800_000
_HOT_HOLDERS, _LIST_HOLDERS = 32, 1024
# A posting's key is its shingle hash with one of these kinds appended as the low bits.
_KIND_BITS, _PLAIN, _SCATTERED, _MARK = 2, 0, 1, 2
# Tokens are shuffled as (doc_id, token, document frequency, weight, bucket whose shingles the weight counts).
_ALL_BUCKETS = -1


@dataclass(frozen=True)
class ShingleSets:
    """Shingle set sizes and shared tokens. ``sizes`` has the ``doc_id`` and ``size`` of every document.

    ``shared`` has one row per document with tokens: its ``tokens`` in a global order of ascending document
    frequency, their ``weights``, the suffix sums of those weights (``remaining``), and the document frequency
    of its rarest token (``rarest``).
    """

    sizes: DataFrame
    shared: DataFrame


def shingle_sets(docs: DataFrame, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles after ASCII lowercasing. A shorter text is a single shingle."""
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    row_sizes = with_kernel_columns(
        texts,
        F.col("text"),
        partial(map, partial(_set_sizes, width=width)),
        "size bigint",
        **_SLICE_LIMITS,
    )
    row_sizes = materialize(
        row_sizes.select("doc_id", F.xxhash64("text").alias("version"), "size")
    )
    sizes = row_sizes.distinct().groupBy("doc_id").agg(F.sum("size").alias("size"))

    n_buckets = math.ceil(
        (row_sizes.agg(F.sum("size")).first()[0] or 1) / _POSTINGS_PER_BUCKET
    )
    shingle_router = Router.sized(docs.sparkSession, n_buckets, 2, address_postings)
    doc_router = Router.sized(
        docs.sparkSession, n_buckets, 5, lambda tokens, _: (tokens, tokens[0])
    )
    # A retried task must produce identical packets, so sort each partition to make the row order deterministic.
    sorted_texts = texts.dropna(subset="doc_id").sortWithinPartitions("doc_id", "text")
    postings = sorted_texts.mapInArrow(
        partial(_route_postings, router=shingle_router, width=width), PACKET_SCHEMA
    )
    schema = f"{PACKET_SCHEMA}, shingle bigint, name bigint, docs array<bigint>"
    grouped = materialize(
        shingle_router.deliver(
            postings, partial(_group_docs_by_shingle, router=doc_router), schema
        )
    )

    hot_tokens = _hot_shingle_tokens(
        grouped.dropna(subset="shingle")
    ).sortWithinPartitions("token", "docs")
    tokens = hot_tokens.mapInArrow(
        partial(_route_tokens, router=doc_router), PACKET_SCHEMA
    )
    tokens = tokens.union(grouped.select(tokens.columns).dropna(subset="bucket"))
    schema = "doc_id bigint, rarest bigint, tokens array<bigint>, weights array<bigint>, remaining array<bigint>"
    return ShingleSets(
        sizes,
        doc_router.deliver(tokens, lambda rows, _: _assemble_token_sets(rows), schema),
    )


def address_postings(
    postings: np.ndarray, origin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition postings by shingle, salting the keys of this sender's hot shingles and emitting a marker for each."""
    keys, doc_ids = postings[:, np.argsort(postings[0], kind="stable")]
    starts, n_postings = _run_starts_and_lengths(keys)
    is_newly_hot = (_key_kind(keys[starts]) == _PLAIN) & (n_postings >= _HOT_HOLDERS)
    markers = np.union1d(
        keys[starts[is_newly_hot]] + _MARK, keys[_key_kind(keys) == _MARK]
    )
    keys = keys + _SCATTERED * np.repeat(is_newly_hot, n_postings)
    salt = splitmix64(doc_ids).view(np.int64) % np.repeat(
        n_postings // _LIST_HOLDERS + 1, n_postings
    )
    partition_keys = (keys >> _KIND_BITS) + (salt + 1 << 32 | origin) * (
        _key_kind(keys) == _SCATTERED
    )
    posting_rows = np.stack([keys, doc_ids, partition_keys])[
        :, _key_kind(keys) != _MARK
    ]
    rows = np.hstack(
        [posting_rows, [markers, np.zeros_like(markers), markers >> _KIND_BITS]]
    )
    return rows[:2], rows[2]


def _key_kind(keys: np.ndarray) -> np.ndarray:
    return keys & (1 << _KIND_BITS) - 1


def _shingle_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, text index) pairs as two arrays."""
    words = Words.of(pc.ascii_lower(texts))
    words_left = words.words_left()
    is_first_word = words_left == words.per_text()[words.text_no]
    keys = []
    for n, hashes in words.rolling_hashes(width):
        is_start = words_left >= n if n == width else is_first_word & (words_left == n)
        keys.append(
            hashes[is_start] >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS
            | words.text_no[is_start].view(np.uint64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return (keys >> _TEXT_INDEX_BITS).view(np.int64), (
        keys & (1 << _TEXT_INDEX_BITS) - 1
    ).view(np.int64)


def _run_starts_and_lengths(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def _set_sizes(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [np.bincount(_shingle_postings(texts, width)[1], minlength=len(texts))]


def _content_hash(values: np.ndarray) -> int:
    return int(splitmix64(values).sum() >> 32)


def _route_postings(
    batches: Iterator[pa.RecordBatch], router: Router, width: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], **_SLICE_LIMITS)
    )
    for chunk_idx, chunk in enumerate(chunks):
        shingles, text_idx = _shingle_postings(chunk["text"], width)
        postings = np.stack(
            [shingles << _KIND_BITS, chunk["doc_id"].to_numpy()[text_idx]]
        )
        sender_id = np.array([TaskContext.get().partitionId() << 32 | chunk_idx])
        yield from router.send(postings, _content_hash(sender_id)).to_batches()


def _route_tokens(
    batches: Iterator[pa.RecordBatch], router: Router
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, parent_idx = batch[
            "docs"
        ].flatten().to_numpy(), pc.list_parent_indices(batch["docs"])
        token_cols = (
            batch[name].take(parent_idx).to_numpy()
            for name in ("token", "holders", "weight")
        )
        yield from router.send(
            np.stack([doc_ids, *token_cols, np.full(len(doc_ids), _ALL_BUCKETS)]),
            _content_hash(doc_ids),
        ).to_batches()


def _group_docs_by_shingle(
    postings: np.ndarray, bucket: int, router: Router
) -> pa.Table:
    """Return token packets for a bucket's non-hot shingles, plus a partial posting list for each hot shingle."""
    keys, doc_ids = postings[:, np.argsort(postings[0])]
    shingles = keys >> _KIND_BITS
    starts, n_postings = _run_starts_and_lengths(shingles)
    is_hot = np.repeat(_key_kind(keys[starts + n_postings - 1]) != _PLAIN, n_postings)
    keep_idx = np.flatnonzero(
        (is_hot | np.repeat(n_postings > 1, n_postings)) & (_key_kind(keys) != _MARK)
    )
    keep_idx = keep_idx[np.lexsort([doc_ids[keep_idx], shingles[keep_idx]])]
    keep_idx = keep_idx[run_starts(shingles[keep_idx], doc_ids[keep_idx])]
    shingles = shingles[keep_idx]
    doc_ids = doc_ids[keep_idx]
    is_hot = is_hot[keep_idx]

    tokens = _merge_by_doc_set(shingles[~is_hot], doc_ids[~is_hot])
    packets = router.send(np.stack([*tokens, np.full(len(tokens[0]), bucket)]), bucket)
    starts = run_starts(shingles[is_hot])
    posting_lists = {
        "shingle": shingles[is_hot][starts],
        "name": np.add.reduceat(splitmix64(doc_ids[is_hot]), starts).view(np.int64),
        "docs": pa.ListArray.from_arrays(
            np.append(starts, is_hot.sum()), doc_ids[is_hot]
        ),
    }
    return pa.concat_tables(
        [packets, pa.table(posting_lists)], promote_options="default"
    )


def _hot_shingle_tokens(posting_lists: DataFrame) -> DataFrame:
    """Merge hot shingles into tokens, like :func:`_merge_by_doc_set` but over distributed partial posting lists."""
    token = F.xxhash64(F.sum(F.col("name").cast("decimal(20, 0)")))
    shingles = posting_lists.groupBy("shingle").agg(
        token.alias("token"), F.sum(F.size("docs")).alias("holders")
    )
    tokens = shingles.groupBy("token", "holders").agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )
    return join_group_aggregates(
        posting_lists.select("shingle", "docs"), tokens, ["shingle"]
    )


def _merge_by_doc_set(shingles: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
    """Merge shared shingles into tokens by the hash of their document set, keeping one posting list per token."""
    starts, doc_freqs = _run_starts_and_lengths(shingles)
    doc_set_hashes = np.add.reduceat(splitmix64(doc_ids), starts).view(np.int64)
    starts, doc_set_hashes, doc_freqs = (
        starts[doc_freqs > 1],
        doc_set_hashes[doc_freqs > 1],
        doc_freqs[doc_freqs > 1],
    )
    tokens, first_idx, weights = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )
    doc_freqs = doc_freqs[first_idx]
    return [
        doc_ids[concat_ranges(starts[first_idx], doc_freqs)],
        *(np.repeat(column, doc_freqs) for column in (tokens, doc_freqs, weights)),
    ]


def _assemble_token_sets(token_rows: np.ndarray) -> pa.Table:
    """Sum each document's token weights across buckets and build its sorted token list.

    Rows are deduplicated first, since duplicate input rows can put a document in two posting lists of a hot shingle.
    """
    keys = ["doc", "token", "holders"]
    partial_weights = pa.table(list(token_rows), [*keys, "weight", "bucket"])
    partial_weights = partial_weights.group_by(
        partial_weights.column_names, use_threads=False
    ).aggregate([])
    totals = partial_weights.group_by(keys, use_threads=False).aggregate(
        [("weight", "sum")]
    )
    totals = totals.sort_by([(key, "ascending") for key in ("doc", "holders", "token")])
    doc_ids, tokens, doc_freqs, weights = (
        totals[name].to_numpy() for name in [*keys, "weight_sum"]
    )
    starts, lengths = _run_starts_and_lengths(doc_ids)
    prefix_sums = np.append(0, np.cumsum(weights))
    remaining = np.repeat(prefix_sums[starts + lengths], lengths) - prefix_sums[:-1]
    list_cols = [
        pa.ListArray.from_arrays(np.append(starts, len(doc_ids)), column)
        for column in (tokens, weights, remaining)
    ]
    return pa.table(
        [doc_ids[starts], doc_freqs[starts], *list_cols],
        ["doc_id", "rarest", "tokens", "weights", "remaining"],
    )
