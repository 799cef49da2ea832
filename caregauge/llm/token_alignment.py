"""Token alignment and co-occurrence counts for two tokenizers, A and B, applied to the same texts.

Wherever an A token and a B token end on the same byte, a *group* ends and the two tokens are *linked*. The first
pass counts the linked id pairs. A minimal perfect hash over the distinct pairs turns each task's counts into a
dense vector, and the vectors are summed by tree aggregation. The second pass aligns the texts again and looks up
each link's count. Neither tokens nor links are shuffled.

Of two linked tokens, one is a suffix of the other. The number of distinct pairs, and so the size of the lookup
table sent to every task, is therefore bounded by the bytes in the two vocabularies regardless of corpus size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_slices,
    to_python_strings,
)
from caregauge.llm.perfect_hash import PerfectHash
from caregauge.llm.token_cache import TokenCache
from caregauge.llm.tokenizer_files import Encoder, Tokenizer
from caregauge.sources.folders import materialize

_ID_BITS = 32
_VECTORS_PER_SUM = 16
_CACHE_BYTES = 48 << 20
_WORDS_PER_RUN = 16
_TEXTS_AT_ONCE = 256
_SEPARATORS = _NEXT_TOKEN, _NEXT_SIDE, _NEXT_GROUP, _TEXT_END = ",", "|", ";", ""
# UTF-8 lead bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups string"
)


@dataclass(frozen=True)
class TokenizedCorpus:
    """Materialized rows of ``doc_id`` and packed ids ``a`` and ``b``, plus the byte length of each A and B token."""

    rows: DataFrame
    lengths: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinkCounts:
    """The link count of each id pair, indexed by the pair's slot in ``pairs``."""

    pairs: PerfectHash
    counts: np.ndarray

    def is_best(self) -> np.ndarray:
        """Return a mask of the slots whose pair has the highest count for its B id, including ties."""
        _, b_idx = np.unique(self.pairs.keys % (1 << _ID_BITS), return_inverse=True)
        max_counts = np.zeros_like(self.counts)
        np.maximum.at(max_counts, b_idx, self.counts)
        return self.counts == max_counts[b_idx]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``count`` and ``best`` per pair: the mapping to transfer a model from A to B."""
        columns = [
            *np.divmod(self.pairs.keys, 1 << _ID_BITS),
            self.counts,
            self.is_best(),
        ]
        return spark.createDataFrame(
            pa.table(columns, ["a_id", "b_id", "count", "best"])
        )


def tokenize_with_both(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> TokenizedCorpus:
    """Encode each full text, prefixed with a space, with both tokenizers and materialize it for later passes.

    A text gets no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through both tokenizers.
    Rows are processed independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    vocabularies = tokenizer_a.token_bytes(), tokenizer_b.token_bytes()
    by_words = not any(
        re.search(rb"[^ ] ", token) for tokens in vocabularies for token in tokens
    )
    tokens = [pa.array(vocab, pa.large_binary()) for vocab in vocabularies]
    text = F.nullif(F.try_validate_utf8(F.col("text").cast("string")), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.concat(F.lit(" "), text), F.lit("")).alias("text"),
    )
    encode = partial(
        _encode, tokenizers=(tokenizer_a, tokenizer_b), tokens=tokens, by_words=by_words
    )
    rows = materialize(
        limit_arrow_batch_size(texts).mapInArrow(
            encode, "doc_id bigint, a binary, b binary"
        )
    )
    return TokenizedCorpus(
        rows, tuple(pc.binary_length(vocab).to_numpy() for vocab in tokens)
    )


def count_links(tokenized: TokenizedCorpus) -> LinkCounts:
    """Count every linked id pair across the corpus. An empty corpus yields no pairs."""
    count_partition = partial(_count_links, lengths=tokenized.lengths)
    partial_counts = materialize(
        tokenized.rows.mapInArrow(count_partition, "pair bigint, count bigint")
    )
    pairs = PerfectHash.of(
        partial_counts.select("pair").distinct().toArrow()["pair"].to_numpy()
    )

    def to_dense_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            np.add.at(
                counts, pairs.slots(batch["pair"].to_numpy()), batch["count"].to_numpy()
            )
        yield pa.record_batch({"counts": [counts.tobytes()]})

    vectors = partial_counts.mapInArrow(to_dense_vector, "counts binary").withColumn(
        "node", F.spark_partition_id()
    )
    return LinkCounts(
        pairs,
        _tree_sum(vectors, partial_counts.rdd.getNumPartitions(), len(pairs.keys)),
    )


def align_tokens(tokenized: TokenizedCorpus, counts: LinkCounts) -> DataFrame:
    """Return one row per text with ``doc_id``, its token, group and link counts, and its alignment.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``count_sum`` is the sum of the counts of the text's links,
    and ``n_best`` is the number of links with the highest count for their B id, including ties. ``counts`` may come
    from another corpus; a missing pair counts as 0 and is not best. A text without tokens yields zeros and ``''``.
    """
    # Missing pairs get slot -1, which indexes the trailing zero padding.
    slot_stats = np.pad(np.stack([counts.is_best(), counts.counts]), [(0, 0), (0, 1)])
    pairs, lengths = counts.pairs, tokenized.lengths

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = pa.array(np.arange(max(map(len, lengths)))).cast(pa.string())
        labels = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, separator, "")
                for separator in _SEPARATORS
            ]
        )
        for aligned in _iter_alignments(batches, lengths):
            links = pa.array(aligned.pairs).dictionary_encode()
            pair_stats = slot_stats[:, pairs.slots(links.dictionary.to_numpy())]
            prefix_sums = [
                lengths_to_offsets(stat[links.indices.to_numpy()])[aligned.link_offsets]
                for stat in pair_stats
            ]
            offsets = [
                aligned.a.offsets,
                aligned.b.offsets,
                aligned.link_offsets,
                aligned.link_offsets,
                *prefix_sums,
            ]
            names = [column.split()[0] for column in _ALIGNMENT_SCHEMA.split(",")]
            yield pa.record_batch(
                [aligned.doc_ids, *map(np.diff, offsets), aligned.spelled(labels)],
                names,
            )

    return tokenized.rows.mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def _id_type(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")


def _encode(
    batches: Iterator[pa.RecordBatch],
    tokenizers: tuple[Tokenizer, ...],
    tokens: list[pa.Array],
    by_words: bool,
) -> Iterator[pa.RecordBatch]:
    encoders = (
        partial(_encode_chunks, tokenizer.encoder(), vocab, by_words)
        for tokenizer, vocab in zip(tokenizers, tokens)
    )
    cache = TokenCache(*encoders, max_bytes=_CACHE_BYTES)
    for part in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes=1 << 22)
    ):
        data, offsets = to_byte_buffer(part["text"])
        ids_by_tokenizer = cache.encode(
            data, _chunk_offsets(data, offsets, by_words), offsets
        )
        texts, packed, round_trips = from_byte_buffer(data, offsets), [], True
        for ids, vocab in zip(ids_by_tokenizer, tokens):
            id_offsets = ids.offsets.to_numpy()
            id_type = _id_type(len(vocab))
            round_trips = pc.and_(round_trips, _decodes_to_text(ids, vocab, texts))
            packed.append(
                from_byte_buffer(
                    ids.values.to_numpy().astype(id_type), id_offsets * id_type.itemsize
                )
            )
        id_columns = [
            pc.if_else(round_trips, column.cast(pa.binary()), b"") for column in packed
        ]
        yield pa.record_batch([part["doc_id"], *id_columns], ["doc_id", "a", "b"])


def _chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, by_words: bool
) -> np.ndarray:
    """Return the text boundaries and, if ``by_words``, the offsets of single spaces that precede a word.

    Splitting by words is only valid if no token contains a space after a non-space byte.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    if by_words:
        is_boundary[1 : len(data) - 1] = (
            is_space[1:-1] & ~is_space[:-2] & _IS_WORD_START_BYTE[data[2:]]
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decodes_to_text(
    ids: pa.ListArray, tokens: pa.Array, texts: pa.LargeBinaryArray
) -> pa.BooleanArray:
    decoded, token_offsets = to_byte_buffer(tokens.take(ids.values))
    return pc.equal(
        from_byte_buffer(decoded, token_offsets[ids.offsets.to_numpy()]), texts
    )


def _encode_chunks(
    encode: Encoder, tokens: pa.Array, by_words: bool, chunks: pa.LargeBinaryArray
) -> pa.ListArray:
    """Return the token ids of each chunk. Words are concatenated into runs to amortize the high per-text overhead.

    A run's ids are split at word boundaries. If a run does not round-trip, its words are encoded individually.
    """
    data, offsets = to_byte_buffer(chunks)
    can_concat = np.isin(offsets, _chunk_offsets(data, offsets[:0], by_words))
    run_boundaries = np.flatnonzero(
        ~can_concat | (np.arange(len(offsets)) % _WORDS_PER_RUN == 0)
    )
    runs = from_byte_buffer(data, offsets[run_boundaries])
    run_ids = _encode_texts(encode, runs)
    round_trips = _decodes_to_text(run_ids, tokens, runs).to_numpy(zero_copy_only=False)
    ids = run_ids.filter(round_trips).flatten()
    needs_fallback = np.repeat(~round_trips, np.diff(run_boundaries))
    token_offsets = lengths_to_offsets(pc.binary_length(tokens).take(ids).to_numpy())
    id_offsets = np.searchsorted(
        token_offsets, lengths_to_offsets(np.diff(offsets)[~needs_fallback])
    ).astype(np.int32)
    combined = pa.concat_arrays(
        [
            pa.ListArray.from_arrays(id_offsets, ids),
            _encode_texts(encode, chunks.filter(needs_fallback)),
        ]
    )
    return combined.take(np.argsort(np.argsort(needs_fallback, kind="stable")))


def _encode_texts(encode: Encoder, utf8_texts: pa.LargeBinaryArray) -> pa.ListArray:
    texts = to_python_strings(utf8_texts.cast(pa.large_string()))
    list_type = pa.list_(pa.int32())
    id_batches = (
        encode(texts[start : start + _TEXTS_AT_ONCE])
        for start in range(0, len(texts), _TEXTS_AT_ONCE)
    )
    return pa.chunked_array(
        [pa.array(ids, list_type) for ids in id_batches], list_type
    ).combine_chunks()


class _TokenizedSide:
    """One tokenizer's ``ids`` for a slice of texts, with per-text ``offsets`` and per-token byte ``ends``."""

    def __init__(self, packed: pa.Array, lengths: np.ndarray):
        (data, offsets), id_type = to_byte_buffer(packed), _id_type(len(lengths))
        self.ids = data.view(id_type).astype(np.int64)
        self.offsets = offsets // id_type.itemsize
        self.ends = np.cumsum(lengths[self.ids])


class _Alignment:
    """The links of a slice of texts. Both sides decode to the same bytes, so the slice is aligned as one text."""

    def __init__(self, part: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]):
        self.doc_ids = part["doc_id"]
        self.a = _TokenizedSide(part["a"], lengths[0])
        self.b = _TokenizedSide(part["b"], lengths[1])
        end_counts = np.zeros(self.a.ends[-1:].sum() + 1, np.uint8)
        end_counts[self.a.ends] = 1
        end_counts[self.b.ends] += 1
        self.linked_a, self.linked_b = (
            np.flatnonzero(end_counts[side.ends] == 2) for side in (self.a, self.b)
        )
        self.pairs = self.a.ids[self.linked_a] << _ID_BITS | self.b.ids[self.linked_b]
        self.link_offsets = np.searchsorted(self.linked_a, self.a.offsets)

    def spelled(self, labels: pa.Array) -> pa.Array:
        """Format each text's groups as a string. ``labels`` has one block per separator: every id with that suffix."""
        block_start = dict(
            zip(_SEPARATORS, range(0, len(labels), len(labels) // len(_SEPARATORS)))
        )
        a_labels = self.a.ids + block_start[_NEXT_TOKEN]
        b_labels = self.b.ids + block_start[_NEXT_TOKEN]
        a_labels[self.linked_a] += block_start[_NEXT_SIDE]
        b_labels[self.linked_b] += block_start[_NEXT_GROUP]
        b_labels[np.setdiff1d(self.b.offsets, [0]) - 1] += (
            block_start[_TEXT_END] - block_start[_NEXT_GROUP]
        )
        run_lengths = np.column_stack(
            [np.diff(linked, prepend=-1) for linked in (self.linked_a, self.linked_b)]
        )
        is_b = np.repeat(np.tile([False, True], len(run_lengths)), run_lengths.ravel())
        interleaved = np.empty(len(is_b), np.int32)
        interleaved[np.flatnonzero(~is_b)], interleaved[np.flatnonzero(is_b)] = (
            a_labels,
            b_labels,
        )
        data, offsets = to_byte_buffer(labels.take(interleaved))
        return from_byte_buffer(data, offsets[self.a.offsets + self.b.offsets]).cast(
            pa.string()
        )


def _iter_alignments(
    batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]
) -> Iterator[_Alignment]:
    return (
        _Alignment(batch[rows], lengths)
        for batch in batches
        for rows in iter_slices(batch["a"], max_bytes=1 << 18)
    )


def _count_links(
    batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count the links of each distinct id pair within one partition."""
    totals = pa.table({"pair": np.empty(0, np.int64), "count": np.empty(0, np.int64)})
    for aligned in _iter_alignments(batches, lengths):
        combined = pa.concat_tables(
            [
                totals,
                pa.table(pc.value_counts(aligned.pairs).flatten(), totals.column_names),
            ]
        )
        totals = (
            combined.group_by("pair", use_threads=False)
            .aggregate([("count", "sum")])
            .rename_columns(combined.column_names)
        )
    yield from totals.to_batches()


def _sum_vectors(vectors: pa.Table, size: int) -> np.ndarray:
    return sum(
        (
            np.frombuffer(buffer, np.int64)
            for buffer in to_python_strings(vectors["counts"])
        ),
        np.zeros(size, np.int64),
    )


def _tree_sum(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sum the vectors by tree aggregation on their ``node`` index, to bound the fan-in of each reducer."""

    def sum_siblings(siblings: pa.Table) -> pa.Table:
        return pa.table(
            {
                "counts": [_sum_vectors(siblings, size).tobytes()],
                "node": siblings["node"][:1],
            }
        )

    while n_vectors > 1:
        by_parent = vectors.withColumn(
            "node", F.expr(f"int(node div {_VECTORS_PER_SUM})")
        ).groupBy("node")
        vectors = by_parent.applyInArrow(sum_siblings, vectors.schema)
        n_vectors = -(-n_vectors // _VECTORS_PER_SUM)
    return _sum_vectors(vectors.toArrow(), size)
