"""Substring deduplication using sliding windows (spans) of sentences.

Every sufficiently long run of consecutive sentences is hashed. The first occurrence of a span, ordered by
``doc_id`` and then by position, is kept. Sentences covered by any later occurrence are removed from their documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caregauge.llm.batches import (
    limit_arrow_batch_size,
    run_starts,
    iter_slices,
    to_python_strings,
    sanitize_text,
)
from caregauge.llm.words import splitmix64
from caregauge.operators.joins import prevent_broadcast, join_group_aggregates
from caregauge.sources.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# A sentence ends at a newline, a CJK terminator, or terminal punctuation and any closing marks before whitespace.
# Each match includes its trailing whitespace, so concatenating the sentences reproduces the text.
_SENTENCE_PATTERN = re.compile(
    r"""(?!\Z) \s*+ (?: [^.!?。！？\n]++ | [.!?]++ ["'”’»)\]]*+ (?=\S) )*+ [.!?。！？]*+ ["'”’»)\]」]*+ \s*+""",
    re.VERBOSE,
)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_REWRITE_RESULT_SCHEMA = "text string, n_sentences bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: at least ``sentences`` consecutive sentences and ``min_words`` words.

    ``min_words`` forces longer spans over short sentences, such as list items, which often repeat by chance.
    """

    sentences: int = 2
    min_words: int = 20

    def __post_init__(self):
        if min(self.sentences, self.min_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, leaving the rest unchanged. Returns one row per input row.

    Adds ``n_sentences`` (before removal), ``n_removed``, and ``removed`` (the removed code point ranges).
    Sentences are compared by 64-bit hash after whitespace normalization. Only whole sentences are removed,
    whatever their length, so duplicates within a sentence or shorter than the minimum span are kept.

    Null text stays null, and a fully duplicated text becomes empty. Rows with the same id are not deduplicated
    against each other, so duplicate rows get the same result. Rows with a null id are deduplicated only within
    their own text. Spans are shuffled as hashes, with map-side aggregation to find their first document; join
    skew from hot spans is left to adaptive query execution. The text is shuffled once, by id.
    """
    scratch_dir = create_scratch_folder(docs.sparkSession, "spans")
    with scratch_scope(docs.sparkSession):
        duplicate_spans = write_table(
            _find_duplicate_spans(limit_arrow_batch_size(docs), rule),
            scratch_dir,
            "later",
        )
    spans_by_doc = duplicate_spans.groupBy(F.col("doc_id").alias("holder")).agg(
        F.collect_set("span").alias("spans")
    )

    @F.arrow_udf(_REWRITE_RESULT_SCHEMA)
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, cross_doc_spans in batches:
            yield from (
                _rewrite_texts(text[rows], cross_doc_spans[rows], rule)
                for rows in iter_slices(text)
            )

    # Mark the UDF nondeterministic so a downstream filter on its result does not make Spark evaluate it twice.
    result = rewrite.asNondeterministic()(sanitize_text(), spans_by_doc["spans"])
    columns = {name: result[name] for name in ("n_sentences", "n_removed", "removed")}
    columns["text"] = F.when(F.col("text").isNotNull(), result["text"])
    joined = docs.join(
        prevent_broadcast(spans_by_doc),
        F.col("doc_id") == spans_by_doc["holder"],
        "left",
    )
    return joined.withColumns(columns).drop(
        spans_by_doc["holder"], spans_by_doc["spans"]
    )


def split_sentences(text: str) -> list[str]:
    """Split a text into sentences, preserving each sentence's trailing whitespace."""
    return _SENTENCE_PATTERN.findall(text)


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the (``doc_id``, ``span``) pairs whose span also occurs in a document with a lower id."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    spans = materialize(
        texts.mapInArrow(
            partial(_extract_span_hashes, rule=rule), "doc_id bigint, span bigint"
        )
    )
    doc_id_ranges = spans.groupBy("span").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_spans = doc_id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    return (
        join_group_aggregates(spans, shared_spans, ["span"])
        .filter(F.col("doc_id") > F.col("first"))
        .drop("first")
    )


class _Spans:
    """Sorted spans for a batch of texts, as half-open ``[start, end)`` ranges of batch-wide sentence indices.

    Only the shortest span starting at each sentence and the shortest span ending at each sentence are stored.
    Together they cover every longer repeated run, so the result is equivalent to hashing all runs.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.sentences = list(map(split_sentences, to_python_strings(texts)))
        self.bounds = np.cumsum([0, *map(len, self.sentences)])
        n_words, hashes = [0], []
        for words in map(
            bytes.split, map(str.encode, chain.from_iterable(self.sentences))
        ):
            n_words.append(len(words))
            hashes.append(xxh3_64_intdigest(b" ".join(words)))
        word_offsets = np.cumsum(n_words)
        sentence_idx = np.arange(len(hashes))
        ends = np.maximum(
            sentence_idx + rule.sentences,
            np.searchsorted(word_offsets, word_offsets[:-1] + rule.min_words),
        )
        min_words_starts = (
            np.searchsorted(
                word_offsets, word_offsets[1:] - rule.min_words, side="right"
            )
            - 1
        )
        starts = np.minimum(sentence_idx + 1 - rule.sentences, min_words_starts)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        forward_spans = (sentence_idx << 32 | ends)[ends <= self.bounds[text_idx + 1]]
        backward_spans = (starts << 32 | sentence_idx + 1)[
            starts >= self.bounds[text_idx]
        ]
        packed_spans = np.sort(np.concatenate([forward_spans, backward_spans]))
        self.start, self.end = np.divmod(
            packed_spans[run_starts(packed_spans)], 1 << 32
        )
        self.text_no = text_idx[self.start]
        self.hashes = _compute_rolling_hashes(
            np.array(hashes, np.uint64), self.start, self.end
        )

    def first_in_text(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct span within each text."""
        return np.sort(
            np.unique(
                _salt_hashes_by_text(self.hashes, self.text_no), return_index=True
            )[1]
        )


def _compute_rolling_hashes(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each ``[start, end)`` range using prefix sums."""
    powers, inverses = (
        np.full(
            len(hashes), pow(_ROLLING_HASH_BASE, sign, 1 << 64), np.uint64
        ).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return ((prefix_sums[end] - prefix_sums[start]) * inverses[start]).view(np.int64)


def _salt_hashes_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    return hashes + splitmix64(text_idx).view(np.int64)


def _extract_span_hashes(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        spans = _Spans(chunk["text"], rule)
        first_idx = spans.first_in_text()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(spans.text_no[first_idx]),
                "span": spans.hashes[first_idx],
            }
        )


def _rewrite_texts(
    texts: pa.Array, cross_doc_spans: pa.ListArray, rule: SpanRule
) -> pa.StructArray:
    spans = _Spans(texts, rule)
    text_idx = np.repeat(
        np.arange(len(texts)),
        pc.list_value_length(cross_doc_spans).fill_null(0).to_numpy(),
    )
    first_idx = spans.first_in_text()
    is_duplicate = np.ones(len(spans.hashes), bool)
    cross_doc_keys = pa.array(
        _salt_hashes_by_text(cross_doc_spans.flatten().to_numpy(), text_idx)
    )
    is_duplicate[first_idx] = pc.is_in(
        pa.array(
            _salt_hashes_by_text(spans.hashes[first_idx], spans.text_no[first_idx])
        ),
        cross_doc_keys,
    )
    n_starts, n_ends = (
        np.bincount(boundary[is_duplicate], minlength=spans.bounds[-1] + 1)
        for boundary in (spans.start, spans.end)
    )
    covered = np.split(np.cumsum(n_starts - n_ends)[:-1] > 0, spans.bounds[1:-1])
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = {
        "text": pa.string(),
        "n_sentences": pa.int64(),
        "n_removed": pa.int64(),
        "removed": ranges_type,
    }
    return pa.array(
        map(_remove_covered_sentences, spans.sentences, covered), pa.struct(fields)
    )


def _remove_covered_sentences(sentences: list[str], covered: np.ndarray) -> tuple:
    if not covered.any():
        return "".join(sentences), len(sentences), 0, []
    offsets = np.cumsum([0, *map(len, sentences)])[
        np.diff(covered, prepend=False, append=False)
    ].tolist()
    return (
        "".join(compress(sentences, ~covered)),
        len(sentences),
        covered.sum(),
        list(zip(offsets[::2], offsets[1::2])),
    )
