"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The default thresholds for lines and for 5- to 10-grams come from Rae et al., "Scaling Language Models:
Methods, Analysis & Insights from Training Gopher" (2021), table A1.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import with_kernel_columns, sanitize_text
from caregauge.llm.words import Words, splitmix64

SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. ``max_coverage`` maps n-gram length to a maximum fraction of word characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def screen_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each full text and flag the documents to keep. Adds these columns:

    - ``n_words``; ``word_chars``: code points in words; ``n_symbols``: matches of :data:`SYMBOL_PATTERN`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``line_coverage``: their fraction of characters.
    - ``n_repeat_words``: words inside a 3-gram that occurs more than once, including its first occurrence.
    - ``coverage_<n>``: the fraction of word characters inside repeated n-grams. Overlaps count once.
    - ``base_failed``: too few words or too many repeated words; ``kept``: passes the base and all coverage checks.

    Null or empty texts get zero for every metric and are not kept. Rows are scored independently, even duplicates.
    """
    lengths = sorted(rules.max_coverage)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    limits = {"line_coverage": rules.max_line_coverage} | {
        f"coverage_{n}": rules.max_coverage[n] for n in lengths
    }
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in count_cols),
            *(f"{name} double" for name in limits),
        ]
    )
    metrics = with_kernel_columns(
        docs,
        sanitize_text(),
        partial(map, partial(_compute_repetition_metrics, lengths=lengths)),
        schema,
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_limits = reduce(
        operator.and_, (F.col(name) <= limit for name, limit in limits.items())
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_repetition_metrics(
    texts: pa.Array, lengths: list[int]
) -> list[np.ndarray]:
    words = Words.of(texts)
    word_chars = words.per_text(words.lengths)
    repeat_masks = _mark_repeated_ngram_words(words, {_REPEAT_WINDOW, *lengths})
    n_symbols = pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy()
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)
    coverages = [
        words.per_text(words.lengths * repeat_masks[n]) / np.maximum(word_chars, 1)
        for n in lengths
    ]
    n_repeat_words = words.per_text(repeat_masks[_REPEAT_WINDOW])
    return [
        words.per_text(),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        line_coverage,
        *coverages,
    ]


def _mark_repeated_ngram_words(
    words: Words, lengths: set[int]
) -> dict[int, np.ndarray]:
    """Return, for each n, a mask of the words inside an n-gram that occurs more than once in the same text.

    An n-gram can repeat only if its prefix does, so each pass sorts only the candidates left by the previous one.
    """
    text_salt = splitmix64(words.text_no)
    words_left = words.words_left()
    starts = np.arange(len(words_left))
    repeat_masks = {}
    for n, hashes in words.rolling_hashes(max(lengths)):
        if n in lengths:
            starts = starts[words_left[starts] >= n]
            _, ngram_ids, occurrences = np.unique(
                hashes[starts] + text_salt[starts],
                return_inverse=True,
                return_counts=True,
            )
            starts = starts[occurrences[ngram_ids] > 1]
            repeat_masks[n] = np.zeros(len(words_left), bool)
            for offset in range(n):
                repeat_masks[n][starts + offset] = True
    return repeat_masks


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate line count and duplicate-line character fraction, ignoring blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(line_lists.flatten()), "")
    lines = line_lists.flatten().filter(has_word)
    text_idx = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            text_idx << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    n_chars = pc.utf8_length(lines).to_numpy()
    sum_by_text = partial(np.bincount, text_idx, minlength=len(texts))
    return sum_by_text(is_duplicate).astype(np.int64), sum_by_text(
        n_chars * is_duplicate
    ) / np.maximum(sum_by_text(n_chars), 1)
