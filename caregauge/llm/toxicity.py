"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on folded (normalized) text.

Each match adds its term's weight, divided by a length normalization factor. A fitted calibration curve maps this
evidence to a Poisson rate of offences, and the score is the probability of at least one: ``1 - exp(-rate)``.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    with_kernel_columns,
    iter_slices,
    to_python_strings,
    sanitize_text,
)
from caregauge.llm.folding import UNSPACED_LETTER, fold
from caregauge.llm.training import sample_labelled_docs

# Default English abusive terms, keyed by weight and usable without labels. Mild terms also have harmless uses.
_SEED_TERMS = {
    3.0: "asshole, bastard, bitch, dickhead, fuck off, fuck you, go to hell, kill yourself, piece of shit, scumbag",
    1.5: "cretin, dimwit, dumbass, halfwit, idiot, idiots, imbecile, jackass, moron, morons, scum, shut up",
    1.0: "clown, disgusting, dumb, hate you, jerk, loser, losers, pathetic, stupid, trash, vermin, worthless",
}
# Allowlist of harmless phrases that contain a seed term.
_SEED_EXCEPTIONS = (
    "bastard file, circus clown, clean and jerk, clown fish, dumb luck, dumb terminal, idiot proof, jerk chicken, "
    "keep it simple stupid, knee jerk, pathetic fallacy, pond scum, soap scum, trash bag, trash bin, trash can, "
    "trash collection, vermin control, winners and losers"
)

_WORDS_PER_PASSAGE = 100
_STEM_LENGTHS = range(4, 9)
_LETTER_RUN = regex.compile(f"(?: {UNSPACED_LETTER}){{2,}}")
_RUN_LENGTHS = range(2, 5)
_MIN_TOXIC_DOCS = 2
_MIN_TOXIC_SHARE = 0.7
_MIN_WEIGHT = 0.05
_SPARSITY = 0.5
_SEED_STRENGTH = 2.0
_FIT_STEPS = 100
_GAINS = np.geomspace(0.25, 4, 33).tolist()
_STEEPNESSES = (1.0, 1.5, 2.0, 3.0, 4.0)
_EXPOSURE_UNITS = 10_000
_TERM_STATS_SCHEMA = "term string, exposure bigint, toxic_exposure bigint, n_toxic bigint, first_way string, last_way string"


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases; a trailing ``*`` marks a stem. Matches inside one of ``exceptions`` are ignored.

    With a ``steepness`` above 1, the rate grows superlinearly, so multiple matches reinforce each other.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight
            for weight, terms in _SEED_TERMS.items()
            for term in terms.split(", ")
        }
    )
    exceptions: Sequence[str] = tuple(_SEED_EXCEPTIONS.split(", "))
    base_rate: float = 0.01
    gain: float = 1.0
    steepness: float = 1.0

    def rate(self, evidence: np.ndarray) -> np.ndarray:
        """Return the offence rate for ``evidence``, each text's sum of weighted, length-normalized matches."""
        return self.base_rate + (self.gain * np.maximum(evidence, 0)) ** self.steepness


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.7
) -> DataFrame:
    """Add the columns ``score``, ``toxic`` (``score >= threshold``) and ``terms`` (the distinct matched terms).

    A text without matches, such as a null or empty one, gets the low score implied by the base rate. Each row is
    scored independently on its full text, without truncation or a shuffle. In scripts written without spaces,
    terms match at any position and text length is measured in letters.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def kernel(text_batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = _TermMatcher(terms, lexicon.exceptions)
        for texts in text_batches:
            doc_matches = list(map(matcher, to_python_strings(texts)))
            evidence = np.array(
                [
                    sum(
                        weights[term_idx] * exposure
                        for term_idx, exposure in hits.items()
                    )
                    for hits in doc_matches
                ]
            )
            yield [
                -np.expm1(-lexicon.rate(evidence)),
                [sorted(terms[term_idx] for term_idx in hits) for hits in doc_matches],
            ]

    scored = with_kernel_columns(
        docs, sanitize_text(), kernel, "score double, terms array<string>"
    )
    return scored.withColumn("toxic", F.col("score") >= threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_rows: int = 12_000,
) -> Lexicon:
    """Extend and reweight ``seed`` using ``labels`` (``doc_id``, ``toxic``), in any language they cover.

    At most ``max_rows`` labelled documents are used. Candidates are the words, stems and character n-grams (in
    unspaced scripts) associated with the toxic class. Null labels are ignored, and a document with both labels is
    one example of each class. Returns ``seed`` unchanged unless both classes are present.
    """
    sample = sample_labelled_docs(
        docs,
        labels.select("doc_id", F.col("toxic").cast("boolean").alias("label")),
        max_rows,
    )
    if sample.select("label").distinct().count() < 2:
        return seed
    seed_patterns = set(map(_term_pattern, seed.weights))
    terms = [
        *seed.weights,
        *(
            term
            for term in _select_candidate_terms(sample)
            if _term_pattern(term) not in seed_patterns
        ),
    ]

    def kernel(text_batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = _TermMatcher(terms, seed.exceptions)
        for texts in text_batches:
            doc_matches = list(map(matcher, to_python_strings(texts)))
            yield [
                [list(hits) for hits in doc_matches],
                [list(hits.values()) for hits in doc_matches],
            ]

    matches = (
        with_kernel_columns(
            sample, sanitize_text(), kernel, "terms array<int>, amounts array<double>"
        )
        .drop("text")
        .toArrow()
    )
    prior = np.array([seed.weights.get(term, 0.0) for term in terms])
    matches = matches.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    weights, base_rate, evidence = _fit_weights(matches, prior)
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    fitted = _calibrate_lexicon(
        replace(seed, weights=nonzero_weights, base_rate=base_rate),
        evidence,
        matches["label"].to_numpy(),
    )
    return replace(fitted, base_rate=min(base_rate, seed.base_rate))


class _TermMatcher:
    """Computes a text's exposure to each matched term: the match count, normalized by text length."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_idx, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (pattern := _term_pattern(term)).strip():
                self._automaton.add_word(pattern, (term_idx, len(pattern)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> dict[int, float]:
        folded = fold(text)
        hits = self._automaton.iter(folded) if len(self._automaton) else ()
        counts, exception_end = Counter(), -1
        for end, (term_idx, _) in sorted(
            hits, key=lambda hit: (hit[0] - hit[1][1], -hit[0])
        ):
            if term_idx is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_idx] += 1
        norm = _length_norm(folded)
        return {term_idx: count / norm for term_idx, count in counts.items()}


def _length_norm(folded: str) -> float:
    return math.sqrt(1 + (folded.count(" ") - 1) / _WORDS_PER_PASSAGE)


def _term_pattern(term: str) -> str:
    """Return the term's search pattern. The surrounding spaces prevent matches inside other words."""
    return fold(term).rstrip() if term.endswith("*") else fold(term)


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Select the words and stems associated with toxic documents. A stem needs multiple continuations in them.

    Association is the toxic share of exposure, not of documents, because a long clean text contains nearly every stem.
    """
    by_term = (
        sample.select("text", "label")
        .mapInArrow(_count_terms, _TERM_STATS_SCHEMA)
        .groupBy("term")
    )
    term_stats = by_term.agg(
        F.sum("n_toxic").alias("n_toxic"),
        (F.sum("toxic_exposure") / F.sum("exposure")).alias("share"),
        (F.min("first_way") < F.max("last_way")).alias("branches"),
    )
    toxic_terms = term_stats.filter(
        (F.col("n_toxic") >= _MIN_TOXIC_DOCS) & (F.col("share") >= _MIN_TOXIC_SHARE)
    )
    candidates = toxic_terms.filter(F.col("branches") | ~F.col("term").endswith("*"))
    ranked = sorted(
        candidates.select(-F.col("n_toxic") * F.col("share") ** 4, "term").collect()
    )
    return _drop_nested_terms([term for _, term in ranked])


def _drop_nested_terms(ranked_terms: list[str]) -> list[str]:
    """Keep the higher ranked of a stem and a term it covers, to avoid spreading few examples over many weights."""
    selected, covering_stems = set(), set()
    for term in ranked_terms:
        stems = {f"{term[:length]}*" for length in _STEM_LENGTHS}
        if term not in covering_stems and selected.isdisjoint(stems):
            selected.add(term)
            covering_stems |= stems
    return sorted(selected)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice term stats: exposure, toxic document count, and min/max next character in toxic documents.

    Each word counts once per text. Exposures are scaled to integers so that their sums are order-independent.
    """
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        folded = list(map(fold, to_python_strings(batch_slice["text"])))
        word_lists = pa.array(map(_distinct_words, folded), pa.list_(pa.string()))
        doc_idx = pc.list_parent_indices(word_lists)
        exposure = pa.array(
            [math.ceil(_EXPOSURE_UNITS / _length_norm(text)) for text in folded]
        ).take(doc_idx)
        is_toxic = batch_slice["label"].take(doc_idx)
        toxic_columns = {
            "toxic_exposure": pc.if_else(is_toxic, exposure, 0),
            "toxic_doc": pc.if_else(is_toxic, doc_idx, None),
        }
        words = pa.table(
            {"term": word_lists.flatten(), "exposure": exposure} | toxic_columns
        )
        yield from _aggregate_term_stats(
            words.append_column("way", pa.nulls(len(words), pa.string()))
        )
        words = words.filter(pc.invert(pc.match_substring(words["term"], " ")))
        for length in _STEM_LENGTHS:
            words = words.filter(
                pc.greater_equal(pc.utf8_length(words["term"]), length)
            )
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words["term"], 0, length), "*", ""
            )
            next_char = pc.utf8_slice_codeunits(words["term"], length, length + 1)
            toxic_next_char = pc.if_else(
                pc.is_valid(words["toxic_doc"]), next_char, None
            )
            yield from _aggregate_term_stats(
                words.set_column(0, "term", stems).append_column("way", toxic_next_char)
            )


def _distinct_words(folded: str) -> list[str]:
    """Return a text's distinct words, including short character n-grams for scripts written without spaces."""
    words = set(folded.split())
    for letters in map(str.split, _LETTER_RUN.findall(folded)):
        words.update(
            " ".join(letters[start : start + n])
            for n in _RUN_LENGTHS
            for start in range(len(letters) - n + 1)
        )
    return list(words)


def _aggregate_term_stats(occurrences: pa.Table) -> list[pa.RecordBatch]:
    aggregations = [
        ("exposure", "sum"),
        ("toxic_exposure", "sum"),
        ("toxic_doc", "count_distinct"),
    ]
    stats = occurrences.group_by("term", use_threads=False).aggregate(
        [*aggregations, ("way", "min"), ("way", "max")]
    )
    return stats.rename_columns(
        [column.split()[0] for column in _TERM_STATS_SCHEMA.split(",")]
    ).to_batches()


def _fit_weights(
    matches: pa.Table, prior: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit by expectation maximization and return non-negative weights, the base rate and per-document evidence.

    The terms in a toxic document share responsibility for its label, so a word that only co-occurs with real abuse
    shrinks to zero. Seed terms are regularized towards their prior weight instead, unless the labels outweigh it.
    """
    labels = matches["label"].to_numpy().astype(float)
    doc_idx = np.repeat(
        np.arange(len(labels)), pc.list_value_length(matches["terms"]).to_numpy()
    )
    term_idx, exposure = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("terms", "amounts")
    )
    total_exposure = np.bincount(term_idx, exposure, len(prior))
    weights = np.where(prior > 0, prior, 0.5)
    base_rate = 0.01
    for _ in range(_FIT_STEPS):
        label_to_prob_ratio = labels / -np.expm1(
            -base_rate - np.bincount(doc_idx, weights[term_idx] * exposure, len(labels))
        )
        expected_counts = weights * np.bincount(
            term_idx, exposure * label_to_prob_ratio[doc_idx], len(prior)
        )
        regularization = np.where(
            prior > 0, _SEED_STRENGTH, _SPARSITY / (weights + 0.5)
        )
        weights = (expected_counts + _SEED_STRENGTH * prior) / (
            total_exposure + regularization
        )
        base_rate = float(base_rate * label_to_prob_ratio.sum() + 0.01) / (
            len(labels) + 1
        )
    weights[weights < _MIN_WEIGHT] = 0
    return (
        weights,
        base_rate,
        np.bincount(doc_idx, weights[term_idx] * exposure, len(labels)),
    )


def _calibrate_lexicon(
    lexicon: Lexicon, evidence: np.ndarray, is_toxic: np.ndarray
) -> Lexicon:
    """Return the lexicon with the most likely gain and steepness from a grid search, both regularized towards 1."""

    def penalized_log_likelihood(candidate: Lexicon) -> float:
        rates = candidate.rate(evidence)
        penalty = math.log(candidate.gain) ** 2 + math.log(candidate.steepness) ** 2
        return (
            np.log(-np.expm1(-rates[is_toxic])).sum() - rates[~is_toxic].sum() - penalty
        )

    param_grid = product(_GAINS, _STEEPNESSES)
    return max(
        (
            replace(lexicon, gain=gain, steepness=steepness)
            for gain, steepness in param_grid
        ),
        key=penalized_log_likelihood,
    )
