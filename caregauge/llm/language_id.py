"""Language identification with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, and is
normalised so that self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters reveal your native
language?", 2014). One-versus-rest kernel ridge regression is fitted in the span of a few landmark texts (the
Nystroem method). N-grams are hashed to a fixed number of features, which bounds model size for any writing system.
Texts are scored in batches: one matrix product gives their kernel values against the landmarks, a second the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    with_kernel_columns,
    iter_slices,
    to_python_strings,
    sanitize_text,
)
from caregauge.llm.training import sample_labelled_docs
from caregauge.operators.ordered import with_running_columns, position

UNDETERMINED = "und"

_FEATURE_HASH_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}
_MAX_CHUNK_CELLS = 1 << 18


@dataclass(frozen=True)
class Landmarks:
    """Hashed n-gram features of the landmark texts.

    ``slots`` holds the feature indices present in any landmark, ``marks`` is a bit-packed feature-by-landmark
    presence matrix, and ``norms`` holds each landmark's L2 norm.
    """

    slots: np.ndarray
    marks: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, features_by_text: list[np.ndarray]) -> "Landmarks":
        all_features = np.unique(np.concatenate(features_by_text))
        bitmap = np.zeros((len(all_features), -(-len(features_by_text) // 8)), np.uint8)
        for text_idx, text_features in enumerate(features_by_text):
            bitmap[all_features.searchsorted(text_features), text_idx // 8] |= (
                0x80 >> text_idx % 8
            )
        return cls(all_features, bitmap, np.sqrt(list(map(len, features_by_text))))

    def kernel(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel between each binary feature row and each landmark, skipping features either side lacks."""
        shared_counts = np.zeros((len(features), len(self.norms)))
        for rows, landmark_features in self._blocks(
            np.flatnonzero(features.any(axis=0)[self.slots])
        ):
            shared_counts += (
                features.take(self.slots[rows], axis=1).astype(np.float32)
                @ landmark_features
            )
        return shared_counts / np.outer(
            np.sqrt(list(map(np.count_nonzero, features))), self.norms
        )

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        shared_counts = sum(
            features.T @ features
            for _, features in self._blocks(np.arange(len(self.slots)))
        )
        return shared_counts / np.outer(self.norms, self.norms)

    def _blocks(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in np.array_split(
            rows, 1 + len(rows) * len(self.norms) // _MAX_CHUNK_CELLS
        ):
            yield chunk, np.unpackbits(
                self.marks[chunk], axis=1, count=len(self.norms)
            ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. The dual ``coefficients`` have one row per landmark and one column per language."""

    languages: tuple[str, ...]
    longest: int
    landmarks: Landmarks
    coefficients: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    n_landmarks: int = 256,
    longest: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text`` on at most ``max_rows`` documents, balanced across languages.

    Every language in the sample is included and gets a landmark, even if that exceeds ``n_landmarks``.
    Rows with a null id, a null language or no letters are ignored. The normal equations are accumulated on the
    executors, which return only matrices with one row per landmark.
    """
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_rows
    )
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), longest, Landmarks.of([np.zeros(1, int)]), np.zeros((1, 1))
        )
    landmarks = Landmarks.of(
        _select_landmark_features(sample, max(n_landmarks, len(languages)), longest)
    )
    n_rows = len(landmarks.norms)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows, n_rows + len(languages)))
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], **_SLICE_LIMITS)
        ):
            kernel = landmarks.kernel(
                _build_ngram_features(to_python_strings(chunk["text"]), longest)
            )
            targets = np.equal.outer(to_python_strings(chunk["label"]), languages)
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = sample.select("text", "label").mapInArrow(
        accumulate_normal_equations, "cell bigint, part double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
    )
    gram, moments = np.hsplit(sums.to_numpy().reshape(n_rows, -1), [n_rows])
    coefficients = np.linalg.lstsq(
        gram + ridge * landmarks.own_kernel(), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, longest, landmarks, coefficients)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language, and ``score``, its score clipped to [0, 1].

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model had no
    training data. Scores are rounded to six decimals, and ties go to the first language in code point order. Rows
    are scored independently, without truncation or a shuffle.
    """

    def predict_batch(batch: pa.Array) -> list[np.ndarray]:
        texts = to_python_strings(batch)
        scores = (
            model.landmarks.kernel(_build_ngram_features(texts, model.longest))
            @ model.coefficients
        ).round(6)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.where(
            has_letter, np.take(model.languages, scores.argmax(axis=1)), UNDETERMINED
        )
        return [predictions, scores.max(axis=1).clip(0, 1) * has_letter]

    return with_kernel_columns(
        docs,
        sanitize_text(),
        partial(map, predict_batch),
        "lang_pred string, score double",
        **_SLICE_LIMITS,
    )


def _build_ngram_features(texts: list[str], longest: int) -> np.ndarray:
    """Build a binary row of hashed, lower-cased n-grams per text. Newlines and text boundaries count as spaces."""
    features = np.zeros((len(texts), _NUM_FEATURES), bool)
    for row, text in zip(features, texts):
        padded = " " + text.lower().replace("\n", " ") + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for n in range(longest):
            hashes = (hashes[:-1] + code_points[n:]) * _HASH_MULTIPLIER
            row[(hashes >> (32 - _FEATURE_HASH_BITS)).astype(np.intp)] = True
    return features


def _select_landmark_features(
    sample: DataFrame, n_landmarks: int, longest: int
) -> list[np.ndarray]:
    """Select landmark texts round-robin across languages and return their feature indices."""
    keys = sample.select("doc_id", "label").distinct()
    ranked_keys = with_running_columns(
        keys, ["label"], [F.xxhash64("doc_id"), "doc_id"], split=False, turn=position()
    )
    landmark_keys = ranked_keys.orderBy("turn", "label").limit(n_landmarks)

    def extract_feature_indices(batch: pa.Array) -> list[list]:
        return [
            list(
                map(
                    np.flatnonzero,
                    _build_ngram_features(to_python_strings(batch), longest),
                )
            )
        ]

    landmark_docs = sample.join(F.broadcast(landmark_keys), ["doc_id", "label"])
    with_features = with_kernel_columns(
        landmark_docs,
        sanitize_text(),
        partial(map, extract_feature_indices),
        "slots array<bigint>",
        **_SLICE_LIMITS,
    )
    return list(
        with_features.select("doc_id", "slots")
        .toArrow()
        .sort_by("doc_id")["slots"]
        .to_numpy()
    )
