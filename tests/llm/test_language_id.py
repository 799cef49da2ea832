import random

import numpy as np
import pytest

from caregauge.llm.language_id import fit_language_model, identify_language
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two have identical letter frequencies, so only longer n-grams distinguish them.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ko", "li", "mu", "ta"],
    "cc": ["да", "не", "по"],
}


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    languages = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (doc_id, generate_text(rng, language, rng.randint(3, 60)), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (900, None, "xx"),
        (901, "123", "yy"),
        (902, "kalo", None),
        (None, "kalo", "zz"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_inline_table(spark, rows, SCHEMA), "label count"
        ),
        max_rows=90,
        n_landmarks=24,
    )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    rng = random.Random(10)
    expected = list(SYLLABLES) * 30
    texts = [
        generate_text(rng, language, rng.randint(3, 50)) for language in expected[:-1]
    ] + [generate_text(rng, "cc", 200_000)]
    rows = collect_by_id(identify_language(documents(spark, texts), model).drop("text"))
    assert model.languages == tuple(SYLLABLES)
    assert [rows[doc_id].lang_pred for doc_id in range(len(texts))] == expected
    assert all(0.4 < row.score <= 1 for row in rows.values())


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    examples = [("abab", "x"), ("aab", "x"), ("cdb", "y"), ("dcc", "y")]
    queries = ["abb", "dc", "bad"]

    def kernel(text_a: str, text_b: str) -> float:
        a, b = (
            {f" {t} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
            for t in (text_a, text_b)
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    def build_gram_matrix(texts: list[str]) -> np.ndarray:
        return np.array(
            [[kernel(text, example) for example, _ in examples] for text in texts]
        )

    targets = [[lang == "x", lang == "y"] for _, lang in examples]
    expected_scores = build_gram_matrix(queries) @ np.linalg.solve(
        build_gram_matrix([text for text, _ in examples]) + 0.3 * np.eye(4), targets
    )
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    fitted_model = fit_language_model(
        create_inline_table(spark, rows, SCHEMA), longest=3, ridge=0.3
    )
    scores = [
        row.score
        for row in identify_language(documents(spark, queries), fitted_model).collect()
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 ?! 😀", "12 ?! 😀"], [1, None, 2, 2]),
        "score lang_pred",
    )
    assert [
        (row.lang_pred, row.score) for row in identify_language(docs, model).collect()
    ] == [("und", 0.0)] * 4
    assert identify_language(docs.limit(0), model).collect() == []


def test_predicts_undetermined_with_empty_training_set(spark):
    empty_model = fit_language_model(create_inline_table(spark, [], SCHEMA))
    assert identify_language(documents(spark, ["kalo"]), empty_model).first()[2:] == (
        "und",
        0.0,
    )


def test_small_model_learns_hundreds_of_languages(spark):
    rng = random.Random(11)
    alphabets = {
        f"l{i:03d}": [chr(0x4E00 + 3 * i + offset) for offset in range(6)]
        for i in range(300)
    }

    def generate_examples() -> list[tuple[str, str]]:
        return [
            ("".join(rng.choices(letters, k=60)), language)
            for language, letters in alphabets.items()
        ]

    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(
            generate_examples() + generate_examples() + generate_examples()
        )
    ]
    fitted_model = fit_language_model(create_inline_table(spark, rows, SCHEMA))
    predictions = identify_language(
        documents(spark, [text for text, _ in generate_examples()]), fitted_model
    )
    assert [row.lang_pred for row in predictions.collect()] == list(alphabets)
    assert (
        fitted_model.landmarks.marks.nbytes + fitted_model.coefficients.nbytes < 4 << 20
    )


def test_breaks_ties_alphabetically_by_language(spark):
    fitted_model = fit_language_model(
        create_inline_table(
            spark, [(1, "kalo", "zz"), (2, "kalo", "bb"), (3, "kalo", "mm")], SCHEMA
        )
    )
    assert (
        identify_language(documents(spark, ["kalo mi"]), fitted_model).first().lang_pred
        == "bb"
    )
