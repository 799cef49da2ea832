import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caregauge.llm.mixing import (
    MixtureConfig,
    mix_corpus,
    plan_mix,
    compute_source_targets,
)
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import collect_sorted_tuples

SIZED_DOC_SCHEMA = "doc_id bigint, source string, n bigint, worth double"
DOC_SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = create_inline_table(
        spark,
        [("Z", 10), ("a", 200), ("é", 400), (None, 390)],
        "source string, size bigint",
    )
    targets = dict(
        collect_sorted_tuples(
            compute_source_targets(sizes, MixtureConfig((5, 2, 1), 1.5, 2)),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx({"Z": 20, "a": 400, "é": 300, None: 780})


def test_named_weights_with_budget_exceeding_all_caps(spark):
    sizes = create_inline_table(
        spark, [("a", 10), ("b", 20), (None, 5)], "source string, size bigint"
    )
    targets = compute_source_targets(
        sizes, MixtureConfig({"a": 1, None: 2}, budget=9, max_epochs=3)
    )
    assert collect_sorted_tuples(targets, "source", "target") == [
        (None, 15),
        ("a", 30),
        ("b", 0),
    ]


@pytest.mark.parametrize("rows_per_band", [2_000, 2])
def test_matches_full_sort_by_sampling_key_at_any_band_width(
    spark, monkeypatch, rows_per_band
):
    monkeypatch.setattr("caregauge.llm.mixing._ROWS_PER_BAND", rows_per_band)
    rng = random.Random(13)
    rows = [
        (doc_id, rng.choice("aaabc"), rng.randint(1, 60), rng.choice([0.1, 1.0]))
        for doc_id in range(6_000)
    ]
    docs = create_inline_table(spark, rows, SIZED_DOC_SCHEMA)
    plan = collect_by_id(
        plan_mix(
            docs.repartition(5),
            MixtureConfig((1, 2, 1), 1.0, 3, seed=4),
            F.col("n"),
            F.col("worth"),
        )
    )
    hashes = dict(
        collect_sorted_tuples(
            docs.select(
                "doc_id", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(4)), 12)
            )
        )
    )
    cumulative_size = Counter()
    selected_words = Counter()
    samples_by_quality = Counter()
    for doc_id, source, size, quality in sorted(
        rows, key=lambda row: -math.log((hashes[row[0]] + 0.5) / 2**52) / row[3]
    ):
        epochs, remainder = divmod(plan[doc_id].target, plan[doc_id].source_size)
        assert plan[doc_id].copies == epochs + (
            cumulative_size[source] + size / 2 <= remainder
        )
        cumulative_size[source] += size
        selected_words[source, plan[doc_id].target] += plan[doc_id].taken
        samples_by_quality[quality] += plan[doc_id].copies - epochs
    assert all(
        abs(n_words - target) <= 30 for (_, target), n_words in selected_words.items()
    )
    assert samples_by_quality[1.0] > 3 * samples_by_quality[0.1]


def test_mixing_preserves_columns_and_values_of_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "b", ""),
        (3, None, "x y"),
        (3, None, "x y"),
        (None, "a", "### 123"),
    ]
    rows.append((4, "a", "w " * 99_999))
    docs = with_conflicting_columns(
        create_inline_table(spark, rows, DOC_SCHEMA), "size key row band copies"
    )
    mixed = mix_corpus(docs, MixtureConfig(budget=2, max_epochs=2))
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(rows[2:] * 2)


def test_rows_with_invalid_quality_scores_are_sampled_last(spark):
    rows = [
        (doc_id, "a", 1, quality)
        for doc_id, quality in enumerate(
            [None, 0.0, -1.0, math.nan, 1.0, 1.0, 1.0, 1.0]
        )
    ]
    plan = plan_mix(
        create_inline_table(spark, rows, SIZED_DOC_SCHEMA),
        MixtureConfig(budget=0.5),
        F.col("n"),
        F.col("worth"),
    )
    assert [
        copies for _, copies in collect_sorted_tuples(plan, "doc_id", "copies")
    ] == [0, 0, 0, 0, 1, 1, 1, 1]


def test_rows_with_tied_keys_are_sampled_up_to_the_target(spark):
    docs = create_inline_table(
        spark, [(7, "a", size, 1.0) for size in (30, 10, 10, 10, 40)], SIZED_DOC_SCHEMA
    )
    plan = plan_mix(docs, MixtureConfig(budget=0.2), F.col("n"), F.col("worth"))
    assert collect_sorted_tuples(plan, "size", "copies") == [
        (10, 0),
        (10, 1),
        (10, 1),
        (30, 0),
        (40, 0),
    ]


def test_empty_table(spark):
    assert (
        plan_mix(create_inline_table(spark, [], DOC_SCHEMA), MixtureConfig()).collect()
        == []
    )
