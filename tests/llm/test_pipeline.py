import random
from pathlib import Path

import corpus_pipeline
from caregauge.sources.folders import write_table
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import (
    collect_by_id,
    prose,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_documents_table(spark, data_dir, texts: list[str | None]):
    create_inline_table(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    rows = [
        (doc_id, text, None, "web" if doc_id % 2 else None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return write_table(
        create_inline_table(spark, rows, SCHEMA), str(data_dir), "documents.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    original, passage, prefix, suffix = (prose(rng, n) for n in (30, 8, 20, 20))
    # The insult is synthetic test data.
    texts = [
        original,
        original,
        original + " More.",
        "You stupid idiot.",
        f"{prefix} {passage}",
        f"{passage} {suffix}",
    ]
    docs = write_documents_table(spark, tmp_path, [*texts, passage, None, ""])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_input = with_conflicting_columns(
            docs, "score toxic component_id n_removed copies ids"
        )
        docs = stage_outputs[name] = write_table(
            stage(spark, stage_input, str(tmp_path)), str(tmp_path), name
        )
    assert sorted(collect_by_id(stage_outputs["toxicity"])) == [0, 1, 2, 4, 5, 6, 7, 8]
    assert sorted(collect_by_id(stage_outputs["near_duplicates"])) == [0, 4, 5, 6, 7, 8]
    expected = [(0, original), (4, texts[4]), (5, suffix), (7, None), (8, "")]
    deduplicated = collect_sorted_tuples(
        stage_outputs["substring_dedup"], "doc_id", "text", "n_chars"
    )
    assert deduplicated == [
        (doc_id, text, len(text or "")) for doc_id, text in expected
    ]
    mixed = collect_sorted_tuples(stage_outputs["mixing"], "doc_id", "text")
    assert set(mixed) == set(expected[:3]) and mixed.count((5, suffix)) == 2
    assert collect_sorted_tuples(docs, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id, _ in mixed
    ]


def test_handles_duplicate_shard_threshold_tie_and_long_text(spark, tmp_path):
    rng = random.Random(15)
    tie_words = random_words(rng, 14)
    texts = [prose(rng, 20_000), " ".join(tie_words), " ".join(tie_words[:12]), None]
    write_documents_table(spark, tmp_path, texts).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    tokens = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trips"
    )
    assert tokens == [(0, True), (1, True), (1, True)]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_documents_table(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
