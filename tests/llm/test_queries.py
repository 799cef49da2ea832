"""Tests for the predefined queries against the sample tables."""

import hashlib
import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caregauge.llm import queries, queries_sql
from tests.llm.corpus import collect_by_id, run_sql
from tests.llm.test_bpe import build_tiktoken_encoder
from tests.llm.test_embedding_dedup import generate_unit_vectors
from tests.support import assert_same_rows, get_data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_vectors, queries_sql.NEAR_DUPLICATE_VECTORS),
        (queries.repetition_verdicts, queries_sql.REPETITION_COUNTS),
        (queries.license_findings, queries_sql.BASE_LICENSE_PHRASES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, folder, query, sql):
    expected = run_sql(folder, sql)
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_near_duplicate_vectors_match_sql_on_clustered_data(spark, tmp_path):
    vectors = pa.array(
        generate_unit_vectors(5, 16, 150).tolist(), pa.list_(pa.float32())
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    expected = run_sql(str(tmp_path), queries_sql.NEAR_DUPLICATE_VECTORS)
    assert expected["kept"].to_pylist().count(False) > 100
    assert_same_rows(queries.near_duplicate_vectors(spark, str(tmp_path)), expected)


def test_held_out_language_accuracy(spark, folder):
    labels = queries.read_table(spark, folder, "documents").select("doc_id", "lang")
    held_out = (
        queries.language_predictions(spark, folder)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        >= 0.97
    )


def test_held_out_toxicity_recall_and_precision(spark):
    labels = queries.read_table(spark, get_data_dir("sf0.1"), "labels")
    rows = (
        queries.toxicity_scores(spark, get_data_dir("sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_token_digests_match_tiktoken(spark, folder):
    encode = build_tiktoken_encoder(queries.read_vocabulary(spark).ranks)
    rows = collect_by_id(queries.token_round_trip(spark, folder))
    for doc in queries.read_table(spark, folder, "documents").collect():
        token_ids = encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        ]
        assert rows[doc.doc_id] == (doc.doc_id, len(token_ids), *digests)


def test_page_texts_match_article_content(spark, folder):
    rows = collect_by_id(queries.page_texts(spark, folder), "page_id")
    for page in queries.read_table(spark, folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows[page.page_id] == (page.page_id, page.url, text, len(text))


def test_source_mix_meets_targets_within_tolerance(spark, folder):
    by_source = queries.source_mix(spark, folder).groupBy(
        "source", "source_size", "target"
    )
    rows = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("longest")
    ).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        1.5 * sum(row.source_size for row in rows)
    )
    assert all(
        abs(row.taken - row.target) <= row.longest / 2
        and row.target <= 2 * row.source_size
        for row in rows
    )
