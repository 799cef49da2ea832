"""Predefined ``(spark, data_dir)`` queries that apply each operator to its full input table.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm import bpe
from caregauge.llm.decontamination import find_contamination
from caregauge.llm.embedding_dedup import find_embedding_duplicates
from caregauge.llm.html_extraction import extract_main_text
from caregauge.llm.jaccard_join import near_duplicates
from caregauge.llm.language_id import fit_language_model, identify_language
from caregauge.llm.license_rules import BASE_RULES, RULES
from caregauge.llm.licenses import scan_licenses
from caregauge.llm.manifest import (
    LEAF_KEY,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from caregauge.llm.mixing import MixtureConfig, plan_mix
from caregauge.llm.repetition import screen_repetition
from caregauge.llm.sentence_spans import remove_repeated_spans
from caregauge.llm.token_alignment import align_tokens, count_links, tokenize_with_both
from caregauge.llm.tokenizer_files import Tokenizer, read_tokenizer
from caregauge.llm.toxicity import Lexicon, fit_lexicon, score_toxicity

TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.read(
        spark, _resolve_tokenizer_path(tokenizer_dir, VOCABULARY_FILE)
    )


def read_aligned_tokenizers(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> list[Tokenizer]:
    """Load the byte-level and SentencePiece tokenizers used for alignment (default directory: ``$TOKENIZER_DIR``)."""
    return [
        read_tokenizer(spark, _resolve_tokenizer_path(tokenizer_dir, name))
        for name in ALIGNED_TOKENIZER_FILES
    ]


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the corpus labels, holding out one of three folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return fit_lexicon(_read_document_texts(spark, data_dir), train_labels)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate sentence spans removed, along with the removed ranges."""
    return remove_repeated_spans(_read_document_texts(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    is_held_out = _is_in_fold(0, of=5)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_language(_read_document_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and connected component (Jaccard >= 0.8, five-word shingles)."""
    return near_duplicates(_read_document_texts(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics = screen_repetition(_read_document_texts(spark, data_dir)).drop("text")
    return metrics.select(sorted(metrics.columns, key=lambda name: "coverage" in name))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokens = bpe.round_trip(
        _read_document_texts(spark, data_dir), read_vocabulary(spark, tokenizer_dir)
    )
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contribute to it."""
    scored = score_toxicity(
        _read_document_texts(spark, data_dir), fit_corpus_lexicon(spark, data_dir)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), "score", predicted, "terms"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions. The three base phrases count even inside a longer signature."""
    base_matches = F.filter(
        "detections",
        lambda d: d["priority"].isin([RULES.index(rule) for rule in BASE_RULES]),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component (cosine similarity >= 0.9)."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mixture."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def revision_audit(docs: DataFrame) -> DataFrame:
    """Return each document's manifest entry and verify its Merkle proof, against ``revised_text`` if present."""
    revised_text = F.col("revised_text")
    manifest = build_manifest(
        docs, new_leaf=F.when(revised_text.isNotNull(), leaf_digest(text=revised_text))
    )
    versions = manifest.versions(manifest.leaves).select(
        *LEAF_KEY, F.col("root").alias("version_root")
    )
    siblings = F.concat_ws(
        "", F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    )
    digests = {
        "proof_sha256": F.sha2(siblings, 256),
        "proved_root": compute_root_from_proof("leaf", "proof"),
    }
    computed_root = F.coalesce("version_root", "proved_root")
    verification_cols = [
        computed_root.alias("folded_root"),
        (computed_root == F.col("root")).alias("verified"),
    ]
    proofs = manifest.proofs().withColumns(digests).join(versions, LEAF_KEY, "left")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", *verification_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score its alignment links by corpus frequency."""
    tokenized = tokenize_with_both(
        _read_document_texts(spark, data_dir),
        *read_aligned_tokenizers(spark, tokenizer_dir),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (
        align_tokens(tokenized, count_links(tokenized))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
