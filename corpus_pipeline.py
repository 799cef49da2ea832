"""Convert raw documents to training tokens: filter toxic content, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the corpus tables. All stages
except the last return the ``documents`` columns. Empty input yields empty output, and extra input columns are
dropped. Every stage processes the full text, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm import bpe
from caregauge.llm.jaccard_join import drop_near_duplicates
from caregauge.llm.mixing import mix_corpus
from caregauge.llm.queries import (
    TRAINING_MIXTURE,
    fit_corpus_lexicon,
    read_table,
    read_vocabulary,
)
from caregauge.llm.sentence_spans import remove_repeated_spans
from caregauge.llm.toxicity import score_toxicity
from caregauge.sources.folders import create_scratch_folder, scratch_scope, write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon fitted on the corpus labels.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, and duplicate rows are either
    all kept or all dropped.
    """
    return (
        score_toxicity(docs, fit_corpus_lexicon(spark, sf_dir))
        .filter(~F.col("toxic"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id in each cluster of exact and near duplicates.

    A similarity equal to the threshold counts as a duplicate. Texts without words never match other documents.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove sentences that duplicate an earlier passage, and drop a document only if the removal empties it.

    Documents are ordered by id. Rows with the same id, such as duplicate rows, are not deduplicated against each other.
    """
    deduplicated_df = remove_repeated_spans(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduplicated_df.filter(is_unchanged | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mixture, returning one row each time a document is sampled.

    Texts without words are never sampled. Duplicate rows count as separate documents with equal sampling keys,
    and as many are sampled as fit within the target.
    """
    return mix_corpus(docs.select(DOCUMENT_COLUMNS), TRAINING_MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids and whether they decode back to the original text.

    Null text is encoded as an empty string, and duplicate rows are preserved. Merges of equal rank apply leftmost first.
    """
    tokens_df = bpe.encode_verified(docs, read_vocabulary(spark))
    n_tokens = F.size("ids").cast("bigint")
    return tokens_df.select(
        "doc_id", "lang", "source", "ids", n_tokens.alias("n_tokens"), "round_trips"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared scratch storage and reading it back.

    A stage's intermediate scratch tables are removed as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_folder = create_scratch_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), scratch_folder, stage_name)
    return docs
