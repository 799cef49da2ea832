"""Bounded, deterministic sampling of labelled documents for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import sanitize_text
from caregauge.operators.joins import join_group_aggregates
from caregauge.sources.folders import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents, materialized for reuse.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Classes are balanced as far as
    their sizes allow. Only ids are ranked, by hash, and only the sampled ids are broadcast. The result is
    deduplicated on text and label.
    """
    labels = labels.select("doc_id", "label").dropna()
    with_class_counts = join_group_aggregates(
        labels, labels.groupBy("label").count(), ["label"]
    )
    sort_key = F.abs(F.xxhash64("doc_id").cast("double")) * F.col("count")
    sampled_labels = (
        with_class_counts.orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
