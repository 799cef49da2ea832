"""Persist a manifest with a corpus release, and diff releases without needing the earlier release's text."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm.manifest import LEAF_KEY, Manifest, TreeShape
from caregauge.sources.folders import (
    is_finished,
    mark_finished,
    materialize,
    read_text_file,
    write_text_file,
)

_METADATA_NAME = "_MANIFEST"
_DOCUMENT_KEY = ["source", "doc_id"]


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write the manifest's digests, omitting extra leaf columns. Fails if ``path`` already contains a manifest."""
    spark = manifest.leaves.sparkSession
    manifest.leaves.select(
        *_DOCUMENT_KEY, *LEAF_KEY, "n_members", "leaf"
    ).write.parquet(f"{path}/leaves")
    manifest.blocks.write.parquet(f"{path}/blocks")
    manifest.block_roots.write.parquet(f"{path}/block_roots")
    write_text_file(
        spark,
        f"{path}/{_METADATA_NAME}",
        json.dumps({"root": manifest.root, "shape": asdict(manifest.shape)}),
    )
    mark_finished(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :func:`write_manifest`. Raises ``FileNotFoundError`` if missing or incomplete."""
    if not is_finished(spark, path):
        raise FileNotFoundError(f"{path} holds no finished manifest")
    metadata = json.loads(read_text_file(spark, f"{path}/{_METADATA_NAME}"))
    tables = {
        name: spark.read.parquet(f"{path}/{name}")
        for name in ("leaves", "blocks", "block_roots")
    }
    return Manifest(
        root=metadata["root"], shape=TreeShape(**metadata["shape"]), **tables
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``n_removed``, ``n_added`` and the ``change`` type for each ``source`` and ``doc_id`` whose rows differ.

    ``change`` is ``added``, ``removed``, or ``changed`` if rows were both added and removed. A row that moves to
    another source counts as one removal and one addition. Duplicate rows are counted, and null is a valid source
    or id. Identical corpora produce an empty result.

    Blocks with equal roots contain the same rows, so only the leaves of changed blocks are shuffled. An update or
    append changes only the blocks it touches; an insert also changes all subsequent blocks in its source.
    """
    signed_leaves = _find_changed_leaves(old, new, -1).union(
        _find_changed_leaves(new, old, 1)
    )
    net_changes = (
        signed_leaves.groupBy(*_DOCUMENT_KEY, "leaf")
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
    )
    change_counts = net_changes.groupBy(_DOCUMENT_KEY).agg(
        F.sum(F.greatest(-F.col("gain"), F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(F.col("gain"), F.lit(0))).alias("n_added"),
    )
    change_type = (
        F.when(F.col("n_removed") == 0, "added")
        .when(F.col("n_added") == 0, "removed")
        .otherwise("changed")
    )
    return change_counts.withColumn("change", change_type)


def find_changed_blocks(manifest: Manifest, other: Manifest) -> DataFrame:
    """Return ``tree`` and ``block`` for leaf-level blocks of ``manifest`` with no match at that index in ``other``."""
    # Every leaf digest includes its source, so equal digests imply the same source regardless of tree index.
    return manifest.block_roots.join(
        other.block_roots.drop("tree"), ["block", "digest"], "anti"
    ).select("tree", "block")


def _find_changed_leaves(manifest: Manifest, other: Manifest, sign: int) -> DataFrame:
    changed_blocks = materialize(find_changed_blocks(manifest, other))
    leaves = manifest.shape.with_blocks(manifest.leaves).join(
        changed_blocks, changed_blocks.columns, "semi"
    )
    return leaves.select(*_DOCUMENT_KEY, "leaf", F.lit(sign).alias("sign"))
