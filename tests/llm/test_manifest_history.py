from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caregauge.llm.manifest import Manifest, TreeShape, build_manifest
from caregauge.llm.manifest_history import (
    diff_manifests,
    read_manifest,
    find_changed_blocks,
    write_manifest,
)
from caregauge.sources.tables import create_inline_table
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
SHAPE = TreeShape(fanout=4, block_height=2)
ROWS = [
    *((doc_id, "web", "en", 4, f"text {doc_id}") for doc_id in range(200)),
    *[(7, "books", None, None, None)] * 40,
    (None, None, "de", 0, ""),
    (1, "news", "en", 4, "lone"),
]


def build_test_manifest(spark, rows: list[tuple]) -> Manifest:
    return build_manifest(
        create_inline_table(spark, rows, SCHEMA), SHAPE, excerpt=F.col("text")
    )


@pytest.fixture(scope="module")
def released(spark) -> Manifest:
    return build_test_manifest(spark, ROWS)


def test_stored_manifest_preserves_proofs_and_excludes_text(spark, tmp_path, released):
    write_manifest(released, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(released, str(tmp_path))
    stored = read_manifest(spark, str(tmp_path))
    assert (stored.root, stored.shape) == (
        released.root,
        SHAPE,
    ) and "excerpt" not in stored.leaves.columns
    assert collect_sorted_tuples(stored.proofs()) == collect_sorted_tuples(
        released.proofs()
    )
    assert diff_manifests(stored, released).isEmpty()


def test_read_fails_after_interrupted_write(
    spark, tmp_path, released, stop_before_commit
):
    stop_before_commit("caregauge.llm.manifest_history", 1)
    with pytest.raises(InterruptedError):
        write_manifest(released, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))


def test_diff_reports_all_changes_and_scans_only_changed_blocks(spark, released):
    removed_rows = Counter([ROWS[70], ROWS[200], *ROWS[-2:]])
    added_rows = [
        (70, "web", "en", 4, "Text 70"),
        (500, "web", "en", 3, "new"),
        (None, None, "de", 0, None),
    ]
    revised = build_test_manifest(
        spark,
        [
            *(Counter(ROWS) - removed_rows).elements(),
            *added_rows,
            (1, "blogs", "en", 4, "lone"),
        ],
    )
    assert set(collect_sorted_tuples(diff_manifests(released, revised))) == {
        ("web", 70, 1, 1, "changed"),
        ("web", 500, 0, 1, "added"),
        ("books", 7, 1, 0, "removed"),
        (None, None, 1, 1, "changed"),
        ("news", 1, 1, 0, "removed"),
        ("blogs", 1, 0, 1, "added"),
    }
    assert collect_sorted_tuples(find_changed_blocks(released, revised)) == [
        (0, 0),
        (1, 2),
        (2, 0),
        (3, 4),
        (3, 12),
    ]


def test_diff_reports_one_change_when_removal_shifts_all_blocks(spark, released):
    assert collect_sorted_tuples(
        diff_manifests(released, build_test_manifest(spark, ROWS[1:]))
    ) == [("web", 0, 1, 0, "removed")]


def test_diff_from_empty_manifest_reports_all_rows_as_added(spark, tmp_path, released):
    write_manifest(build_test_manifest(spark, []), str(tmp_path))
    empty = read_manifest(spark, str(tmp_path))
    totals = diff_manifests(empty, released).groupBy("change").sum("n_added")
    assert empty.root is None and collect_sorted_tuples(totals) == [
        ("added", len(ROWS))
    ]
