"""Tests for KeyedTable correctness and read/write cost."""

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.jobs import merge
from caregauge.operators.key_ranges import key_ranges, find_matching_ranges
from caregauge.operators.ordered import MAX_GROUP_ROWS_SETTING
from caregauge.plans.deliveries import is_delivered
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables, create_inline_table
from caregauge.streaming import indicators
from caregauge.streaming.runner import read_folder_stream, await_queries
from tests.builders import build_arrow_table, at
from tests.support import get_data_dir, collect_sorted_tuples

SCHEMA = "key string, value int"


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)


def count_rows_written(table_dir: Path) -> int:
    return count_parquet_rows(table_dir.rglob("rows/part-*"))


def count_input_file_rows(df: DataFrame, table_dir: Path) -> int:
    return count_parquet_rows(
        urlparse(uri).path for uri in df.inputFiles() if str(table_dir) in uri
    )


def count_rows_scanned(df: DataFrame) -> int:
    """Count the rows output by Parquet scans while computing ``df``. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("compact_after", (2, 64))
def test_upserts_and_deletes(spark, tmp_path, compact_after):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after
    )
    assert not keyed_table.exists() and collect_sorted_tuples(keyed_table.read()) == []
    keyed_table.overwrite(
        create_inline_table(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], SCHEMA)
    )
    initial_snapshot = keyed_table.read()
    keyed_table.upsert(
        create_inline_table(spark, [("a", 2), ("b", 0), ("c", 0), (None, 2)], SCHEMA),
        delete_where=F.col("value") == 0,
    )
    keyed_table.upsert(create_inline_table(spark, [("a", None), ("c", 3)], SCHEMA))
    keyed_table.upsert(create_inline_table(spark, [("d", 4)], SCHEMA))
    assert collect_sorted_tuples(keyed_table.read()) == [
        (None, 2),
        ("a", None),
        ("c", 3),
        ("d", 4),
    ]
    assert collect_sorted_tuples(
        keyed_table.read(create_inline_table(spark, [(None,), ("b",)], "key string"))
    ) == [(None, 2)]
    assert collect_sorted_tuples(initial_snapshot) == [
        (None, 1),
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert bool(keyed_table.unused_folders()) == (compact_after == 2)


def test_uncommitted_write_is_ignored_even_with_corrupt_marker_file(
    spark, tmp_path, stop_before_commit
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.overwrite(create_inline_table(spark, [("a", 1)], SCHEMA))
    stop_before_commit("caregauge.sources.keyed_table", 1)
    with pytest.raises(InterruptedError):
        keyed_table.overwrite(create_inline_table(spark, [("lost", 0)], SCHEMA))
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 1)]
    # Simulate corruption: a marker file that fails its checksum, then an empty one.
    for corrupt_content in ("000000007", ""):
        (tmp_path / "_LAST_BEGUN").write_text(corrupt_content)
        assert collect_sorted_tuples(keyed_table.read()) == [("a", 1)]
    keyed_table.upsert(create_inline_table(spark, [("b", 2)], SCHEMA))
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 1), ("b", 2)]


def test_read_rejects_mismatched_keys_or_layout(spark, tmp_path):
    KeyedTable(spark, str(tmp_path / "a"), SCHEMA, ["key"]).overwrite(
        create_inline_table(spark, [], SCHEMA)
    )
    (tmp_path / "b" / "000000000-snapshot").mkdir(parents=True)
    for name, expected_error in (("a", "is keyed by"), ("b", "another layout")):
        with pytest.raises(ValueError, match=expected_error):
            KeyedTable(spark, str(tmp_path / name), SCHEMA, ["value"]).read()


def test_random_upserts_with_small_files_match_dict_model(spark, tmp_path):
    rng, schema, model = random.Random(5), "name string, number int, value int", {}
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["name", "number"],
        compact_after=3,
        file_rows=8,
        block_rows=3,
    )
    keys = [
        (name, number)
        for name in (None, "", "a", "é", "😀", "\uffff")
        for number in (None, *range(20))
    ]
    for n_changes in (100, 5, 6, 1, 1, 1, 1, 12, 3, 40, 9, 2):
        changes = {key: rng.randrange(5) for key in rng.sample(keys, n_changes)}
        keyed_table.upsert(
            create_inline_table(
                spark, [(*key, x) for key, x in changes.items()], schema
            ),
            F.col("value") == 0,
        )
        model = {key: value for key, value in (model | changes).items() if value}
        lookup_keys = rng.sample(keys, 9)
        matched_df = keyed_table.read(
            create_inline_table(spark, lookup_keys, "name string, number int")
        )
        assert {row[:2]: row.value for row in matched_df.collect()} == {
            key: model[key] for key in lookup_keys if key in model
        }
        assert len(keyed_table.layers()) <= 6
    assert set(collect_sorted_tuples(keyed_table.read())) == {
        (*key, value) for key, value in model.items()
    }
    prefix_matches = keyed_table.read(
        create_inline_table(spark, [(None,), ("😀",)], "name string")
    )
    assert prefix_matches.count() == sum(name in (None, "😀") for name, _ in model)


@pytest.mark.parametrize("n_stored", (1_000, 20_000))
def test_upsert_cost_is_independent_of_table_size(
    spark, tmp_path, monkeypatch, n_stored
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], file_rows=200
    )
    keyed_table.overwrite(spark.range(n_stored).withColumn("value", F.lit(0)))
    monkeypatch.setattr("caregauge.sources.keyed_table.child_names", None)
    sparse_keys = spark.range(7, n_stored, n_stored // 2)
    existing_df = keyed_table.read(matching=sparse_keys)
    keyed_table.upsert(existing_df.withColumn("value", F.lit(1)))
    assert (
        count_input_file_rows(existing_df, tmp_path) <= 2 * 200
        and count_rows_written(tmp_path) == n_stored + 2
    )
    assert collect_sorted_tuples(
        keyed_table.read().filter("value = 1"), "id"
    ) == collect_sorted_tuples(sparse_keys)


@pytest.mark.parametrize("n_stored", (20_000, 200_000))
def test_sparse_lookup_scans_one_block_per_key(
    spark, tmp_path, configure, monkeypatch, n_stored
):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, value int",
        ["id"],
        file_rows=2_010,
        block_rows=50,
    )
    keyed_table.overwrite(spark.range(n_stored).withColumn("value", F.lit(0)))
    configure({"spark.sql.adaptive.enabled": "false"})
    sparse_keys = spark.range(7, n_stored, n_stored // 40)
    matched_df = keyed_table.read(matching=sparse_keys)
    assert 40 <= count_rows_scanned(matched_df) <= 40 * 50 and collect_sorted_tuples(
        matched_df, "id"
    ) == collect_sorted_tuples(sparse_keys)
    monkeypatch.setattr("caregauge.sources.keyed_table._MAX_NAMED_BLOCKS", 39)
    full_file_scan_df = keyed_table.read(matching=sparse_keys)
    assert count_rows_scanned(full_file_scan_df) > 15_000 and collect_sorted_tuples(
        full_file_scan_df
    ) == collect_sorted_tuples(matched_df)


@pytest.mark.parametrize("max_group_rows", ("1", "1000"))
def test_key_ranges_are_inclusive_and_may_overlap(spark, configure, max_group_rows):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    ranges = {
        "nulls": (None, 1),
        "ends": (2, 5),
        "starts": (5, 8),
        "point": (5, 5),
        "wide": (0, 20),
        "gap": (6, 9),
    }
    df = create_inline_table(
        spark,
        [(name, bound) for name, bounds in ranges.items() for bound in bounds],
        "file string, id int",
    )
    matched_ranges = find_matching_ranges(
        key_ranges(df, ["file"], ["id"]),
        create_inline_table(spark, [(None,), (5,), (10,)], "id int"),
    )
    assert {name for (name,) in matched_ranges.collect()} == ranges.keys() - {"gap"}


def test_delivery_upsert_writes_only_changed_rows(spark, tmp_path):
    tables = Tables(spark, get_data_dir("sf0.01"))
    keyed_table = merge.observation_table(spark, str(tmp_path))
    merge.init_observation_table(keyed_table, tables.observations)
    n_stored = count_rows_written(tmp_path)
    n_changed = (
        merge.upsert_deliveries(keyed_table, tables.deliveries)
        .filter(is_delivered())
        .count()
    )
    merge.upsert_deliveries(keyed_table, tables.deliveries)
    assert 0 < count_rows_written(tmp_path) - n_stored == n_changed < n_stored / 10


def test_delivery_batch_reads_only_the_file_containing_its_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indicators, "KeyedTable", partial(KeyedTable, file_rows=50))
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def ingest_delivery(delivery_id: int, places: range) -> None:
        lines = (
            f"2024,North,P{place:03d},Pressure,Crude,{delivery_id}" for place in places
        )
        text = "\n".join(
            ["Year,StateDesc,LocationName,Measure,Value_Type,Data_Value", *lines]
        )
        delivery = {
            "delivery_id": delivery_id,
            "delivered_at": at(delivery_id),
            "file_text": text,
        }
        pq.write_table(
            build_arrow_table("observation_files", [delivery]),
            landing_dir / f"{delivery_id}.parquet",
        )
        await_queries(
            indicators.start_deliveries(
                read_folder_stream(spark, str(landing_dir), "observation_files"),
                str(output_dir),
            )
        )

    ingest_delivery(1, range(500))
    active_files = [
        Path(urlparse(uri).path)
        for uri in indicators.read_delivered_figures(
            spark, str(output_dir)
        ).inputFiles()
    ]
    unrelated_files = {
        path: path.read_bytes()
        for path in active_files
        if "P250" not in pq.read_table(path)["place_name"].to_pylist()
    }
    for path in unrelated_files:
        # Corrupt the file so that any job that opens it fails.
        path.write_bytes(b"damaged")
    ingest_delivery(2, range(250, 251))
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    figures = indicators.read_delivered_figures(spark, str(output_dir))
    assert len(unrelated_files) >= 9 and figures.count() == 500
    assert collect_sorted_tuples(
        figures.filter("n_lines = 2"), "place_name", "data_value"
    ) == [("P250", 2)]
