"""Tests for merges using the large-table plans: sorted multi-block files and key sorts that span multiple tasks."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from caregauge.jobs import merge
from caregauge.operators.ordered import MAX_GROUP_ROWS_SETTING
from caregauge.plans.deliveries import delivery_lines
from caregauge.queries import reports, reports_sql, streams, streams_sql
from caregauge.queries.listing import discover_queries
from caregauge.sources.keyed_table import KeyedTable
from tests.builders import at, table, write_tables
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

PLACES = ("Ashby", "Birch", "Cedar")


@pytest.fixture
def run(spark, tmp_path, configure, monkeypatch):
    """Return a query runner with size thresholds lowered so that small inputs use the large-table plans."""
    configure({MAX_GROUP_ROWS_SETTING: "1"})
    for module in ("jobs.merge", "streaming.indicators", "streaming.scorecard"):
        monkeypatch.setattr(
            f"caregauge.{module}.KeyedTable",
            partial(KeyedTable, file_rows=4, block_rows=3),
        )
    return lambda query, **tables: discover_queries()[query](
        spark, write_tables(tmp_path, **tables)
    )


def make_delivery(minute: int, value: int, *places: str) -> dict:
    lines = (f"2023,North,{place},Pressure,Crude,{value}" for place in places)
    header = "Year,StateDesc,LocationName,Measure,Value_Type,Data_Value"
    return {"delivered_at": at(minute), "file_text": "\n".join([header, *lines])}


def test_benchmark_release_applies_corrections(run):
    released = run(
        "benchmark_release",
        place_observations=[
            {"place_name": place, "data_value": 10.0} for place in PLACES
        ],
        observation_files=[make_delivery(1, 40, "Ashby")],
        measure_catalog=[{}],
        counties=[{}],
        county_places=[{}],
    )
    assert collect_sorted_tuples(
        released, "local_avg", "state_avg", "n_figures", "n_delivered"
    ) == [(40, 20, 1, 1)]


def test_deliveries_are_upserted_into_stored_observations(run):
    merged = run(
        "observation_upsert",
        place_observations=[
            {"place_name": place, "data_value": 10.0} for place in PLACES
        ],
        observation_files=[
            make_delivery(1, 40, "Ashby", "Dale"),
            make_delivery(0, 50, "Birch"),
        ],
    )
    assert collect_sorted_tuples(merged, "place_name", "data_value", "change_type") == [
        ("Ashby", 40, "updated"),
        ("Birch", 10, "stale"),
        ("Cedar", 10, "kept"),
        ("Dale", 40, "inserted"),
    ]


def test_large_delivery_is_not_broadcast_even_with_small_files(spark, tmp_path, capsys):
    keyed_table = merge.observation_table(spark, str(tmp_path))
    merge.init_observation_table(keyed_table, table(spark, "place_observations", [{}]))
    line = delivery_lines(
        table(spark, "observation_files", [make_delivery(1, 40, "Ashby")])
    )
    lines = line.withColumn(
        "place_name",
        F.explode(F.sequence(F.lit(1), F.lit(110_000)).cast("array<string>")),
    )
    merged = merge.upsert_delivery_lines(keyed_table, lines)
    merged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_tuples(merged.groupBy("change_type").count()) == [
        ("inserted", 110_000),
        ("kept", 1),
    ]


@pytest.mark.usefixtures("run")
def test_later_downloads_update_the_stored_profile(spark, awkward_dir):
    expected = run_sql(awkward_dir, reports_sql.BAND_PROFILE_UPDATE)
    assert_same_rows(reports.band_profile_update(spark, awkward_dir), expected)


@pytest.mark.usefixtures("run")
def test_download_batches_build_profile_incrementally(spark, awkward_dir):
    expected = run_sql(awkward_dir, streams_sql.STREAM_BAND_PROFILE)
    assert_same_rows(streams.stream_band_profile(spark, awkward_dir), expected)


def test_delivery_batches_keep_latest_value_and_count_all_lines(run):
    places = (*PLACES, "Dale", "Elm")
    figures = run(
        "stream_deliveries",
        observation_files=[
            make_delivery(minute, minute, *places) for minute in (2, 3, 1)
        ],
    )
    assert collect_sorted_tuples(figures, "place_name", "data_value", "n_lines") == [
        (place, 3, 3) for place in places
    ]


def test_edit_batches_emit_one_alert_per_status_change(run):
    edits = [
        {"edit_id": edit_id, "raw_value": "50" if edit_id % 2 else "0"}
        for edit_id in range(9, 0, -1)
    ]
    alerts = run(
        "stream_status_alerts",
        kpi_rows=[{"progress": 0.0}],
        dashboard_sessions=[{}],
        cell_edits=edits,
    )
    assert collect_sorted_tuples(alerts, "edit_id", "old_status", "new_status") == [
        (
            (edit_id, "danger", "success")
            if edit_id % 2
            else (edit_id, "success", "danger")
        )
        for edit_id in range(1, 10)
    ]
