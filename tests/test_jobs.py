"""Tests for job outputs, idempotency and recovery after interruption."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caregauge.jobs import ingest, merge, publish
from caregauge.plans.edits import Dashboard
from caregauge.plans.scorecards import shared_scorecard
from caregauge.queries import (
    benchmarks_sql,
    observations_sql,
    reports_sql,
    scorecards_sql,
    sheets_sql,
)
from caregauge.queries.scorecards import open_dashboard
from caregauge.sources.tables import SchemaMismatchError, Tables
from tests.builders import build_export_text, table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

KEYED_TABLE_MODULE = "caregauge.sources.keyed_table"


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_publish_resumes_after_interruption_and_rebuilds_only_stale_outputs(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")
    output_dir = tmp_path / "output"
    expected = run_sql(awkward_dir, benchmarks_sql.PUBLISH_ALL)
    stop_before_commit("caregauge.jobs.publish", 3)
    with pytest.raises(InterruptedError):
        publish.publish_all(spark, str(input_dir), str(output_dir))
    committed_files = {
        part
        for marker in output_dir.glob("*/_FINISHED*")
        for part in list_part_files(marker.parent)
    }
    uncommitted_files = list_part_files(output_dir) - committed_files
    assert committed_files and uncommitted_files

    assert_same_rows(
        publish.publish_all(spark, str(input_dir), str(output_dir)), expected
    )
    files_after_resume = list_part_files(output_dir)
    assert (
        committed_files <= files_after_resume
        and not uncommitted_files & files_after_resume
    )

    (input_dir / "manual_rows.parquet").touch()
    assert_same_rows(
        publish.publish_all(spark, str(input_dir), str(output_dir)), expected
    )
    assert {
        part.parent.name for part in list_part_files(output_dir) - files_after_resume
    } == {"county_benchmarks", "opening_scorecard"}


def test_publish_validates_input_schemas_before_writing(spark, tables, tmp_path):
    input_dir = shutil.copytree(
        tables.folder, tmp_path / "inputs", ignore=shutil.ignore_patterns("counties.*")
    )
    tables.counties.select(
        F.col("county_id").cast("string"), "county_name"
    ).write.parquet(f"{input_dir}/counties.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="counties.county_id is string.*counties.state_name is absent",
    ):
        publish.publish_all(spark, str(input_dir), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_invalid_exports_are_quarantined_and_strict_mode_fails(spark, tables, tmp_path):
    with pytest.raises(ingest.MissingSectionError):
        ingest.check_exports(
            tables.exports, tables.counties, str(tmp_path), strict=True
        )
    expected = f"""
        SELECT file_id, file_text, verdict FROM ({reports_sql.REPORT_VALIDATION}) JOIN report_files USING (file_id)
        WHERE verdict <> 'ok'"""
    quarantine = spark.read.parquet(str(tmp_path / "export_quarantine"))
    assert_same_rows(
        quarantine.select("file_id", "file_text", "verdict"),
        run_sql(tables.folder, expected),
    )


def test_observations_are_partitioned_by_measure_and_null_keys_are_quarantined(
    spark, tmp_path
):
    rows = [{"measure_name": "a/b"}, {"measure_name": ""}, {"data_year": None}]
    result = ingest.write_current_observations(
        table(spark, "place_observations", rows), str(tmp_path)
    )
    assert collect_sorted_tuples(result.quarantine, "obs_id") == [(3,)]
    assert collect_sorted_tuples(
        ingest.read_measure(spark, str(tmp_path), "a/b"), "obs_id"
    ) == [(1,)]
    assert (
        len(
            {part.parent for part in list_part_files(tmp_path / "current_observations")}
        )
        == 2
    )


def test_output_file_count_scales_with_measure_size(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64kb",
        }
    )
    template_df = table(spark, "place_observations", [{}])
    for n_places in (100, 30_000):
        exploded_df = template_df.withColumn(
            "obs_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_places)))
        )
        observations = exploded_df.withColumn(
            "place_name", F.col("obs_id").cast("string")
        )
        assert (
            ingest.write_current_observations(
                observations, str(tmp_path / str(n_places))
            ).accepted.count()
            == n_places
        )
    assert len(list_part_files(tmp_path / "100" / "current_observations")) == 1
    assert len(list_part_files(tmp_path / "30000" / "current_observations")) > 1


def test_report_cells_are_written_to_partitions_without_sorting(spark, tmp_path):
    partitions = [
        (kind, year) for kind in ("poverty", "public") for year in (2022, 2023)
    ]
    files = [
        {"report_kind": kind, "survey_year": year, "file_text": build_export_text()}
        for kind, year in partitions * 2
    ]
    original_conf = spark.conf.getAll
    cells = ingest.write_report_cells(
        table(spark, "report_files", files).coalesce(1), str(tmp_path)
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert (
        "WriteFiles" in plan
        and "Sort" not in plan
        and spark.conf.getAll == original_conf
    )
    assert collect_sorted_tuples(
        cells.groupBy("report_kind", "survey_year").count()
    ) == [(*partition, 6) for partition in partitions]
    assert len(list_part_files(tmp_path)) == len(partitions)


def test_quarantined_uploads_keep_verdict_and_raw_line(spark, tmp_path):
    texts = (None, "Measure,Target\nA,1", "Target,Disparity\n1\n2,Heart")
    result = ingest.load_uploads(
        table(spark, "sheet_files", [{"file_text": text} for text in texts]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        result.accepted, "measure_name", "target_value", "progress"
    ) == [("Heart", 2, 0)]
    assert collect_sorted_tuples(
        result.quarantine, "upload_id", "verdict", "raw_line"
    ) == [
        (1, "no_data", None),
        (2, "missing_column", "A,1"),
        (3, "field_count", "1"),
    ]


def test_export_upsert_is_order_independent_and_recovers_from_interruption(
    spark, tables, tmp_path, stop_before_commit
):
    keyed_table = merge.profile_table(spark, str(tmp_path))
    is_recent = F.year("downloaded_at") == 2025
    merge.upsert_exports(keyed_table, tables.exports.filter(is_recent))
    stop_before_commit(KEYED_TABLE_MODULE, 1)
    with pytest.raises(InterruptedError):
        merge.upsert_exports(keyed_table, tables.exports.filter(~is_recent))
    merge.upsert_exports(keyed_table, tables.exports.filter(~is_recent))
    assert collect_sorted_tuples(
        merge.upsert_exports_with_changes(keyed_table, tables.exports)
        .select("change_type")
        .distinct()
    ) == [("unchanged",)]
    assert_same_rows(
        merge.read_profile(keyed_table),
        run_sql(tables.folder, reports_sql.BAND_PROFILE),
    )


def test_delivery_upsert_is_idempotent(spark, tables, tmp_path, stop_before_commit):
    keyed_table = merge.observation_table(spark, str(tmp_path))
    merge.init_observation_table(keyed_table, tables.observations)
    stop_before_commit(KEYED_TABLE_MODULE, 1)
    with pytest.raises(InterruptedError):
        merge.upsert_deliveries(keyed_table, tables.deliveries)
    expected = run_sql(tables.folder, observations_sql.OBSERVATION_UPSERT)
    assert_same_rows(merge.upsert_deliveries(keyed_table, tables.deliveries), expected)
    rerun_df = merge.upsert_deliveries(keyed_table, tables.deliveries)
    assert_same_rows(rerun_df.drop("change_type"), expected.drop("change_type"))
    assert collect_sorted_tuples(rerun_df.select("change_type").distinct()) == [
        ("kept",),
        ("stale",),
    ]


@pytest.mark.parametrize(
    ("run", "sql"),
    (
        (
            lambda keyed_table, tables: merge.upsert_uploads(
                keyed_table, tables.uploads
            ),
            sheets_sql.SHEET_UPLOAD_MERGE,
        ),
        (
            lambda keyed_table, tables: merge.refresh_benchmarks(
                keyed_table, publish.county_averages(tables)
            ),
            sheets_sql.SHEET_BENCHMARK_REFRESH,
        ),
    ),
    ids=("uploads", "benchmarks"),
)
def test_sheet_merge_is_idempotent(
    spark, tables, tmp_path, stop_before_commit, run, sql
):
    keyed_table = merge.sheet_table(spark, str(tmp_path))
    merge.init_sheet_table(keyed_table, tables.sheets)
    stop_before_commit(KEYED_TABLE_MODULE, 1)
    with pytest.raises(InterruptedError):
        run(keyed_table, tables)
    run(keyed_table, tables)
    assert run(keyed_table, tables).filter("change_type = 'inserted'").isEmpty()
    columns = tables.sheets.columns
    assert_same_rows(
        keyed_table.read().select(columns), run_sql(tables.folder, sql).select(columns)
    )


def test_late_or_replayed_edit_batch_does_not_overwrite_newer_edits(
    spark, awkward_dir, tmp_path
):
    dashboard = open_dashboard(spark, awkward_dir)
    keyed_table = merge.sheet_table(spark, str(tmp_path))
    merge.init_sheet_table(keyed_table, dashboard.sheets)
    is_recent = F.year("edited_at") == 2025
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        merge.save_edits(
            keyed_table, replace(dashboard, edits=dashboard.edits.filter(batch_filter))
        )
    assert_same_rows(
        shared_scorecard(keyed_table.read()),
        run_sql(awkward_dir, scorecards_sql.SHARED_SHEETS),
    )


def test_replayed_edit_does_not_overwrite_later_upload(spark, tmp_path):
    keyed_table = merge.sheet_table(spark, str(tmp_path))
    sessions = table(spark, "dashboard_sessions", [{}])
    merge.init_sheet_table(keyed_table, table(spark, "kpi_rows", [{}]))
    edits = table(
        spark, "cell_edits", [{"raw_value": "40"}, {"col_index": 5, "raw_value": "60"}]
    )
    merge.save_edits(
        keyed_table,
        Dashboard.open(
            merge.read_sheets(keyed_table), sessions, edits.filter("edit_id = 1")
        ),
    )
    upload = {
        "file_text": "Disparity,Measure,Target,Progress (%)\nHeart,Pressure,30,12"
    }
    merge.upsert_uploads(keyed_table, table(spark, "sheet_files", [upload]))
    merge.save_edits(
        keyed_table, Dashboard.open(merge.read_sheets(keyed_table), sessions, edits)
    )
    assert collect_sorted_tuples(keyed_table.read(), "target_value", "progress") == [
        (60, 12)
    ]
