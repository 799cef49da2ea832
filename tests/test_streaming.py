"""Test each streaming job with out-of-order input, a mid-batch failure, a restart and a replayed micro-batch."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caregauge.plans.edits import Dashboard
from caregauge.plans.scopes import county_members
from caregauge.queries import observations_sql, streams_sql
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables
from caregauge.streaming import activity, indicators, scorecard
from caregauge.streaming.runner import (
    MIN_REPLAY_BATCHES,
    replay,
    start_foreach_batch,
    read_folder_stream,
    await_queries,
)
from tests.builders import build_arrow_table, table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


class StreamingJobSpec(NamedTuple):
    source: str
    time_column: str
    start: Callable
    read: Callable
    sql: str
    commits_per_batch: int = 1


JOBS = {
    "scorecard": StreamingJobSpec(
        "cell_edits",
        "edit_id",
        lambda t, df, out: [
            scorecard.start_scorecard(Dashboard.open(t.sheets, t.sessions, df), out)
        ],
        lambda t, out: scorecard.read_scorecard(t.spark, out),
        streams_sql.STREAM_SCORECARD,
    ),
    "alerts": StreamingJobSpec(
        "cell_edits",
        "edit_id",
        lambda t, df, out: [
            scorecard.start_status_alerts(Dashboard.open(t.sheets, t.sessions, df), out)
        ],
        lambda t, out: scorecard.read_status_alerts(t.spark, out),
        streams_sql.STREAM_STATUS_ALERTS,
    ),
    "activity": StreamingJobSpec(
        "cell_edits",
        "edit_id",
        lambda t, df, out: [activity.start_edit_activity(df, t.sessions, out)],
        lambda t, out: activity.read_edit_activity(t.spark, out),
        streams_sql.STREAM_EDIT_ACTIVITY,
        commits_per_batch=2,
    ),
    "profile": StreamingJobSpec(
        "report_files",
        "downloaded_at",
        lambda t, df, out: [indicators.start_band_profile(df, out)],
        lambda t, out: indicators.read_band_profile(t.spark, out).drop("band_rank"),
        streams_sql.STREAM_BAND_PROFILE,
    ),
    "averages": StreamingJobSpec(
        "place_observations",
        "loaded_at",
        lambda t, df, out: [indicators.start_county_averages(df, t.catalog, out)],
        lambda t, out: indicators.read_county_averages(
            t.catalog, county_members(t.counties, t.county_places), out
        ),
        streams_sql.STREAM_COUNTY_BENCHMARKS,
    ),
    "deliveries": StreamingJobSpec(
        "observation_files",
        "delivered_at",
        lambda t, df, out: [indicators.start_deliveries(df, out)],
        lambda t, out: indicators.read_delivered_figures(t.spark, out),
        streams_sql.STREAM_DELIVERIES,
        commits_per_batch=2,
    ),
}


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a failure after a batch is written but before it is committed."""
    for commits_dir in output_dir.glob("*.checkpoint/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_recovery(
    spark, awkward_dir, tmp_path, configure, stop_before_commit, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    job = JOBS[name]
    tables = Tables(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    rows = pq.read_table(tables.path(job.source)).sort_by(
        [(job.time_column, "descending")]
    )
    landing_dir.mkdir()

    def run_stream() -> None:
        await_queries(
            *job.start(
                tables,
                read_folder_stream(
                    spark, str(landing_dir), job.source, files_per_batch=1
                ),
                str(output_dir),
            )
        )

    pq.write_table(rows[: len(rows) // 2], landing_dir / "newest.parquet")
    run_stream()
    assert not job.read(tables, str(output_dir)).isEmpty()

    pq.write_table(rows[len(rows) // 2 :], landing_dir / "late.parquet")
    stop_before_commit("caregauge.sources.keyed_table", job.commits_per_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    run_stream()

    delete_last_checkpoint_commits(output_dir)
    if job.source in ("cell_edits", "report_files"):
        pq.write_table(rows[len(rows) // 3 :], landing_dir / "replayed.parquet")
    run_stream()
    assert_same_rows(job.read(tables, str(output_dir)), run_sql(awkward_dir, job.sql))
    if name == "deliveries":
        verdicts_sql = f"SELECT delivery_id, line_no, verdict FROM ({observations_sql.OBSERVATION_CSV_LOAD})"
        quarantined_df = indicators.read_quarantined_lines(spark, str(output_dir)).drop(
            "raw_line"
        )
        assert_same_rows(
            quarantined_df,
            run_sql(awkward_dir, f"{verdicts_sql} WHERE verdict <> 'ok'"),
        )


def test_late_edit_retracts_alert(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    sheets_df = table(spark, "kpi_rows", [{"progress": 0.0}])
    sessions_df = table(spark, "dashboard_sessions", [{}])
    for edit_id in (2, 1):
        pq.write_table(
            build_arrow_table("cell_edits", [{"edit_id": edit_id, "raw_value": "49"}]),
            landing_dir / f"{edit_id}.parquet",
        )
        dashboard = Dashboard.open(
            sheets_df,
            sessions_df,
            read_folder_stream(spark, str(landing_dir), "cell_edits"),
        )
        await_queries(scorecard.start_status_alerts(dashboard, output_dir))
        assert collect_sorted_tuples(
            scorecard.read_status_alerts(spark, output_dir)
        ) == [(edit_id, 1, 1, "danger", "success", 1)]


def test_scratch_space_and_active_history_files_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    n_batches = 6
    landing_dir.mkdir()
    for n in range(n_batches):
        edit = {"edit_id": n, "raw_value": f"{n % 2 * 50}"}
        pq.write_table(
            build_arrow_table("cell_edits", [edit]), landing_dir / f"{n}.parquet"
        )
    monkeypatch.setattr(scorecard, "KeyedTable", partial(KeyedTable, compact_after=2))
    sheets_df = table(spark, "kpi_rows", [{}])
    sessions_df = table(spark, "dashboard_sessions", [{}])
    scratch_root = Path(create_scratch_folder(spark, "test")).parent
    existing_dirs = set(scratch_root.glob("caregauge-*"))
    edits_df = read_folder_stream(
        spark, str(landing_dir), "cell_edits", files_per_batch=1
    )
    await_queries(
        scorecard.start_status_alerts(
            Dashboard.open(sheets_df, sessions_df, edits_df), output_dir
        )
    )
    assert scorecard.read_status_alerts(spark, output_dir).count() == n_batches
    assert len(set(scratch_root.glob("caregauge-*")) - existing_dirs) == 1
    assert (
        len(
            {
                Path(uri).parent
                for uri in scorecard._open_history_table(spark, output_dir)
                .read()
                .inputFiles()
            }
        )
        <= 2
    )


def test_running_stream_processes_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    catalog_df = table(spark, "measure_catalog", [{}])
    members_df = county_members(
        table(spark, "counties", [{}]), table(spark, "county_places", [{}])
    )
    observations_df = read_folder_stream(spark, str(landing_dir), "place_observations")
    query = indicators.start_county_averages(
        observations_df, catalog_df, output_dir, keep_running=True
    )
    try:
        for state, value, national_avg in (("North", 2.0, 2), ("South", 4.0, 3)):
            batch_df = table(
                spark,
                "place_observations",
                [{"state_name": state, "data_value": value}],
            )
            batch_df.write.parquet(str(landing_dir), mode="append")
            query.processAllAvailable()
            averages_df = indicators.read_county_averages(
                catalog_df, members_df, output_dir
            )
            assert collect_sorted_tuples(averages_df, "local_avg", "national_avg") == [
                (2, national_avg)
            ]
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
        assert "RocksDB" not in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    finally:
        query.stop()


@pytest.mark.parametrize("n_files", (1, 4))
def test_replay_emits_all_rows_across_multiple_batches(
    spark, awkward_dir, tmp_path, n_files
):
    edits_df = Tables(spark, awkward_dir).edits
    edits_df.repartition(n_files).write.parquet(str(tmp_path / "cell_edits.parquet"))
    batch_sizes = []
    stream_df = replay(Tables(spark, str(tmp_path)), "cell_edits")
    await_queries(
        start_foreach_batch(
            stream_df,
            lambda batch_df: batch_sizes.append(batch_df.count()),
            str(tmp_path / "sizes"),
            keep_running=False,
        )
    )
    assert (
        sum(batch_sizes) == edits_df.count() and len(batch_sizes) >= MIN_REPLAY_BATCHES
    )
