"""Properties of the physical plans that the jobs rely on at scale."""

import re
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.jobs import ingest
from caregauge.jobs.publish import county_averages
from caregauge.operators.joins import fan_out_join, join_group_aggregates
from caregauge.operators.ordered import MAX_GROUP_ROWS_SETTING
from caregauge.operators.partitions import in_list_or_range_filter, range_filter
from caregauge.plans.deliveries import delivery_lines, get_latest_figures
from caregauge.plans.edits import Dashboard
from caregauge.plans.exports import outline, scan_exports, tidy_cells
from caregauge.plans.observations import current_observations, observation_quality
from caregauge.plans.profile import band_profile
from caregauge.queries.listing import discover_queries
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables, create_inline_table
from caregauge.streaming import scorecard
from tests.builders import table
from tests.support import collect_sorted_tuples

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def executed_plan(capsys):
    def get_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize(
    "name",
    (
        "scope_averages",
        "top_disparities",
        "weighted_benchmarks",
        "benchmark_trends",
        "dropped_measures",
    ),
)
def test_all_scopes_share_one_observations_scan(
    spark, awkward_dir, executed_plan, name
):
    scans = re.findall(
        r"FileScan parquet \[[^\]]*data_value[^\]]*\]",
        executed_plan(discover_queries()[name](spark, awkward_dir)),
    )
    assert len(scans) == 1 and "footnote" not in scans[0]


@pytest.mark.parametrize("read", (scan_exports, outline, tidy_cells))
def test_exports_are_read_without_a_shuffle(spark, awkward_dir, executed_plan, read):
    assert "Exchange" not in executed_plan(
        read(Tables(spark, awkward_dir).read("report_files"))
    )


def test_band_profile_scans_file_text_once_without_joins(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(band_profile(Tables(spark, awkward_dir).read("report_files")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*file_text", plan)) == 1
    assert plan.count("Exchange") == 2 and not re.search("Join|Window|Python", plan)


def test_verdict_filter_does_not_reparse_lines(spark, awkward_dir, executed_plan):
    plan = executed_plan(
        get_latest_figures(delivery_lines(Tables(spark, awkward_dir).deliveries))
    )
    assert plan.count("regexp_extract_all") == 2


@pytest.mark.parametrize(
    "name", ("kpi_scorecard", "monthly_progress", "sheet_page", "county_measure_ranks")
)
def test_plan_has_no_forced_broadcast_or_single_partition(
    spark, awkward_dir, configure, executed_plan, name
):
    configure(BROADCAST_DISABLED_CONF)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        executed_plan(discover_queries()[name](spark, awkward_dir)),
    )


def test_observations_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(county_averages(Tables(spark, awkward_dir)))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[[^\]]*data_value", plan).start()
    ]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_batch_range_filter_is_pushed_down_to_keyed_table_scan(
    spark, tmp_path, executed_plan
):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for start_id in (0, 100):
        keyed_table.upsert(spark.range(start_id, start_id + 100))
    batch = spark.range(150, 160)
    assert "GreaterThanOrEqual(id,150)" in executed_plan(
        keyed_table.read(matching=batch).filter(range_filter(batch, "id"))
    )
    assert keyed_table.read().filter(range_filter(spark.range(0), "id")).isEmpty()


def test_in_list_filter_falls_back_to_range_above_limit(spark):
    ids = [-(2**63), -1, 3, 5, 2**63 - 1]
    stored_df = create_inline_table(
        spark, [(id_,) for id_ in (*ids, None)], "id bigint"
    )
    batch = stored_df.filter(~F.col("id").eqNullSafe(3))

    def get_matching_ids(df: DataFrame, max_in_list_size: int) -> list[int]:
        return sorted(
            row.id
            for row in stored_df.filter(
                in_list_or_range_filter(df, "id", max_in_list_size)
            ).collect()
        )

    assert get_matching_ids(batch, 4) == [id_ for id_ in ids if id_ != 3]
    assert (
        get_matching_ids(batch, 3) == ids and get_matching_ids(batch.limit(0), 4) == []
    )


def test_join_group_aggregates_splits_skewed_partition(spark, configure, executed_plan):
    configure(
        BROADCAST_DISABLED_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1)
    )
    assert "skew=true" in executed_plan(
        join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    )


def test_fan_out_join_spreads_skewed_county_across_partitions(spark, configure):
    configure(
        BROADCAST_DISABLED_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sessions = spark.range(3_000).withColumn(
        "county", F.when(F.col("id") % 3 > 0, F.col("id") % 200).otherwise(0)
    )
    county_df = spark.range(2_100).select(
        F.when(F.col("id") < 2_000, F.col("id") % 200).otherwise(0).alias("county")
    )
    joined = fan_out_join(sessions, "id", county_df, ["county"])
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sessions.join(county_df, "county").count() and max(
        partition_sizes
    ) < 2 * median(partition_sizes)


def test_current_observations_uses_one_scan_and_no_eager_jobs(
    spark, awkward_dir, executed_plan
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    observations = Tables(spark, awkward_dir).observations
    last_job_id = max(get_job_ids(), default=-1)
    current = current_observations(observations)
    assert max(get_job_ids(), default=-1) == last_job_id
    plan = executed_plan(current)
    assert plan.count("FileScan") == 1 and not re.search(
        "rangepartitioning|Window", plan
    )


def test_edit_batch_pushes_county_filter_down_to_views_and_sheets(
    spark, configure, executed_plan
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    counties = [{"county_id": county_id} for county_id in (4, 5, 6)]
    edits = table(spark, "cell_edits", [{"session_id": 2}])
    dashboard = Dashboard.open(
        table(spark, "kpi_rows", counties),
        table(spark, "dashboard_sessions", counties),
        edits,
    )
    batch_dashboard, _ = scorecard._filter_dashboard_to_batch(
        scorecard._materialize_views(dashboard), edits
    )
    assert all(
        "EqualTo(county_id,5)" in executed_plan(df)
        for df in (batch_dashboard.views, batch_dashboard.sheets)
    )


@pytest.mark.parametrize("name", ("published_scorecard", "session_sheets"))
def test_sheets_and_sessions_are_not_broadcast_even_with_small_files(
    spark, awkward_dir, capsys, name
):
    discover_queries()[name](spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def make_duplicate_versions_df(spark, n_places: int) -> DataFrame:
    """Build two versions of one observation per place, with each version appearing twice."""
    obs_id = F.col("id") % (2 * n_places)
    ids = (
        spark.range(4 * n_places)
        .select(obs_id, (obs_id % n_places).cast("string"))
        .toDF("obs_id", "place_name")
    )
    return ids.crossJoin(table(spark, "place_observations", [{}]).drop(*ids.columns))


@pytest.mark.parametrize(("max_group_rows", "n_shuffles"), (("1000", 1), ("3", 3)))
def test_observations_are_written_with_one_shuffle_unless_skewed(
    spark, tmp_path, configure, monkeypatch, executed_plan, max_group_rows, n_shuffles
):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    monkeypatch.setattr(ingest, "write_table", lambda df, *_: df)
    current = ingest.write_current_observations(
        make_duplicate_versions_df(spark, 6_000), str(tmp_path)
    ).accepted
    assert len(re.findall(r"\bExchange", executed_plan(current))) == n_shuffles
    assert collect_sorted_tuples(current, "obs_id", "n_versions") == [
        (obs_id, 2) for obs_id in range(6_000, 12_000)
    ]


@pytest.mark.parametrize(("n_rows", "n_tasks"), ((600_000, 2), (1_800_000, 4)))
def test_duplicate_count_parallelism_scales_with_table_size(
    spark, configure, executed_plan, n_rows, n_tasks
):
    configure({"spark.sql.shuffle.partitions": "1"})
    quality = observation_quality(
        make_duplicate_versions_df(spark, n_rows // 4),
        table(spark, "measure_catalog", [{}]),
    )
    plan = executed_plan(quality)
    range_exchange = re.search(
        rf"Exchange rangepartitioning\(.*obs_id.*, {n_tasks}\)", plan
    )
    assert range_exchange and "Aggregate" not in plan[range_exchange.end() :]
    assert collect_sorted_tuples(quality, "n_rows", "repeated_rows", "null_values") == [
        (n_rows, n_rows // 2, n_rows)
    ]
