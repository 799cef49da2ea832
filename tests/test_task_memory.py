"""Test that jobs over the full observations table hold a bounded number of rows per task, regardless of key skew."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from caregauge.jobs import ingest, merge, release
from caregauge.operators.joins import hint_shuffle_hash
from caregauge.operators.key_ranges import key_ranges
from caregauge.operators.ordered import MAX_GROUP_ROWS_SETTING
from caregauge.operators.partitions import repartition_skewed_ranges
from caregauge.plans.name_repair import name_repairs
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables
from tests.builders import at, table, write_tables
from tests.support import assert_same_rows, collect_sorted_tuples

# Group size limits covering three cases: no oversized group, a key with many IDs, and an ID with many duplicates.
GROUP_LIMITS = ("100", "2", "1")


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_initial_load_shuffles_and_sorts_observations_once(
    spark, awkward_dir, tmp_path, written_plans, monkeypatch
):
    monkeypatch.setattr("caregauge.operators.partitions._MIN_TASK_ROWS", 1)
    merge.init_observation_table(
        merge.observation_table(spark, str(tmp_path)),
        Tables(spark, awkward_dir).observations,
    )
    (plan,) = written_plans.values()
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "Sort" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("limit", GROUP_LIMITS)
def test_stores_latest_version_despite_duplicates_ties_and_nulls(
    spark, tmp_path, configure, limit
):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    versions = [
        (1, "Ashby", 2, 9.0),
        *[(2, "Ashby", 2, None)] * 2,
        (3, "Ashby", 1, 7.0),
        (4, "", 1, 6.0),
    ]
    rows = [
        {
            "obs_id": obs_id,
            "place_name": place,
            "loaded_at": at(minute),
            "data_value": value,
        }
        for obs_id, place, minute, value in [*versions, (5, None, 1, 5.0)]
    ]
    target_table = merge.observation_table(spark, str(tmp_path))
    merge.init_observation_table(target_table, table(spark, "place_observations", rows))
    assert collect_sorted_tuples(
        target_table.read(), "place_name", "data_value", "as_of"
    ) == [("", 6, at(1)), ("Ashby", None, at(2))]
    merge.init_observation_table(target_table, table(spark, "place_observations", []))
    assert target_table.read().isEmpty()


def test_skewed_key_is_split_across_bounded_range_partitions(
    spark, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS_SETTING: "100"})
    monkeypatch.setattr("caregauge.operators.partitions._MAX_TASK_ROWS", 200)
    skewed_df = spark.range(4_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    partition_sizes = collect_sorted_tuples(
        repartition_skewed_ranges(skewed_df, ["key"], "id")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 4_000
    assert max(partition_sizes) < (400,)


def test_key_ranges_are_computed_from_at_most_two_rows_per_block(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_row_counts = []

    def spy_key_ranges(df: DataFrame, *columns) -> DataFrame:
        input_row_counts.append(df.count())
        return key_ranges(df, *columns)

    monkeypatch.setattr("caregauge.sources.keyed_table.key_ranges", spy_key_ranges)
    target_table = KeyedTable(
        spark,
        str(tmp_path),
        "name string, id bigint",
        ("name", "id"),
        file_rows=50,
        block_rows=16,
    )
    target_table.overwrite(
        spark.range(1_000).withColumn("name", F.nullif(F.col("id") % 13, F.lit(0)))
    )
    rows_df = spark.read.parquet(f"{tmp_path}/*/rows").select(
        "*", "_metadata.file_name"
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/*/blocks")
    assert collect_sorted_tuples(blocks_df) == collect_sorted_tuples(
        key_ranges(rows_df, ["_version", "file_name", "_block"], target_table.keys)
    )
    assert 0 < sum(input_row_counts) <= 2 * blocks_df.count()


def test_large_upsert_uses_shuffled_hash_join_to_avoid_sorting_target(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_upsert(subdir: str) -> DataFrame:
        tables = Tables(spark, awkward_dir)
        target_table = merge.observation_table(spark, str(tmp_path / subdir))
        merge.init_observation_table(target_table, tables.observations)
        return merge.upsert_deliveries(target_table, tables.deliveries)

    broadcast_df = run_upsert("few")
    n_upserted = broadcast_df.filter(
        F.col("change_type").isin("inserted", "updated")
    ).count()
    monkeypatch.setattr("caregauge.operators.joins._MAX_BROADCAST_ROWS", n_upserted - 1)
    shuffled_df = run_upsert("many")
    assert (
        get_executed_plan(shuffled_df).count("ShuffledHashJoin")
        == get_executed_plan(shuffled_df).count("Join ")
        > 0
    )
    assert_same_rows(shuffled_df, broadcast_df)


def test_oversized_build_side_falls_back_to_sort_merge_join(spark):
    assert "SortMergeJoin" in get_executed_plan(
        spark.range(9).join(hint_shuffle_hash(spark.range(9), n_rows=10**9), "id")
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")]
)
def test_name_repair_does_not_buffer_scan_splits_or_joined_observations(
    spark, awkward_dir, tmp_path, configure, written_plans, threshold, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    tables = Tables(spark, awkward_dir)
    renamed_df = ingest.repair_names(
        tables.observations, tables.catalog, tables.counties, str(tmp_path)
    )
    spelling_counts_plan, *_, repair_plan = written_plans.values()
    _, scan_stage_plan = spelling_counts_plan.split("Exchange")
    assert "Aggregate" not in scan_stage_plan and "Sort" not in scan_stage_plan
    assert join in repair_plan and join in get_executed_plan(renamed_df)


@pytest.mark.parametrize("limit", GROUP_LIMITS)
def test_spelling_counts_ignore_duplicate_and_null_ids(spark, configure, limit):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    ids_by_place = {
        "ASHBY": [1, 1, 2, 2, None],
        "Ashby": [3, 4, 5],
        "ash by": [None],
        None: [6],
        "": [3],
    }
    rows = [
        {"obs_id": obs_id, "place_name": place}
        for place, obs_ids in ids_by_place.items()
        for obs_id in obs_ids
    ]
    lookup_tables = table(spark, "measure_catalog", [{}]), table(
        spark, "counties", [{}]
    )
    repairs_df = name_repairs(table(spark, "place_observations", rows), *lookup_tables)
    assert collect_sorted_tuples(repairs_df, "old_place_name", "place_name") == [
        ("ASHBY", "Ashby"),
        ("ash by", "Ashby"),
    ]
    assert name_repairs(
        table(spark, "place_observations", []), *lookup_tables
    ).isEmpty()


def test_release_joins_and_aggregates_all_observations_once(
    spark, tmp_path, written_plans
):
    observations = [
        {"obs_id": 1, "state_name": "NORTH", "data_value": 10.0},
        *[{"obs_id": 2, "state_name": "NORTH", "place_name": None}] * 2,
        {"obs_id": 3, "state_name": None, "measure_name": "pressure"},
    ]
    lookup_tables = dict.fromkeys(
        ("measure_catalog", "counties", "county_places"), [{}]
    )
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "inputs", place_observations=observations, **lookup_tables
        ),
    )
    assert collect_sorted_tuples(
        release.release_benchmarks(tables, str(tmp_path)), "local_avg", "n_figures"
    ) == [(10, 1)]

    unkeyed_path = f"{tmp_path}/release_evidence/unkeyed_observations"
    assert collect_sorted_tuples(
        spark.read.parquet(unkeyed_path),
        "obs_id",
        "state_name",
        "measure_name",
        "reason",
    ) == [
        *[(2, "North", "Pressure", "no_place_name")] * 2,
        (3, None, "Pressure", "no_state_name"),
    ]
    assert "DataFilters: []" not in next(
        line for line in written_plans[unkeyed_path].splitlines() if "FileScan" in line
    )
    assert "Join" not in next(
        plan for path, plan in written_plans.items() if "/figures/" in path
    )
    assert "change_type" not in [*written_plans.values()][-1]
