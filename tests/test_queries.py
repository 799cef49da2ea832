"""Compare each built-in query with its reference SQL."""

import importlib

import pytest

from caregauge.operators.ordered import MAX_GROUP_ROWS_SETTING
from caregauge.queries.listing import discover_queries
from tests.builders import write_tables
from tests.support import assert_same_rows, get_data_dir, run_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
END_TO_END_QUERIES = (
    "band_profile",
    "chart_series",
    "benchmark_table",
    "county_benchmarks",
    "kpi_scorecard",
    "sheet_load",
)
ORDERED_GROUP_QUERIES = (
    "category_choices",
    "county_benchmarks",
    "current_observations",
    "edit_audit_trail",
    "place_outliers",
    "sheet_page",
    "sheet_version_diff",
    "stream_status_alerts",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL_BY_QUERY[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_realistic_data(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[name])
    )


@pytest.mark.parametrize("name", ORDERED_GROUP_QUERIES)
def test_matches_sql_with_split_groups_and_auto_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, SQL_BY_QUERY[name])
    )


@pytest.mark.parametrize(
    "name",
    ("band_profile_update", "edit_conflicts", "monthly_progress", "progress_forecast"),
)
def test_session_time_zone_has_no_effect(spark, awkward_dir, configure, name):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, SQL_BY_QUERY[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if not query.__module__.endswith("_steps")
    ],
)
def test_empty_tables_produce_no_computed_rows(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        2 if name == "benchmark_table" else 0
    )
