"""Test the observation and benchmark queries on synthetic rows against hand-calculated results."""

import pytest

from caregauge.jobs.ingest import repair_names
from caregauge.plans.name_repair import name_repairs
from caregauge.queries.listing import discover_queries
from tests.builders import (
    at,
    build_csv_text,
    build_export_header,
    build_export_line,
    build_export_text,
    table,
    write_tables,
)
from tests.support import assert_same_rows, assert_query_rows, collect_sorted_tuples


def make_observation(place: str | None, value: float | None, **overrides) -> dict:
    return {"place_name": place, "data_value": value, "population": 100, **overrides}


def make_delivery(minute: int, *lines: str) -> dict:
    header = "Year,StateDesc,LocationName,Measure,Value_Type,Data_Value"
    return {"delivered_at": at(minute), "file_text": "\n".join([header, *lines])}


TABLES = {
    "place_observations": [
        make_observation("Ashby", 10.0, loaded_at=at(5)),
        make_observation("Ashby", 40.0),
        make_observation("Elm", 30.0, population=300, low_limit=31.0, high_limit=29.0),
        make_observation(
            "Elm", 30.0, population=300, low_limit=31.0, high_limit=29.0, obs_id=3
        ),
        make_observation("Ashby", 16.0, data_year=2021),
        make_observation("Ashby", 60.0, state_name="South"),
        make_observation(None, None),
        make_observation("Ashby", None, measure_name="Sleep"),
    ],
    "measure_catalog": [
        {},
        {"measure_name": "Sleep", "category": "Calm", "target_value": 5.0},
        {"measure_name": "Gout"},
    ],
    "counties": [{}, {}, {"state_name": "South"}],
    "county_places": [
        {"county_id": county_id, "place_name": place}
        for county_id, places in {
            1: ["Ashby", "Ashby"],
            2: ["Elm", "ash by"],
            3: ["Ashby", "Elm"],
            9: ["Elm"],
        }.items()
        for place in places
    ],
    "manual_rows": [
        {
            "measure_name": " poor SLEEP ",
            "category": "NA",
            "local_avg": 1.25,
            "target_value": None,
        },
        {"measure_name": "Gout in both feet", "county_id": 9},
    ],
    "observation_files": [
        make_delivery(
            5, "2023,North,Ashby,Pressure,Crude,1", "2023,North,Elm,Pressure,Crude,NA"
        ),
        make_delivery(
            1, "2023,North,Elm,Pressure,Crude,2", "2024,North,Elm,Pressure,Crude,3"
        ),
    ],
}
NORTH_PRESSURE_FILTER = "state_name = 'North' AND measure_name = 'Pressure'"

# Test cases: (query name, row filter, selected columns, expected rows).
EXAMPLES = [
    (
        "current_observations",
        NORTH_PRESSURE_FILTER,
        "place_name data_year obs_id data_value n_versions",
        [("Ashby", 2021, 5, 16, 1), ("Ashby", 2023, 1, 10, 2), ("Elm", 2023, 3, 30, 1)],
    ),
    (
        "observation_upsert",
        NORTH_PRESSURE_FILTER,
        "place_name data_year data_value as_of change_type",
        [
            ("Ashby", 2021, 16, at(0), "kept"),
            ("Ashby", 2023, 10, at(5), "stale"),
            ("Elm", 2023, None, at(5), "updated"),
            ("Elm", 2024, 3, at(1), "inserted"),
        ],
    ),
    (
        "stream_deliveries",
        "",
        "place_name data_year data_value delivery_id line_no n_lines",
        [
            ("Ashby", 2023, 1, 1, 2, 1),
            ("Elm", 2023, None, 1, 3, 2),
            ("Elm", 2024, 3, 2, 3, 1),
        ],
    ),
    (
        "observation_quality",
        NORTH_PRESSURE_FILTER,
        "",
        [("North", "Pressure", True, 6, 1, 1, 0, 2, 1)],
    ),
    (
        "county_benchmarks",
        "",
        "",
        [
            (1, 1, None, "Calm", "Sleep", None, None, None, 5),
            (1, 2, None, "Heart", "Pressure", 22, 25.2, 31, 50),
            (1, 3, 1, "NA", " poor SLEEP ", 1.25, None, None, None),
            (2, 1, None, "Heart", "Pressure", 30, 25.2, 31, 50),
            (3, 1, None, "Heart", "Pressure", 60, 60, 31, 50),
        ],
    ),
    (
        "opening_scorecard",
        "county_id = 1",
        "row_no category measure_name progress gap status gap_label",
        [
            (1, "Calm", "Sleep", 0, 5, "success", "5%"),
            (2, "Heart", "Pressure", 0, 50, "danger", "50%"),
            (3, None, "poor SLEEP", 0, None, None, "NA%"),
        ],
    ),
    (
        "scope_rollup",
        "measure_name = 'Pressure' AND state_name IS DISTINCT FROM 'South'",
        "scope place_name n_rows n_values avg_value",
        [
            ("national", None, 7, 6, 31),
            ("place", "Ashby", 3, 3, 22),
            ("place", "Elm", 2, 2, 30),
            ("state", None, 6, 5, 25.2),
        ],
    ),
    (
        "weighted_benchmarks",
        "county_id = 1",
        "data_year local_rate state_rate national_rate local_population estimated_cases",
        [(2021, 16, 16, 16, 100, 16), (2023, 10, 25, 32, 100, 10)],
    ),
    (
        "benchmark_trends",
        "county_id = 1",
        "data_year local_mean state_mean excess gap previous_year excess_change",
        [(2021, 16, 16, 0, 34, None, None), (2023, 10, 20, -10, 40, 2021, -10)],
    ),
    (
        "benchmark_distortion",
        "",
        "county_id local_avg clean_avg distortion",
        [(1, 22, 13, 9)],
    ),
    (
        "county_measure_ranks",
        "",
        "county_id state_rank national_rank national_percentile",
        [(1, 2, 3, 100 / 3), (2, 1, 2, 200 / 3), (3, 1, 1, 100)],
    ),
    (
        "top_disparities",
        "",
        "county_id disparity_rank relative_gap",
        [(1, 1, 22 / 25.2 - 1), (2, 1, 30 / 25.2 - 1), (3, 1, 0)],
    ),
    (
        "dropped_measures",
        "measure_name = 'Sleep' OR county_id = 1",
        "county_id reason",
        [
            (1, "all_values_null"),
            (1, "never_observed"),
            (2, "no_local_rows"),
            (3, "not_in_state"),
        ],
    ),
    (
        "place_list_audit",
        "",
        "",
        [
            (1, "Ashby", 2, 4, "matched"),
            (2, "Elm", 1, 2, "matched"),
            (2, "ash by", 1, 0, "spelling"),
            (3, "Ashby", 1, 1, "matched"),
            (3, "Elm", 1, 0, "other_state"),
            (9, "Elm", 1, 0, "unknown_county"),
        ],
    ),
    (
        "manual_measure_matching",
        "",
        "entry_id catalog_measure similarity",
        [(1, "Sleep", 0.5), (2, None, None)],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("observations"), **TABLES)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0])
def test_query_returns_expected_rows(spark, folder, example):
    assert_query_rows(spark, folder, *example)


def test_county_need_ranking_and_exact_regression_fit(spark, tmp_path):
    rates = {1: (10, 5), 2: (20, 5), 3: (10, 15), 4: (30, 10)}
    exports = []
    for county_id, (poverty_rate, uninsured_rate) in rates.items():
        poverty_csv = build_export_text(
            ("Under 18 years", "9", "3", f"{poverty_rate + 1}%"),
            total=("9", "1", f"{poverty_rate}%"),
        )
        insurance_csv = build_csv_text(
            [
                build_export_header(*"abcde"),
                build_export_line("All", "9", "8", "1%", "1", f"{uninsured_rate}%"),
            ]
        )
        exports.append({"county_id": county_id, "file_text": poverty_csv})
        exports.append(
            {
                "county_id": county_id,
                "file_text": insurance_csv,
                "report_kind": "uninsured",
            }
        )
    folder = write_tables(
        tmp_path,
        report_files=exports,
        counties=[{}] * 4,
        county_places=[{"place_name": f"P{county_id}"} for county_id in rates],
        place_observations=[
            make_observation(f"P{n}", 1 + 2 * poverty_rate + uninsured_rate / 2)
            for n, (poverty_rate, uninsured_rate) in rates.items()
        ],
        measure_catalog=[{}],
        kpi_rows=[{"county_id": 3, "progress": 0.0}],
    )
    expected_ranks = [
        (1, 4, 2023, 40, 31, 1, 0),
        (2, 2, 2023, 25, 21, 1, 0),
        (3, 3, 2023, 25, 11, 0, 1),
        (4, 1, 2023, 15, 11, 0, 0),
    ]
    assert_query_rows(
        spark,
        folder,
        "county_need_ranking",
        "",
        "",
        [("North", *row) for row in expected_ranks],
    )
    expected_fit = [(1, "Pressure", 23.5, 23.5, 2, 0.5, 4)]
    assert_query_rows(
        spark, folder, "poverty_health_regression", "county_id = 1", "", expected_fit
    )


def test_name_repair_normalizes_names_and_is_idempotent(spark, tmp_path):
    canonical_name = "Men’s sleep, aged >=18 years"
    variant_name = "men's\tsleep, aged ≥18\u00a0yrs"
    rows = [
        {"state_name": " ｎorth", "place_name": "ASHBY", "measure_name": variant_name},
        *[{"obs_id": 2, "place_name": "ashby", "measure_name": "gout"}] * 3,
        *[{"measure_name": "Gout"}] * 2,
        {"state_name": "NORTH", "place_name": "ash by", "measure_name": None},
        {"state_name": None, "place_name": "ASHBY", "measure_name": "b"},
        {"state_name": None, "measure_name": "B"},
    ]
    observations = table(spark, "place_observations", rows)
    catalog = table(spark, "measure_catalog", [{"measure_name": canonical_name}])
    counties = table(spark, "counties", [{}, {"state_name": "north"}])
    assert collect_sorted_tuples(
        repair_names(observations, catalog, counties, str(tmp_path))
    ) == [
        (1, "North", "Ashby", canonical_name, " ｎorth", "ASHBY", variant_name),
        (2, "North", "Ashby", "Gout", "North", "ashby", "gout"),
        (7, "North", "Ashby", None, "NORTH", "ash by", None),
        (8, None, "ASHBY", "B", None, "ASHBY", "b"),
    ]
    repaired = spark.read.parquet(f"{tmp_path}/repaired/place_observations.parquet")
    name_columns = observations.columns[1:4]
    assert (
        repaired.columns == observations.columns
        and name_repairs(repaired, catalog, counties).isEmpty()
    )
    assert_same_rows(repaired.drop(*name_columns), observations.drop(*name_columns))


def test_queries_handle_large_measure_catalog(spark, tmp_path):
    """Use 1,100 measures in inversely correlated pairs, each observed in three places unique to that pair."""
    measure_names = [f"m{n:04}" for n in range(1_100)]
    observations = [
        make_observation(
            f"P{n // 2}-{step}", 50.0 + step * (-1) ** n, measure_name=name
        )
        for n, name in enumerate(measure_names)
        for step in range(3)
    ]
    catalog = [{"measure_name": name} for name in measure_names]
    places = [{"place_name": "P0-0"}]
    folder = write_tables(
        tmp_path,
        place_observations=observations,
        measure_catalog=catalog,
        counties=[{}],
        county_places=places,
    )
    queries = discover_queries()
    assert collect_sorted_tuples(
        queries["dropped_measures"](spark, folder), "measure_name"
    ) == [(name,) for name in measure_names[2:]]
    expected_correlations = [
        (2023, a, b, 3, -1) for a, b in zip(measure_names[::2], measure_names[1::2])
    ]
    assert_query_rows(
        spark, folder, "measure_correlations", "", "", expected_correlations
    )
    assert collect_sorted_tuples(
        queries["place_health_index"](spark, folder), "n_measures"
    ) == [(2,)] * (len(observations) // 2)
    estimates = [
        estimate
        for (estimate,) in collect_sorted_tuples(
            queries["impute_withheld_values"](spark, folder), "estimate"
        )
    ]
    assert len(estimates) == len(observations) and all(
        47 <= estimate <= 53 for estimate in estimates
    )


def test_service_areas_link_counties_transitively_by_shared_places_within_state(
    spark, tmp_path
):
    places_by_county = {
        1: "Ashby Ashby",
        2: "Ashby Birch",
        3: "Birch Cole",
        4: "Cole",
        5: "ashby",
        99: "ashby Cole",
    }
    places = [
        {"county_id": county_id, "place_name": name}
        for county_id, names in places_by_county.items()
        for name in names.split()
    ]
    places += [{"county_id": county_id, "place_name": None} for county_id in (5, 6)]
    folder = write_tables(
        tmp_path,
        counties=[{}, {}, {}, {"state_name": "South"}, {}, {}],
        county_places=places,
    )
    expected = [
        (1, 1, 3, 3),
        (2, 1, 3, 3),
        (3, 1, 3, 3),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
        (6, 6, 1, 0),
    ]
    assert_query_rows(spark, folder, "service_areas", "", "", expected)


def test_outliers_require_five_places_and_nonzero_median_deviation(spark, tmp_path):
    values_by_year = {
        2021: (5, 5, 5, 5, 5, 90),
        2022: (10, 11, 12, 900, None),
        2023: (-1, 10, 11, 13, 14, 130),
    }
    rows = [
        make_observation(f"P{n}", value, data_year=year)
        for year in values_by_year
        for n, value in enumerate(values_by_year[year])
    ]
    # The 2023 median is 12; the absolute deviations (1, 1, 2, 2, 13, 118) have a median of 2.
    expected = [
        ("P0", 2023, 12, 2, 0.6745 * -13 / 2),
        ("P5", 2023, 12, 2, 0.6745 * 118 / 2),
    ]
    columns = "place_name data_year state_median median_deviation score"
    folder = write_tables(tmp_path, place_observations=rows)
    assert_query_rows(spark, folder, "place_outliers", "", columns, expected)
