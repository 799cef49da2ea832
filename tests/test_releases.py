"""Test release jobs against hand-computed results on small inputs and against reference SQL on larger tables."""

import shutil

import pytest

from caregauge.jobs import ingest, release
from caregauge.plans.recipes import KINDS
from caregauge.queries import benchmarks, benchmarks_sql, reports, reports_sql
from caregauge.sources.tables import Tables
from tests.builders import at, build_csv_text, build_export_text, table, write_tables
from tests.support import assert_same_rows, get_data_dir, run_sql, collect_sorted_tuples

YOUNG = "18 and under"
ADULT = "19-34"
MIDDLE = "35-64"
OLD = "65+"


def read_published_lines(output_dir) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]


def make_delivery(minute: int, *lines: str) -> dict:
    header = "Year,StateDesc,LocationName,Measure,Value_Type,Data_Value"
    return {"delivered_at": at(minute), "file_text": "\n".join([header, *lines])}


def test_benchmark_release_accounts_for_all_rows_and_overwrites_on_rerun(
    spark, tmp_path
):
    inputs = {
        "place_observations": [
            {"data_value": 10.0},
            {"data_value": 20.0, "state_name": "NORTH ", "loaded_at": at(1)},
            {"data_value": 50.0, "data_year": 2022},
            {"data_value": 500.0, "data_year": 2022, "loaded_at": at(1)},
            {"data_value": None, "data_year": 2021},
            {"data_value": 80.0, "place_name": "Elm"},
            {"data_value": 99.0, "value_type": None},
        ],
        "observation_files": [
            make_delivery(
                0,
                "2023,North,Ashby,Pressure,Crude,1",
                "soon,North,Ashby,Pressure,Crude,1",
            ),
            make_delivery(
                5,
                "2024,North,Ashby,Pressure,Crude,50",
                "2024,north,Ashby,Pressure,Crude,10",
            ),
        ],
        "manual_rows": [{"measure_name": "Typed", "local_avg": 1.25}],
        **dict.fromkeys(("measure_catalog", "counties", "county_places"), [{}]),
    }
    output_dir = tmp_path / "output"

    def run_release() -> list[str]:
        release.release_benchmarks(
            Tables(spark, write_tables(tmp_path / "inputs", **inputs)), str(output_dir)
        )
        return read_published_lines(output_dir / "released_benchmarks")

    def read_evidence(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(str(output_dir / "release_evidence" / name)), *columns
        )

    manual_line = "1,2,1,Heart,Typed,1.25,NA,NA,50.0,NA,NA"
    assert run_release() == [
        "1,1,NA,Heart,Pressure,35.0,50.0,40.0,50.0,3,1",
        manual_line,
    ]
    assert read_evidence("unkeyed_observations", "obs_id", "reason") == [
        (7, "no_value_type")
    ]
    assert read_evidence("delivery_lines/outcome=quarantine", "line_no", "verdict") == [
        (3, "bad_year")
    ]
    assert read_evidence("impossible_figures", "data_year", "reason") == [
        (2022, "above_100")
    ]

    corrections = make_delivery(
        9, "2022,North,Ashby,Pressure,Crude,4", "2024,North,Ashby,Pressure,Crude,-1"
    )
    inputs["observation_files"].append(corrections)
    assert run_release() == [
        "1,1,NA,Heart,Pressure,12.0,34.7,28.5,50.0,3,1",
        manual_line,
    ]
    assert read_evidence("impossible_figures", "data_year", "reason") == [
        (2024, "below_0")
    ]


@pytest.mark.parametrize("scale", (None, "sf0.01"))
def test_benchmark_release_matches_sql_on_repaired_observations(
    spark, awkward_dir, tmp_path, scale
):
    tables = Tables(spark, get_data_dir(scale) if scale else awkward_dir)
    shutil.copytree(
        tables.folder,
        tmp_path / "repaired",
        ignore=shutil.ignore_patterns("place_observations.*"),
    )
    (tmp_path / "repaired").chmod(0o755)
    ingest.repair_names(
        tables.observations, tables.catalog, tables.counties, str(tmp_path)
    )
    expected = run_sql(
        str(tmp_path / "repaired"), benchmarks_sql.RELEASE_AFTER_NAME_REPAIR
    )
    assert_same_rows(benchmarks.benchmark_release(spark, tables.folder), expected)


def make_portal_csv(*rows: tuple[str, int], total: tuple = (1_000, 200, 20.0)) -> str:
    header = [
        "Row",
        *(f"Ash County, North!!V{code}!!Value" for code in range(len(total))),
    ]
    return build_csv_text(
        [
            header,
            ["Residents", *total],
            *([label, 100, count, count] for label, count in rows),
        ]
    )


def test_portal_values_fill_gaps_and_validate_standard_values_without_overwriting(
    spark, tmp_path
):
    age_counts = {
        "Under 18 years": "30",
        "18 to 34 years": "20",
        "35 to 64 years": "10",
        "65 years and over": "-",
    }
    standard_files = [
        {
            "file_text": build_export_text(
                *((label, "100", count, "5%") for label, count in age_counts.items())
            )
        }
    ]
    portal_files = [
        {
            "file_id": 11,
            "file_text": make_portal_csv(("<18 yrs", 30), ("Ages 18–34", 21)),
            "downloaded_at": at(9),
        },
        {"file_id": 12, "file_text": make_portal_csv(("<18 yrs", 99), (">=65 yrs", 7))},
        {"file_id": 13, "file_text": make_portal_csv((">=65 yrs", 8))},
        {"file_id": 14, "file_text": "Service unavailable", "downloaded_at": at(20)},
        {"file_id": 15, "file_text": make_portal_csv(("Tenants", 5))},
        {"file_id": 16, "file_text": make_portal_csv(("6 to 11 years", 5))},
        {
            "file_id": 17,
            "file_text": make_portal_csv(("<18 yrs", 5), total=(1_000, 3, 4, 5)),
        },
    ]
    for n_files in (1, len(portal_files)):
        export_dfs = table(spark, "report_files", standard_files), table(
            spark, "portal_exports", portal_files[:n_files]
        )
        release.release_survey_figures(*export_dfs, str(tmp_path))
    assert read_published_lines(tmp_path / "survey_figures") == [
        f"1,2023,poverty,{YOUNG},standard,1,30.0,5.0,30.0,confirmed",
        f"1,2023,poverty,{ADULT},standard,1,20.0,5.0,21.0,disputed",
        f"1,2023,poverty,{MIDDLE},standard,1,10.0,5.0,NA,unchecked",
        f"1,2023,poverty,{OLD},portal,13,8.0,8.0,8.0,filled",
    ]
    verdicts = ["partial"] * 3 + [
        "no_data",
        "no_age_rows",
        "no_whole_band",
        "unknown_columns",
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/portal_verdicts"), "file_id", "verdict"
    ) == [*enumerate(verdicts, 11)]


def test_consolidation_preserves_all_band_profile_values(spark):
    data_dir = get_data_dir("sf0.01")
    selects_by_kind = (
        f"SELECT county_id, survey_year, '{kind}' AS report_kind, band, {kind}_count AS band_count, "
        f"{kind}_percent AS band_percent FROM profile WHERE {kind}_count IS NOT NULL"
        for kind in KINDS
    )
    expected = run_sql(
        data_dir,
        f"WITH profile AS ({reports_sql.BAND_PROFILE}) {' UNION ALL '.join(selects_by_kind)}",
    )
    consolidated_df = reports.survey_consolidation(spark, data_dir)
    assert_same_rows(
        consolidated_df.filter("source = 'standard'").select(expected.column_names),
        expected,
    )
    finding_counts = dict(consolidated_df.groupBy("finding").count().collect())
    assert (
        finding_counts["filled"] > 0
        and finding_counts["confirmed"] > 5 * finding_counts["disputed"]
    )


def test_each_portal_export_has_one_validation_result_with_matching_band_count(spark):
    data_dir = get_data_dir("sf0.01")
    validation_df = reports.portal_validation(spark, data_dir)
    assert collect_sorted_tuples(validation_df, "file_id") == collect_sorted_tuples(
        Tables(spark, data_dir).portal_exports, "file_id"
    )
    band_counts_df = reports.portal_bands(spark, data_dir).groupBy("file_id").count()
    assert collect_sorted_tuples(
        validation_df.filter("verdict IN ('ok', 'partial')"), "file_id", "n_bands"
    ) == collect_sorted_tuples(band_counts_df)
