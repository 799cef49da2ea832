from pathlib import Path

import pytest

from caregauge.cli import main
from caregauge.sources.tables import SchemaMismatchError
from caregauge.streaming.scorecard import read_scorecard
from tests.builders import build_export_text, table, write_export_folder, write_tables
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def read_published_lines(output_dir: Path) -> list[str]:
    """Return the header followed by the data lines of all part files, in file name order."""
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_list_prints_query_names(capsys):
    main(["list"])
    assert "kpi_scorecard" in capsys.readouterr().out


def test_reports_schema_mismatch_and_missing_store(spark, tmp_path):
    table(spark, "place_observations", [{}]).drop("data_value").write.parquet(
        f"{tmp_path}/place_observations.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="data_value is absent"):
        main(["load-observations", "--input", str(tmp_path), "--output", str(tmp_path)])
    with pytest.raises(SystemExit, match="nothing is stored"):
        main(["read", "sheets", "--store", str(tmp_path / "elsewhere")])


def test_builds_benchmark_table_from_csv_release(tmp_path):
    input_dir = write_tables(tmp_path / "inputs", measure_catalog=[{}])
    release_path = tmp_path / "release.csv"
    release_path.write_text(
        "StateDesc,LocationName,Measure,Data_Value\nNorth,Ashby,Pressure,NA\nNorth,Elm,Pressure,4\n"
    )
    benchmark_args = [
        "--state",
        "North",
        "--places",
        "Ashby",
        "--manual-row",
        "Mind",
        "Visits, late",
        "2.87",
        "NA",
        "1",
        "2",
    ]
    main(
        [
            "benchmark-table",
            "--input",
            input_dir,
            "--csv",
            str(release_path),
            "--output",
            str(tmp_path),
            *benchmark_args,
        ]
    )
    assert read_published_lines(tmp_path / "benchmark_table") == [
        "row_no,category,measure_name,local_avg,state_avg,national_avg,target_value",
        "1,Heart,Pressure,NA,4.0,4.0,50.0",
        '2,Mind,"Visits, late",2.87,NA,1.0,2.0',
    ]


def test_builds_chart_series_from_export_directory(spark, tmp_path):
    text = build_export_text(
        ("65 years and over", "90", "9", "10%"), ("Under 18 years", "40", "10", "25%")
    )
    write_export_folder(
        tmp_path / "exports",
        table(spark, "report_files", [{"file_text": text}]).collect(),
    )
    main(
        ["band-profile", "--csv", str(tmp_path / "exports"), "--output", str(tmp_path)]
    )
    assert read_published_lines(tmp_path / "band_profile")[1:] == [
        "1,2023,18 and under,1,40.0,10.0,25.0,NA,NA,NA,NA,NA,NA",
        "1,2023,65+,4,90.0,9.0,10.0,NA,NA,NA,NA,NA,NA",
    ]
    main(["chart-series", "--output", str(tmp_path), "--series", "Uninsured"])
    assert len(read_published_lines(tmp_path / "chart_series")) == 3


def test_stream_applies_edits_to_scorecard(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inputs", kpi_rows=[{}], dashboard_sessions=[{}]
    )
    landing_dir = str(tmp_path / "landing")
    table(spark, "cell_edits", [{"raw_value": "40"}]).write.parquet(landing_dir)
    main(
        [
            "stream",
            "scorecard",
            "--input",
            input_dir,
            "--source",
            landing_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_sorted_tuples(
        read_scorecard(spark, str(tmp_path)), "progress", "status"
    ) == [(40, "warning")]


def test_ingests_downloads_from_flat_directory(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", counties=[{}])
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    text = build_export_text(("Under 18 years", "40", "10", "25%"))
    for name, content in {
        "2022_poverty.csv": text,
        "notes.csv": text,
        "2023_poverty (1+1%).csv": "",
    }.items():
        (downloads_dir / name).write_text(content)
    pattern_args = ["--name-pattern", "([0-9]+)_([a-z]+)"]
    main(
        [
            "download-intake",
            "--input",
            input_dir,
            "--csv",
            str(downloads_dir),
            "--output",
            str(tmp_path),
            *pattern_args,
        ]
    )
    assert read_published_lines(tmp_path / "band_profile")[1:] == [
        "1,2022,18 and under,1,40.0,10.0,25.0,NA,NA,NA,NA,NA,NA"
    ]
    rejected_files = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unplaced_downloads")), "file_name", "verdict"
    )
    assert rejected_files == [
        ("2023_poverty (1+1%).csv", "no_header"),
        ("notes.csv", "bad_name"),
    ]


def test_merges_benchmarks_edits_refreshes_and_uploads_into_one_sheet(tmp_path):
    shared_tables = dict.fromkeys(
        ("measure_catalog", "counties", "county_places", "dashboard_sessions"), [{}]
    )
    initial_dir = write_tables(
        tmp_path / "a",
        place_observations=[{"data_value": 1.0}],
        cell_edits=[{"raw_value": "40"}],
        **shared_tables,
    )
    updates_dir = write_tables(
        tmp_path / "b",
        place_observations=[{"data_value": 7.0}],
        sheet_files=[
            {"file_text": "Disparity,Measure,Target,Progress (%)\nAccess,Waiting,30,12"}
        ],
        cell_edits=[{"edit_id": 2, "view_row": 2, "raw_value": "28"}],
        **shared_tables,
    )
    output_args = ["--output", str(tmp_path)]
    main(["county-benchmarks", "--input", initial_dir, *output_args])
    main(
        [
            "merge",
            "edits",
            "--input",
            initial_dir,
            "--published",
            str(tmp_path),
            *output_args,
        ]
    )
    for dataset in ("benchmarks", "uploads", "edits"):
        main(["merge", dataset, "--input", updates_dir, *output_args])
    main(["read", "sheets", "--store", str(tmp_path), "--format", "csv", *output_args])
    assert sorted(read_published_lines(tmp_path / "current_sheets")[1:]) == [
        "1,1,Heart,Pressure,7.0,7.0,7.0,50.0,40.0,1,stored,10.0,warning",
        "NA,1,Access,Waiting,NA,NA,NA,30.0,28.0,2,upload,2.0,success",
    ]


@pytest.mark.parametrize(
    ("command", "written"),
    (
        ("query gap_status", "gap_status"),
        ("county-benchmarks", "county_benchmarks"),
        ("scorecard --success-gap 1", "kpi_scorecard"),
        ("check-exports", "export_quarantine"),
        ("load-observations", "current_observations"),
        ("load-deliveries", "delivery_lines/outcome=quarantine"),
        ("load-uploads", "upload_lines/outcome=accepted"),
        ("merge exports", "profile_slots"),
        ("merge deliveries", "figures"),
        ("merge edits", "sheets"),
        ("repair-names", "repaired/place_observations.parquet"),
    ),
)
def test_command_writes_expected_output_directory(
    awkward_dir, tmp_path, command, written
):
    main([*command.split(), "--input", awkward_dir, "--output", str(tmp_path)])
    assert any((tmp_path / written).rglob("part-*"))


def test_publishes_benchmark_release_and_survey_figures(tmp_path):
    dimension_tables = dict.fromkeys(
        ("measure_catalog", "counties", "county_places"), [{}]
    )
    exports = [{"file_text": build_export_text(("Under 18 years", "40", "10", "25%"))}]
    input_dir = write_tables(
        tmp_path / "in",
        place_observations=[{"data_value": 4.0}],
        report_files=exports,
        **dimension_tables,
    )
    for command in ("benchmark-release", "survey-figures"):
        main([command, "--input", input_dir, "--output", str(tmp_path)])
    assert read_published_lines(tmp_path / "released_benchmarks")[1:] == [
        "1,1,NA,Heart,Pressure,4.0,4.0,4.0,50.0,1,0"
    ]
    assert read_published_lines(tmp_path / "survey_figures")[1].endswith(
        "18 and under,standard,1,10.0,25.0,NA,unchecked"
    )
