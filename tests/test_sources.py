import os
import tempfile
from datetime import UTC
from itertools import chain, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caregauge.plans.benchmarks import Area, area_table
from caregauge.plans.deliveries import delivery_lines
from caregauge.plans.profile import band_profile
from caregauge.plans.recipes import KINDS
from caregauge.sources import raw_files
from caregauge.sources.csv_tables import read_csv, read_observation_csv, write_csv
from caregauge.sources.folders import create_scratch_folder
from caregauge.sources.tables import SchemaMismatchError, Tables, create_inline_table
from tests.builders import (
    at,
    build_csv_text,
    build_export_text,
    table,
    write_export_folder,
)
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = "key string, value int"


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first, second = (Path(create_scratch_folder(spark, "test")) for _ in range(2))
    assert first != second and first.parent == Path(
        spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_csv_schema_inference_handles_nulls_and_trims_whitespace(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'name,Progress (%),no.\n  padded ,1.5,1\n"",NA,2\nNA,,3\n,NaN,4\n'
    )
    sheet_df = read_csv(spark, str(tmp_path / "sheet.csv"))
    assert sheet_df.dtypes == [
        ("name", "string"),
        ("Progress (%)", "double"),
        ("no.", "int"),
    ]
    assert collect_sorted_tuples(sheet_df) == [
        (None, None, 2),
        (None, None, 3),
        (None, None, 4),
        ("padded", 1.5, 1),
    ]


def test_csv_round_trip_preserves_doubles(spark, tmp_path):
    values = [
        (n, x)
        for n, x in enumerate(
            (5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23, -1e-7, None)
        )
    ]
    output_dir = write_csv(
        create_inline_table(spark, values, "n int, x double"), str(tmp_path), "doubles"
    )
    assert (
        collect_sorted_tuples(read_csv(spark, output_dir, "n int, x double")) == values
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = (
        "a",
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "\r",
        "\n",
        "\x00",
        "\ufeff",
        "\u2028",
        "#",
        "🙂",
    )
    values = [
        (n, "".join(text))
        for n, text in enumerate(chain(*(product(chars, repeat=k) for k in (1, 2, 3))))
    ]
    output_dir = write_csv(
        create_inline_table(spark, values, "n int, text string"), str(tmp_path), "texts"
    )
    assert (
        collect_sorted_tuples(
            read_csv(
                spark, output_dir, "n int, text string", trim=False, line_breaks=True
            )
        )
        == values
    )


def test_overwrite_replaces_only_target_dir_and_preserves_sort_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (tmp_path / "notes.txt").write_text("keep me")
    write_csv(spark.range(500), str(tmp_path), "ids")
    output_dir = write_csv(spark.range(99, -1, -1), str(tmp_path), "ids", ["id"])
    lines = [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]
    assert lines == [str(n) for n in range(100)]
    assert (tmp_path / "notes.txt").exists()


def test_large_export_is_split_into_sorted_part_files_with_headers(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    output_dir = write_csv(
        spark.range(599_999, -1, -1, 1), str(tmp_path), "ids", ["id"]
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]
    assert all(header == "id" and len(lines) <= 250_000 for header, *lines in parts)
    assert [int(line) for _, *lines in parts for line in lines] == list(range(600_000))


def test_multiline_csv_written_by_one_task_is_read_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1mb"})
    input_df = spark.range(600_000, numPartitions=1).withColumn(
        "text", F.lit("two\nlines")
    )
    result_df = read_csv(
        spark, write_csv(input_df, str(tmp_path), "texts"), line_breaks=True
    )
    assert result_df.dtypes == [("id", "int"), ("text", "string")]
    partition_counts_df = result_df.groupBy(F.spark_partition_id(), "text").count()
    assert collect_sorted_tuples(partition_counts_df, "text", "count") == [
        ("two\nlines", n_rows) for n_rows in (100_000, 250_000, 250_000)
    ]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("value,key\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_observation_columns_are_resolved_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "release.csv"
    csv_path.write_text(
        'Data_Value,Other,Measure,LocationName,StateDesc\n7.5,x,"A, b", Ashby ,North\nNA,y,C,Elm,North\n'
    )
    assert collect_sorted_tuples(
        read_observation_csv(spark, str(csv_path), trim=True)
    ) == [("North", "Ashby", "A, b", 7.5), ("North", "Elm", "C", None)]
    csv_path.write_text("Measure,StateDesc\n")
    with pytest.raises(SchemaMismatchError, match="place_name, data_value"):
        read_observation_csv(spark, str(csv_path))


@pytest.mark.parametrize(
    "line", ("N,A,M,12,5", "N,A,M", "N,A,M,14.2%", "N,A,M,1d", 'N,"A\nB",M,1')
)
def test_malformed_observation_line_raises(spark, tmp_path, line):
    (tmp_path / "release.csv").write_text(
        f"StateDesc,LocationName,Measure,Data_Value\n{line}\n"
    )
    values_df = read_observation_csv(spark, str(tmp_path / "release.csv")).select(
        "data_value"
    )
    with pytest.raises(Exception, match="release.csv"):
        values_df.collect()


def test_csv_and_table_sources_produce_same_benchmarks(spark, tmp_path):
    value_by_place = {"Ashby": 10.0, "Ashby ": 30.0, "Upper\nAshby": 14.0}
    lines = [
        ["North", place, "Pressure", str(value)]
        for place, value in value_by_place.items()
    ]
    header = ["StateDesc", "LocationName", "Measure", "Data_Value"]
    (tmp_path / "release.csv").write_bytes(
        build_csv_text([header, *lines], line_end="\r\n").encode()
    )
    table_df = table(
        spark,
        "place_observations",
        [{"place_name": place, "data_value": x} for place, x in value_by_place.items()],
    )
    catalog_df = table(spark, "measure_catalog", [{}])
    area = Area("North", ["Ashby", "Upper\nAshby"])
    for observations_df in (
        table_df,
        read_observation_csv(spark, str(tmp_path), line_breaks=True),
    ):
        assert collect_sorted_tuples(
            area_table(observations_df, catalog_df, area), "local_avg", "state_avg"
        ) == [(12, 18)]


def test_invalid_partition_paths_are_rejected_and_empty_download_supersedes_previous(
    spark, tmp_path
):
    valid_export = {
        "file_text": build_export_text(("Under 18 years", "40", "10", "25%"))
    }
    exports = [
        valid_export,
        valid_export | {"county_id": 2},
        {"county_id": 2, "downloaded_at": at(1)},
    ]
    exports.append(valid_export | {"report_kind": "Poverty"})
    write_export_folder(tmp_path, table(spark, "report_files", exports).collect())
    for invalid_path in (
        "county_id=2/stray.csv",
        "county_id=3/survey_year=2O23/report_kind=poverty/a.csv",
    ):
        (tmp_path / invalid_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / invalid_path).write_text("a,b")
    files = raw_files.read_export_folder(spark, str(tmp_path), KINDS)
    assert collect_sorted_tuples(
        band_profile(files.placed), "county_id", "poverty_count"
    ) == [(1, 10)]
    assert collect_sorted_tuples(files.unplaced, "reason") == [
        ("bad_report_kind",),
        ("bad_survey_year",),
        ("no_survey_year",),
    ]


def test_export_folder_and_table_produce_same_profile(spark, awkward_dir, tmp_path):
    exports_df = Tables(spark, awkward_dir).exports
    write_export_folder(tmp_path, exports_df.collect())
    files = raw_files.read_export_folder(spark, str(tmp_path), KINDS)
    assert_same_rows(band_profile(files.placed), band_profile(exports_df))


def test_unpartitioned_files_are_valid_deliveries_but_invalid_exports(spark, tmp_path):
    for name in ("a (1).csv", "b.CSV"):
        (tmp_path / name).write_text(
            "Year,StateDesc,LocationName,Measure,Value_Type,Data_Value\n2024,N,A,M,Crude,1.5"
        )
    lines = delivery_lines(
        raw_files.read_delivery_folder(spark, str(tmp_path)).placed
    ).collect()
    assert [(line.verdict, line.data_value) for line in lines] == [("ok", 1.5)] * 2
    assert lines[0].delivery_id != lines[1].delivery_id
    export_files = raw_files.read_export_folder(spark, str(tmp_path), KINDS)
    assert (
        collect_sorted_tuples(export_files.unplaced, "reason")
        == [("no_county_id",)] * 2
    )


def test_empty_file_listing_preserves_mtimes_and_special_characters_in_names(
    spark, tmp_path
):
    names = [
        "plain.csv",
        "a b+c%20;é; length=0;.CSV",
        *(f"{number}.csv" for number in range(40)),
    ]
    for minute, name in enumerate([*names, "ignored.txt"]):
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (at(minute).replace(tzinfo=UTC).timestamp(),) * 2)
    (tmp_path / "full; isDirectory=false; length=0;.csv").write_text("x")
    empty_files_df = raw_files.read_delivery_folder(spark, str(tmp_path)).placed.filter(
        "file_text = ''"
    )
    assert collect_sorted_tuples(empty_files_df, "delivered_at", "file_name") == [
        (at(minute), name) for minute, name in enumerate(names)
    ]
