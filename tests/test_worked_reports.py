"""Test the report queries on synthetic exports against hand-calculated results."""

import pytest

from caregauge.plans.recipes import PUBLIC
from caregauge.queries.reports import band_reliability, portal_bands
from tests.builders import (
    INDENT,
    at,
    build_csv_text,
    build_export_header,
    build_export_line,
    build_export_text,
    write_tables,
)
from tests.support import assert_query_rows, get_data_dir

YOUNG = "18 and under"
ADULT = "19-34"
MIDDLE = "35-64"
OLD = "65+"


def poverty(total: int, *percents: int) -> str:
    age_labels = (
        "Under 18 years",
        "18 to 34 years",
        "35 to 64 years",
        "65 years and over",
    )
    rows = [
        (label, f"{total}", f"{total * percent // 100}", f"{percent}%")
        for label, percent in zip(age_labels, percents)
    ]
    return build_export_text(*rows)


PUBLIC_COVERAGE_CSV = build_export_text(
    ("Under 6", "9", "9", "9%"),
    (PUBLIC.heading,),
    (INDENT + "Under 6", "-", "10", "20%"),
    (INDENT + "6 to 18 years", "1,000", "300", "30%"),
    ("19 to 64 years", "500", "50", "10%"),
    ("75+", "5", "5", "100%"),
    ("COVERAGE ALONE",),
    ("75 years and over", "80", "(X)", "-"),
    total=("2,000", "600", "30.0%"),
)
UNINSURED_CSV = build_csv_text(
    [
        build_export_header(
            "All", "Insured", "Share insured", "Uninsured", "Share uninsured"
        ),
        build_export_line("Everyone", "3,000", "2,700", "90%", "300", "10%"),
        build_export_line(
            "Under 6 years", "100", "90", "90%", "10", "10%", margin="±3"
        ),
        build_export_line(
            "6 to 18 years", "300", "210", "70%", "90", "30%", margin="±4"
        ),
        build_export_line("Under 19 years", "400", "300", "75%", "100", "25%"),
        *[["NOTE"]] * 26,
        build_export_line("65 to 74 years", "50", "49", "98%", "1", "2%"),
        build_export_line("75 years and older", "50", "0", "0%", "50", "100%"),
    ]
)
EXPORTS = [
    {"file_text": poverty(100, 40, 20, 10, 10)},
    {"file_text": poverty(100, 30), "survey_year": 2021},
    {"file_text": poverty(300, 20), "county_id": 2},
    {"file_text": PUBLIC_COVERAGE_CSV, "report_kind": "public"},
    {"file_text": UNINSURED_CSV, "report_kind": "uninsured"},
    {"file_text": poverty(100, 1), "report_kind": "private"},
    {"file_text": None, "downloaded_at": at(-1)},
]

# Test cases: (query name, row filter, selected columns, expected rows).
EXAMPLES = [
    (
        "public_bands",
        "",
        "band band_total band_count band_percent",
        [(YOUNG, 1000, 310, 25), (OLD, 80, 0, None)],
    ),
    (
        "uninsured_bands",
        "",
        "band band_total band_count band_percent",
        [(YOUNG, 100, 100, 20), (OLD, 50, 1, 2)],
    ),
    (
        "report_validation",
        "file_id > 2",
        "",
        [
            (3, True, 1, 0, None, "wrong_geography"),
            (4, True, 8, 0, 4, "ok"),
            (5, True, 31, 26, None, "ragged"),
            (6, True, 1, 0, None, "no_section"),
            (7, False, 0, 0, None, "empty"),
        ],
    ),
    (
        "report_cells",
        "file_id = 4 AND line_no IN (4, 5)",
        "pair_no column_group label estimate margin sentinel",
        [
            (1, "Everyone", "Under 6", None, 1, "-"),
            (2, "Affected", "Under 6", 10, 1, None),
            (3, "Share affected", "Under 6", 20, 1, None),
        ],
    ),
    (
        "pooled_band_rates",
        "",
        "",
        [
            (4, YOUNG, "public", 1, 1000, 300, 30, 1, 25),
            (4, OLD, "public", 0, 0, 0, None, None, None),
            (5, YOUNG, "uninsured", 2, 400, 100, 25, 5, 20),
            (5, OLD, "uninsured", 1, 50, 1, 2, 1, 2),
        ],
    ),
    (
        "band_reliability",
        "report_kind = 'uninsured'",
        "band variation reliability",
        [(YOUNG, 5 / 1.645 / 100, "high"), (OLD, 1 / 1.645, "low")],
    ),
    (
        "band_rule_audit",
        "report_kind = 'public' AND caption IN ('Under 6', '75+', '19 to 64 years')",
        "caption band n_lines n_files n_used",
        [
            ("19 to 64 years", None, 1, 1, 0),
            ("75+", OLD, 1, 1, 0),
            ("Under 6", YOUNG, 2, 1, 1),
        ],
    ),
    (
        "state_band_profile",
        f"survey_year = 2023 AND band = '{YOUNG}'",
        "state_name n_counties total_pop poverty_count poverty_percent private_count private_percent public_percent",
        [(state, 2, 400, 100, 25, 0, None, 25) for state in (None, "North")],
    ),
    (
        "age_standardized_rates",
        "",
        "",
        [(1, 2023, "poverty", (400 * 40 + 100 * 20 + 100 * 10 + 100 * 10) / 700)],
    ),
    ("band_year_change", "", "", [(1, YOUNG, "poverty", 2023, 2021, 40, 30, 10, 10)]),
    (
        "age_takeaways",
        "",
        "",
        [
            (1, 2023, "poverty", 4, YOUNG, 40, MIDDLE, 10, 4),
            (1, 2023, "uninsured", 2, YOUNG, 20, OLD, 2, 10),
        ],
    ),
    (
        "county_headline_rates",
        "county_id = 1",
        "",
        [(1, 2021, 1000, 20, None, None, None), (1, 2023, 1000, 20, 20, 30, 10)],
    ),
    (
        "select_rename",
        "line_no = 3 AND file_id > 2",
        "report_kind group_label band_total band_count band_percent",
        [
            ("poverty", "Under 18 years", "300", "60", "20%"),
            ("private", "Under 18 years", "100", "1", "1%"),
            ("public", "Under 6", "9", "9", "9%"),
            ("uninsured", "Under 6 years", "100", "10", "10%"),
        ],
    ),
    ("head_rows", "line_no > 30", "", [(5, 31, "NOTE"), (5, 32, "65 to 74 years")]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        report_files=EXPORTS,
        counties=[{}, {"county_name": "Elm"}],
    )


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0])
def test_query_returns_expected_rows(spark, folder, example):
    assert_query_rows(spark, folder, *example)


def test_suppressed_poverty_rows_are_dropped_before_16_row_limit(spark, tmp_path):
    csv_text = build_export_text(
        ("Suppressed", "1", "-", "-"),
        *[("HEADING",)] * 15,
        ("Last", "1", "1", "1%"),
        ("Beyond",),
    )
    folder = write_tables(tmp_path, report_files=[{"file_text": csv_text}])
    assert_query_rows(
        spark, folder, "head_rows", "label <> 'HEADING'", "", [(1, 19, "Last")]
    )


def test_downloads_are_classified_by_file_name_and_header_only(spark, tmp_path):
    csv_text = poverty(100, 40, 20)
    file_name = "copy of survey1999.povertyX survey2000.public.csv"
    downloads = [
        {
            "file_name": file_name,
            "file_text": csv_text,
            "county_id": 9,
            "report_kind": "public",
        },
        {"file_name": file_name, "file_text": csv_text, "downloaded_at": at(-1)},
        {"file_name": "Survey1999.poverty.csv", "file_text": csv_text},
        {
            "file_name": file_name,
            "file_text": "Gateway timeout",
            "downloaded_at": at(1),
        },
        {"file_name": file_name, "file_text": csv_text.replace("Ash County", "Twin")},
    ]
    folder = write_tables(
        tmp_path, report_files=downloads, counties=[{}, *[{"county_name": "Twin"}] * 2]
    )
    expected = [
        (1, 1, 1999, "poverty", "current", 2),
        (2, 1, 1999, "poverty", "superseded", 0),
        (3, 1, None, None, "bad_name", 0),
        (4, None, 1999, "poverty", "no_header", 0),
        (5, None, 1999, "poverty", "unknown_county", 0),
    ]
    assert_query_rows(spark, folder, "download_intake", "", "", expected)


def test_portal_export_layout_is_inferred_from_numeric_relationships(spark, tmp_path):
    lines = [
        ["Row", *(f"Ash County, North!!V{code}!!Value" for code in range(5))],
        ["Residents", "800", "80.0", "20.0", "1000", "200"],
        ["Women, by age", "", "", "", "", ""],
        ["<18 yrs", "1", "1", "1", "150", "70"],
        ["Everyone", "", "", "", "", ""],
        ["AGED 5 OR LESS", "1", "1", "1", "100", "10"],
        *[["6 to <18 yrs", "1", "1", "1", "200", "80"]] * 2,
        ["6 to 18 hours", "1", "1", "1", "999", "999"],
        ["Ages 18–34", "1", "1", "1", "250", "50"],
        ["18 through 24", "1", "1", "1", "100", "20"],
        ["35-64", "1", "1", "1", "350", "35"],
        [">=65 yrs", "1", "1", "1", "100", "25"],
    ]
    exports = [
        {"file_text": build_csv_text(lines)},
        {"file_text": build_csv_text(lines[:9] + lines[10:11]), "county_id": 2},
        {},
    ]
    folder = write_tables(
        tmp_path,
        portal_exports=exports,
        report_files=[{"file_text": build_export_text()}],
    )
    all_bands = [
        (YOUNG, 300, 90, 30),
        (ADULT, 250, 50, 20),
        (MIDDLE, 350, 35, 10),
        (OLD, 100, 25, 25),
    ]
    expected = [*((1, *band, True) for band in all_bands), (2, *all_bands[0], False)]
    columns = "file_id band band_total band_count band_percent adds_up"
    assert_query_rows(spark, folder, "portal_bands", "", columns, expected)


def test_portal_export_counts_match_standard_reports(spark):
    portal_rows = portal_bands(spark, get_data_dir("sf0.01")).collect()
    standard_counts = {
        row[:4]: row.band_count
        for row in band_reliability(spark, get_data_dir("sf0.01")).collect()
    }
    matches = [
        row.band_count == standard_counts[row[1:5]]
        for row in portal_rows
        if row.adds_up and row[1:5] in standard_counts
    ]
    n_files = spark.read.parquet(
        f"{get_data_dir('sf0.01')}/portal_exports.parquet"
    ).count()
    assert len({row.file_id for row in portal_rows if row.adds_up}) >= 0.8 * n_files
    assert sum(matches) >= 0.9 * len(matches) > 0
