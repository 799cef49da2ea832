"""Test report export processing against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from caregauge.jobs.publish import publish_band_profile
from caregauge.plans import charts, discovery, exports
from caregauge.plans.bands import extract_recipe_bands, reconcile_totals
from caregauge.plans.headlines import find_subgroup_disparities
from caregauge.plans.profile import PROFILE_SCHEMA, band_profile
from caregauge.plans.recipes import POVERTY, PRIVATE, RECIPES
from caregauge.sources.tables import Tables, create_inline_table
from tests.builders import (
    INDENT,
    at,
    build_csv_text,
    build_export_header,
    build_export_line,
    build_export_text,
    table,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted_tuples


def files(spark, *rows: dict):
    return table(spark, "report_files", rows)


def test_aggregates_section_rows_into_bands(spark):
    text = build_export_text(
        ("Under 19", "4,000", "999", "25.0%"),
        ("SECTION B",),
        ("Employed (19-64 years)", "5,000", "4,000", "80.0%"),
        ("Under 6", "1,000", "100", "10.00%"),
        ("6 to 18 years", "3,000", "1,500", "50.00%"),
        ("19 to 25 years", "(X)", "200", "20.0%"),
        ("26 to 34 years", "2,000", "800", "40.0%"),
        ("35 to 44 years", "0", "(X)", "-"),
        ("SECTION C",),
        ("75 years and over", "500", "450", "90.0%"),
    )
    bands_df = extract_recipe_bands(
        files(spark, {"report_kind": "private", "file_text": text}),
        replace(PRIVATE, heading="SECTION B"),
    )
    assert collect_sorted_tuples(bands_df.drop("file_id")) == [
        ("18 and under", 1000, 1600, 30),
        ("19-34", 2000, 1000, 30),
        ("35-64", 0, 0, None),
        ("65+", 500, 450, 90),
    ]


def test_row_window_counts_headings_but_not_sentinel_rows(spark):
    text = build_export_text(
        ("Under 18 years", "1", "1", "(X)"),
        ("Under 18 years", "**", "**", "**"),
        ("Under 18 years", "3", "3", "3%"),
        *[("HEADING",)] * 13,
        ("35 to 64 years", "16", "16", "16%"),
        ("65 years and over", "17", "17", "17%"),
    )
    bands_df = extract_recipe_bands(files(spark, {"file_text": text}), POVERTY)
    assert collect_sorted_tuples(bands_df.drop("file_id")) == [
        ("18 and under", None, None, None, 4),
        ("35-64", 16, 16, 16, 19),
    ]


def test_newer_invalid_download_supersedes_valid_download(spark):
    profile_df = band_profile(
        files(
            spark,
            {"file_text": None, "downloaded_at": at(1)},
            {
                "file_text": build_export_text(
                    ("Under 18 years", "70", "7", "10%"),
                    ("65 years and over", "9", "9", "9%"),
                )
            },
            {
                "report_kind": "private",
                "file_text": build_export_text(
                    (PRIVATE.heading,), ("Under 6", "40", "20", "50%")
                ),
            },
        )
    )
    assert collect_sorted_tuples(
        profile_df, "band", "total_pop", "poverty_count", "private_count"
    ) == [("18 and under", 40, None, 20)]


def test_recipe_supports_custom_bands(spark):
    adults_recipe = replace(POVERTY, rules={"Adults": r"\d+ and over"})
    valid_export = {"file_text": build_export_text(("18 and over", "70", "7", "10%"))}
    profile_df = band_profile(
        files(
            spark,
            valid_export,
            valid_export | {"county_id": 2},
            {"county_id": 2, "file_text": ""},
        ),
        [adults_recipe],
    )
    assert collect_sorted_tuples(
        profile_df, "county_id", "band", "band_rank", "poverty_count"
    ) == [(1, "Adults", None, 7)]


def test_new_recipe_kind_adds_columns_to_published_profile(spark, tmp_path):
    export_df = files(
        spark,
        {
            "report_kind": "disabled",
            "file_text": build_export_text(("Under 18 years", "70", "7", "10%")),
        },
    )
    published_df = publish_band_profile(
        export_df, str(tmp_path), [*RECIPES, replace(POVERTY, kind="disabled")]
    )
    assert collect_sorted_tuples(
        published_df, "total_pop", "poverty_count", "disabled_count", "disabled_percent"
    ) == [(70, None, 7, 10)]


def test_unescapes_doubled_quotes_only_in_quoted_fields(spark):
    export_df = files(spark, {"file_text": 'head\ntotal\na""b,"c""d"\n"a""b",c""d'})
    assert collect_sorted_tuples(
        exports.scan_exports(export_df), "label", "total_text"
    ) == [('a""b', 'c"d'), ('a"b', 'c""d')]


def test_county_profile_is_independent_of_other_counties(spark, awkward_dir):
    exports_df = Tables(spark, awkward_dir).exports
    county_filter = F.col("county_id") == 2
    expected = [
        tuple(row)
        for row in band_profile(exports_df.repartition(5)).collect()
        if row.county_id == 2
    ]
    assert collect_sorted_tuples(
        band_profile(exports_df.filter(county_filter))
    ) == sorted(expected, key=lambda row: row[:3])


def test_skipped_line_count_is_configurable(spark):
    export_df = files(spark, {"file_text": build_export_text(("Men", "1", "2", "3%"))})
    assert collect_sorted_tuples(
        exports.scan_exports(export_df, skip=1), "line_no", "label"
    ) == [(2, "Everyone"), (3, "Men")]


def test_outline_resolves_parent_across_skipped_indent_levels(spark):
    depths = {"a": 1, "b": 4, "c": 2, "d": 3, "e": 0}
    text = build_export_text(
        *((depth * INDENT + label,) for label, depth in depths.items())
    )
    outline_df = exports.outline(files(spark, {"file_text": text}))
    assert collect_sorted_tuples(
        outline_df, "line_no", "parent_line", "label_path", "is_leaf"
    ) == [
        (3, None, "a", False),
        (4, 3, "a > b", True),
        (5, 3, "a > c", False),
        (6, 5, "a > c > d", True),
        (7, None, "e", True),
    ]


def test_outline_handles_large_export(spark):
    text = build_export_text(
        ("top",), *[(INDENT + "middle",), (2 * INDENT + "leaf",)] * 50_000
    )
    path_counts_df = (
        exports.outline(files(spark, {"file_text": text})).groupBy("label_path").count()
    )
    assert collect_sorted_tuples(path_counts_df) == [
        ("top", 1),
        ("top > middle", 50_000),
        ("top > middle > leaf", 50_000),
    ]


def test_disparity_must_exceed_margin_of_error_in_column_declared_in_header(spark):
    lines = [
        build_export_line("All", "1", "1", "20.1%", margin="±0.3"),
        build_export_line("On the limit", "1", "1", "20.6%", margin="±0.4"),
        build_export_line("Beyond it", "1", "1", "20.61%", margin="±0.4"),
    ]
    texts = (
        build_csv_text([build_export_header(*groups), *lines])
        for groups in (("All", "Poor", "Share"), ("All", "Poor"))
    )
    disparities_df = find_subgroup_disparities(
        files(
            spark,
            *({"county_id": n, "file_text": text} for n, text in enumerate(texts)),
        )
    )
    assert collect_sorted_tuples(
        disparities_df, "file_id", "label_path", "direction"
    ) == [(1, "Beyond it", "higher")]


def test_chart_series_are_selectable_and_unknown_bands_become_null(spark):
    profile_df = create_inline_table(
        spark,
        [(1, 2023, "Infants", 9, 9.0, 1902.0, 50.85, *[None] * 6)],
        PROFILE_SCHEMA,
    )
    assert collect_sorted_tuples(
        charts.chart_series(profile_df, ["Poverty Rate", "Uninsured"]),
        "band",
        "band_rank",
        "hover_text",
    ) == [
        (None, None, "Poverty Rate: 50.9 %\nCount (individuals): 1902"),
        (None, None, "Uninsured: NA %<br>Count: NA"),
    ]
    with pytest.raises(ValueError, match="Dental"):
        charts.chart_series(profile_df, ["Dental"])


def test_discovered_recipe_parses_new_layout(spark):
    age_labels = {
        "Under 6": "under 6",
        "6 to 18": "6–18",
        "19 to 25": "Ages 19-25",
        "35 to 44": "35 through 44",
        "75 and over": "75+",
    }
    counts = [str(10 * n) for n in range(1, 6)]
    standard_csv = build_export_text(
        (PRIVATE.heading,),
        *(
            (f"{age} years", "100", count, f"{count}%")
            for age, count in zip(age_labels, counts)
        ),
        total=("500", "150", "30.0%"),
    )
    # Same values with a different heading, column order and labels, preceded by an unrelated section and a subtotal.
    new_layout_csv = build_csv_text(
        [
            build_export_header(
                "Unconcerned",
                "Share unconcerned",
                "Percent affected",
                "Number affected",
                "Residents",
            ),
            build_export_line("All", "350", "70.0%", "30.0%", "150", "500"),
            build_export_line("THROUGH WORK"),
            build_export_line("Under 6", "99", "99%", "1%", "1", "100"),
            build_export_line("Private cover (any)"),
            build_export_line("Under 19", "170", "85%", "15%", "30", "200"),
            *(
                build_export_line(INDENT + age, "1", "1%", f"{n}%", n, "100")
                for age, n in zip(age_labels.values(), counts)
            ),
            build_export_line("STUDENTS"),
            build_export_line("Ages 19-25", "1", "1%", "5%", "5", "100"),
        ]
    )
    exports_df = files(
        spark,
        *(
            {"report_kind": "private", "file_text": text}
            for text in (standard_csv, new_layout_csv, new_layout_csv, None)
        ),
    )
    proposal = discovery.propose_recipes(exports_df).collect()
    assert {(row.example_file_id, row.n_files, row.coverage) for row in proposal} == {
        (2, 2, 1)
    }
    assert {(row.present_coverage, row.finding) for row in proposal} == {(0, "repairs")}
    recipe = discovery.proposal_to_recipe(proposal)
    assert recipe.heading == "Private cover (any)"
    assert (recipe.total_field, recipe.count_field, recipe.percent_field) == (10, 8, 6)
    assert {row.n_confirmed for row in proposal} == {1}
    two_counties_df = exports_df.filter("file_id < 3").withColumn(
        "county_id", F.col("file_id")
    )
    youngest_band_df = band_profile(two_counties_df, [*RECIPES, recipe]).filter(
        "band_rank = 1"
    )
    assert collect_sorted_tuples(youngest_band_df, "county_id", "private_count") == [
        (1, 30),
        (2, 30),
    ]
    assert_same_rows(
        extract_recipe_bands(exports_df.filter("file_id = 2"), recipe).drop("file_id"),
        extract_recipe_bands(exports_df.filter("file_id = 1"), PRIVATE).drop("file_id"),
    )


def test_discovery_on_realistic_exports(spark):
    exports_df = Tables(spark, get_data_dir("sf0.01")).exports
    proposals = discovery.propose_recipes(exports_df).collect()
    expected_fields = {
        recipe.kind: (recipe.total_field, recipe.count_field, recipe.percent_field)
        for recipe in RECIPES
    }
    matches = [
        (row.total_field, row.count_field, row.percent_field)
        == expected_fields[row.report_kind]
        for row in proposals
    ]
    assert sum(matches) >= 0.95 * len(matches)

    repaired_file_ids = sorted(
        {row.example_file_id for row in proposals if row.coverage == 1}
    )
    assert repaired_file_ids
    for file_id in repaired_file_ids:
        recipe = discovery.proposal_to_recipe(
            [row for row in proposals if row.example_file_id == file_id]
        )
        assert (
            reconcile_totals(exports_df.filter(F.col("file_id") == file_id), [recipe])
            .first()
            .finding
            == "equal"
        )
