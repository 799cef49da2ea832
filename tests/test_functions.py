import csv
import math
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from caregauge.functions import (
    aggregates,
    csv_text,
    goals,
    labels,
    numbers,
    row_windows,
)
from caregauge.functions.ages import NO_UPPER_AGE, age_span
from caregauge.sources.tables import create_inline_table
from tests import builders
from tests.support import evaluate_expression


def check(spark, function, cases: dict, schema: str = "x string") -> None:
    columns = [F.col(column.split()[0]) for column in schema.split(", ")]
    assert (
        dict(zip(cases, evaluate_expression(spark, function(*columns), cases, schema)))
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_inputs = (
        "45%",
        "1,200",
        "NaN",
        "Inf",
        "1d",
        "0x1A",
        "1e999",
        "1_0",
        "４２",
        "\t7",
        "7\n",
        ".",
        "",
        None,
    )
    check(
        spark,
        numbers.parse_number,
        {"+7": 7, ".5": 0.5, "12.": 12, " -1E1 ": -10} | dict.fromkeys(invalid_inputs),
    )


def test_parse_formatted_number_strips_commas_and_one_percent_sign(spark):
    invalid_inputs = ("(X)", "-", "**", "±9", "5%%", "250+")
    check(
        spark,
        numbers.parse_formatted_number,
        {"1,234": 1234, "12.50%": 12.5, "1e3": 1000} | dict.fromkeys(invalid_inputs),
    )
    check(
        spark,
        numbers.parse_margin,
        {"±1,207": 1207, "4.0": 4, "±±4": None, "4±": None, "±": None},
    )


def test_round_nearest_uses_exact_double_value_with_ties_to_even(spark):
    cases = {
        0.15: 0.1,
        0.25: 0.2,
        0.35: 0.3,
        0.45: 0.4,
        0.65: 0.7,
        50.85: 50.9,
        -0.25: -0.2,
        1e30: 1e30,
        None: None,
    }
    check(spark, numbers.round_nearest, cases, "x double")
    check(
        spark,
        lambda x: numbers.round_nearest(x, 0),
        {0.5: 0, 1.5: 2, -2.5: -2},
        "x double",
    )


def test_print_number_uses_plain_decimal_notation(spark):
    cases = {
        97.0: "97",
        -0.0: "0",
        0.1: "0.1",
        12345678.5: "12345678.5",
        1e-5: "0.00001",
        1e21: "1" + "0" * 21,
        None: "NA",
    }
    check(spark, numbers.print_number, cases, "x double")


@pytest.mark.parametrize("partitions", (1, 7))
def test_exact_mean_equals_decimal_sum_divided_by_count(spark, partitions):
    rng = Random(1)
    texts = [f"{rng.uniform(-1, 100):.2f}" for _ in range(5000)]
    df = create_inline_table(
        spark, [(float(text),) for text in texts] + [(None,)], "x double"
    ).repartition(partitions)
    assert df.agg(aggregates.exact_mean(F.col("x"))).first()[0] == float(
        sum(map(Decimal, texts))
    ) / len(texts)


def test_exact_mean_handles_decimal_overflow(spark):
    df = create_inline_table(spark, [(1e300,), (3e300,)], "x double")
    assert df.agg(aggregates.exact_mean(F.col("x"))).first()[0] == 2e300


def test_aggregates_handle_all_null_group(spark):
    x = F.col("x")
    results = create_inline_table(spark, [(None,)], "x double").agg(
        aggregates.sum_or_zero(x),
        aggregates.exact_mean(x),
        aggregates.first_non_null(x, F.lit(1)),
        aggregates.weighted_mean(x, F.lit(1)),
    )
    assert tuple(results.first()) == (0, None, None, None)


def test_gap_status_uses_unrounded_gap(spark):
    cases = {
        (10.0, 11.0): "success",
        (5.0, 0.0): "success",
        (5.04, 0.0): "warning",
        (15.0, 0.0): "warning",
        (15.04, 0.0): "danger",
        (None, None): "gray",
        (None, 1.0): None,
    }
    check(spark, goals.gap_status, cases, "target double, progress double")


def test_thresholds_must_be_in_order():
    with pytest.raises(ValueError, match="exceeds"):
        goals.Thresholds(success=20, warning=10)


def test_percent_of_target_and_gap_label(spark):
    cases = {(20.0, 30.0): 150, (0.0, 5.0): None, (8.0, 1.0): 12, (None, 1.0): None}
    check(spark, goals.percent_of_target, cases, "target double, progress double")
    check(
        spark,
        goals.gap_label,
        {12.0: "12%", -0.04: "0%", -3.44: "-3.4%", None: "NA%"},
        "x double",
    )
    (rounded_percent,) = evaluate_expression(
        spark, goals.percent_of_target(F.lit(100.0), F.col("x")), [-0.1], "x double"
    )
    assert math.copysign(1, rounded_percent) == 1


@pytest.mark.parametrize("quote_all", (False, True))
def test_cell_parsing_matches_stdlib_csv_reader(spark, quote_all):
    rng = Random(2)
    tokens = ("", "a", ",", '"', " ", "\t", "NA", builders.INDENT, "\\", "é")
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(800)
    ]
    lines = builders.build_csv_text(
        [*rows, ['"' * 20_000, "x" * 100_000]], quote_all
    ).splitlines()
    expected = [
        [None if (text := field.strip(" \t")) in ("", "NA") else text for field in row]
        for row in csv.reader(lines)
    ]
    assert (
        evaluate_expression(
            spark,
            F.transform(csv_text.split_fields(F.col("x")), csv_text.as_cell),
            lines,
        )
        == expected
    )
    assert evaluate_expression(spark, csv_text.first_cell(F.col("x")), lines) == [
        row[0] for row in expected
    ]


def test_physical_line_numbers_are_preserved(spark):
    text = f"{csv_text.BYTE_ORDER_MARK}head\r\n\r\nthird\nfourth\r\n"
    check(
        spark,
        lambda x: csv_text.numbered_lines(x, 0),
        {text: [(1, "head"), (3, "third"), (4, "fourth")], "": []},
    )
    check(
        spark,
        lambda x: csv_text.numbered_lines(x, 3),
        {text: [(4, "fourth")], None: None},
    )
    check(
        spark,
        lambda x: csv_text.line_at(x, 2),
        {"a\r\nb\r\nc": "b", "a\nb": "b", "a": None},
    )


def test_returns_all_rows_after_first_marker(spark):
    def get_text_after_marker(text):
        return F.array_join(
            row_windows.rows_after_marker(F.split(text, " "), lambda row: row == "M"),
            " ",
        )

    check(spark, get_text_after_marker, {"a M b M c": "b M c", "a b": "", "a M": ""})


def test_band_by_rules_uses_first_matching_rule(spark):
    rules = {"young": "Under 6|6 to 18", "old": r"7\d\b"}
    cases = {
        "Under 6 or 75": "young",
        "175 percent": "old",
        "under 6": None,
        None: None,
    }
    check(spark, lambda label: labels.band_by_rules(label, rules), cases)


def test_null_safe_not_in_is_true_for_null(spark):
    check(
        spark,
        lambda x: labels.null_safe_not_in(x, ("-", "(X)")),
        {"-": False, "(X)": False, "5%": True, None: True},
    )


def test_age_spans(spark):
    cases = {
        "under 6": (0, 5),
        "19–25 years": (19, 25),
        "Ages 26 to 34": (26, 34),
        "75 years and older": (75, NO_UPPER_AGE),
        "65+": (65, NO_UPPER_AGE),
        "Employed (19-64 years)": None,
        "Plan 75 members": None,
    }
    check(spark, age_span, cases)
