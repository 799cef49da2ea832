"""Extract all-age rates from each export's total line, and find subgroups that differ significantly from them."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.csv_text import cell, split_fields
from caregauge.functions.numbers import is_percent, parse_formatted_number, parse_margin
from caregauge.operators.columns import with_pushdown_barrier
from caregauge.operators.picks import last_per_key
from caregauge.plans.exports import (
    DOWNLOAD_ORDER,
    REPORT_KEY,
    TOTAL_LINE_NO,
    get_latest_files,
    line_fields,
    filter_by_recipe_kinds,
    outline,
)
from caregauge.plans.recipes import (
    KINDS,
    POVERTY,
    RECIPES,
    UNINSURED,
    Recipe,
    recipe_lookup,
)

_BORDERLINE_TOLERANCE = 1e-3


def headline_rates(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Return ``population`` and one ``<kind>_percent`` per recipe for each county and year, from the latest exports."""
    fields = F.col("fields")
    kinds = [recipe.kind for recipe in recipes]
    totals = exports.withColumn("fields", line_fields(TOTAL_LINE_NO)).select(
        *REPORT_KEY,
        F.struct(
            *DOWNLOAD_ORDER,
            parse_formatted_number(
                cell(fields, recipe_lookup(recipes, lambda recipe: recipe.total_field))
            ).alias("total"),
            _rate(fields, recipes).alias("percent"),
        ).alias("download"),
    )
    latest_totals = totals.groupBy("county_id", "survey_year").agg(
        *(
            F.max(F.when(F.col("report_kind") == kind, F.col("download"))).alias(kind)
            for kind in kinds
        )
    )
    return latest_totals.select(
        "county_id",
        "survey_year",
        F.coalesce(*(f"{kind}.total" for kind in kinds)).alias("population"),
        *(F.col(f"{kind}.percent").alias(f"{kind}_percent") for kind in kinds),
    )


def get_latest_rates(exports: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return each county's headline rates for the latest year in which all ``kinds`` have valid percentages."""
    percent_columns = [f"{kind}_percent" for kind in kinds]
    recipes = [recipe for recipe in RECIPES if recipe.kind in kinds]
    rates = headline_rates(filter_by_recipe_kinds(exports, recipes), recipes)
    valid_rates = rates.filter(
        reduce(operator.and_, (is_percent(F.col(name)) for name in percent_columns))
    )
    return last_per_key(
        valid_rates.select("county_id", "survey_year", *percent_columns),
        ["county_id"],
        ["survey_year"],
    )


def find_subgroup_disparities(
    exports: DataFrame, recipes: Sequence[Recipe] = (POVERTY, UNINSURED)
) -> DataFrame:
    """Find lines in the latest exports whose rate differs from the overall rate beyond the combined margin of error."""
    fields = F.col("fields")
    exports = filter_by_recipe_kinds(exports, recipes)
    has_rate_column = F.size(line_fields(1)) >= recipe_lookup(
        recipes, lambda recipe: recipe.percent_field
    )
    with_overall = exports.withColumn("fields", line_fields(TOTAL_LINE_NO)).select(
        "file_id",
        *REPORT_KEY,
        "file_text",
        F.when(has_rate_column, _rate(fields, recipes)).alias("overall_percent"),
        _rate_margin(fields, recipes).alias("overall_margin"),
    )
    lines = outline(with_overall).withColumn("fields", split_fields(F.col("line")))
    group_rates = with_pushdown_barrier(
        lines,
        group_percent=_rate(fields, recipes),
        group_margin=_rate_margin(fields, recipes),
    )
    direction = F.when(
        F.col("group_percent") > F.col("overall_percent"), "higher"
    ).otherwise("lower")
    return (
        group_rates.filter(
            _differs_significantly(
                "group_percent", "group_margin", "overall_percent", "overall_margin"
            )
        )
        .join(get_latest_files(exports).select("file_id"), "file_id")
        .select(
            "file_id",
            "line_no",
            *REPORT_KEY,
            "label_path",
            "group_percent",
            "overall_percent",
            direction.alias("direction"),
        )
    )


def _rate(fields: Column, recipes: Sequence[Recipe]) -> Column:
    return parse_formatted_number(
        cell(fields, recipe_lookup(recipes, lambda recipe: recipe.percent_field))
    )


def _rate_margin(fields: Column, recipes: Sequence[Recipe]) -> Column:
    return parse_margin(
        cell(fields, recipe_lookup(recipes, lambda recipe: recipe.percent_field + 1))
    )


def _differs_significantly(*columns: str) -> Column:
    """Test for significance. Rounded values often fall exactly on the threshold, so borderline cases use decimal math."""

    def compute_excess(
        rate: Column, margin: Column, other_rate: Column, other_margin: Column
    ) -> Column:
        difference = rate - other_rate
        return difference * difference - (margin * margin + other_margin * other_margin)

    float_excess = compute_excess(*map(F.col, columns))
    decimal_excess = compute_excess(
        *(F.col(name).try_cast("decimal(17,7)") for name in columns)
    )
    return F.coalesce(
        F.when(F.abs(float_excess) < _BORDERLINE_TOLERANCE, decimal_excess > 0),
        float_excess > 0,
    )
