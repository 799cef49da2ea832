"""Bar series data for the poverty and insurance charts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.labels import level_rank, lookup, restrict_to_levels
from caregauge.functions.numbers import print_number, round_nearest
from caregauge.operators.columns import unpivot_groups
from caregauge.plans.recipes import BANDS


class SeriesSpec(NamedTuple):
    """The source report kind, target chart and tooltip count label of a series."""

    kind: str
    chart: str
    count_caption: str


# Legend entries and tooltip text for both charts.
SERIES = {
    "Poverty Rate": SeriesSpec("poverty", "poverty", "\nCount (individuals): "),
    "Private Insurance": SeriesSpec("private", "insurance", "<br>Count: "),
    "Public Insurance": SeriesSpec("public", "insurance", "<br>Count: "),
    "Uninsured": SeriesSpec("uninsured", "insurance", "<br>Count: "),
}
SERIES_SCHEMA = (
    "county_id bigint, survey_year int, chart string, series string, band string, band_rank int, "
    "series_percent double, series_count double, hover_text string"
)


def series_rows(
    profile: DataFrame, series_names: Sequence[str] = tuple(SERIES)
) -> DataFrame:
    """Unpivot the profile to long format, with one row per band and selected series."""
    if not series_names or not set(series_names) <= set(SERIES):
        raise ValueError(
            f"choose one or more of {list(SERIES)}, not {list(series_names)}"
        )
    groups = {
        name: {
            "series_percent": f"{SERIES[name].kind}_percent",
            "series_count": f"{SERIES[name].kind}_count",
        }
        for name in series_names
    }
    return unpivot_groups(profile, "series", groups).select(
        "county_id", "survey_year", "series", "band", "series_percent", "series_count"
    )


def chart_series(
    profile: DataFrame, series_names: Sequence[str] = tuple(SERIES)
) -> DataFrame:
    """Return one row per bar with its band rank and hover text. Only the poverty chart drops null rates."""
    series, band = F.col("series"), F.col("band")
    chart = lookup(series, {name: spec.chart for name, spec in SERIES.items()})
    hover_text = F.concat(
        series,
        F.lit(": "),
        print_number(F.col("rounded_percent")),
        F.lit(" %"),
        lookup(series, {name: spec.count_caption for name, spec in SERIES.items()}),
        print_number(F.col("series_count")),
    )
    return (
        series_rows(profile, series_names)
        .filter((chart != "poverty") | F.col("series_percent").isNotNull())
        .withColumn("rounded_percent", round_nearest(F.col("series_percent")))
        .select(
            "county_id",
            "survey_year",
            chart.alias("chart"),
            "series",
            restrict_to_levels(band, BANDS).alias("band"),
            level_rank(band, BANDS).alias("band_rank"),
            "series_percent",
            "series_count",
            hover_text.alias("hover_text"),
        )
    )
