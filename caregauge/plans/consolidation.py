"""Merge survey figures from the standard exports and other portals' versions of the same reports into one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import join_all
from caregauge.operators.picks import last_per_key
from caregauge.plans.bands import RECONCILIATION_TOLERANCE
from caregauge.plans.exports import DOWNLOAD_ORDER
from caregauge.plans.profile import SLOT_KEY, slots_from_exports
from caregauge.plans.recipes import RECIPES, Recipe, recipe_kinds

BAND_FIGURE_KEY = ("county_id", "survey_year", "report_kind", "band")
FIGURES_SCHEMA = (
    "county_id bigint, survey_year int, report_kind string, band string, source string, file_id bigint, "
    "band_count double, band_percent double, portal_count double, finding string"
)

_FIGURE_VALUE_COLUMNS = ("file_id", "band_count", "band_percent")


def standard_figures(
    exports: DataFrame, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Return every non-null count in the band profile, with its percent and source file."""
    downloads = slots_from_exports(exports, recipes).unpivot(
        list(SLOT_KEY), list(recipe_kinds(recipes)), "report_kind", "download"
    )
    figures = downloads.select(
        *BAND_FIGURE_KEY, "download.file_id", "download.figures.*"
    )
    return figures.select(*BAND_FIGURE_KEY, *_FIGURE_VALUE_COLUMNS).filter(
        F.col("band_count").isNotNull()
    )


def portal_figures(bands: DataFrame, portal_exports: DataFrame) -> DataFrame:
    """Return each figure from the latest portal file containing its band, ignoring newer files that lack it."""
    timestamped = bands.join(portal_exports.select(*DOWNLOAD_ORDER), "file_id")
    return last_per_key(
        timestamped.select(*BAND_FIGURE_KEY, *_FIGURE_VALUE_COLUMNS, "downloaded_at"),
        BAND_FIGURE_KEY,
        DOWNLOAD_ORDER,
    )


def consolidate(standard: DataFrame, portal: DataFrame) -> DataFrame:
    """Full outer join both sources. Standard figures take precedence, so portal files cannot change or remove them.

    ``finding`` is ``filled`` for portal-only figures and ``unchecked`` for standard-only figures. Otherwise it is
    ``confirmed`` if the two counts match within the tolerance, and ``disputed`` if they do not.
    """
    standard_col = F.col("standard")
    portal_col = F.col("portal")
    finding = (
        F.when(standard_col.isNull(), "filled")
        .when(portal_col.isNull(), "unchecked")
        .when(
            F.abs(standard_col["band_count"] - portal_col["band_count"])
            <= RECONCILIATION_TOLERANCE,
            "confirmed",
        )
        .otherwise("disputed")
    )
    sources = {"standard": standard, "portal": portal}
    inputs = [
        df.select(*BAND_FIGURE_KEY, F.struct(*_FIGURE_VALUE_COLUMNS).alias(name))
        for name, df in sources.items()
    ]
    return join_all(inputs, BAND_FIGURE_KEY, "full").select(
        *BAND_FIGURE_KEY,
        F.when(standard_col.isNull(), "portal").otherwise("standard").alias("source"),
        *(
            F.coalesce(standard_col, portal_col)[name].alias(name)
            for name in _FIGURE_VALUE_COLUMNS
        ),
        portal_col["band_count"].alias("portal_count"),
        finding.alias("finding"),
    )
