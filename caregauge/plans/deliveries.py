"""Process observation deliveries: CSV files that update existing figures or insert new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.numbers import parse_number
from caregauge.operators.columns import with_pushdown_barrier
from caregauge.operators.headed_files import parse_by_header
from caregauge.operators.joins import hint_shuffle_hash_if_large
from caregauge.operators.picks import last_per_key
from caregauge.plans.observations import FIGURE_KEY, has_null_key
from caregauge.sources.csv_tables import OBSERVATION_HEADERS

DELIVERY_ORDER = ("delivered_at", "delivery_id", "line_no")


def delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Parse and validate each data line. Valid lines get typed columns; invalid lines keep their ``raw_line``.

    ``verdict`` is ``ok`` or the first failed check: ``missing_column``, ``field_count``, ``missing_key``,
    ``bad_year`` or ``bad_value``. A missing value is valid, since values are suppressed for small places.
    """
    parsed = parse_by_header(
        deliveries.select("delivery_id", "delivered_at", "file_text"),
        OBSERVATION_HEADERS,
    )
    value = parse_number(F.col("data_value"))
    verdict = (
        F.when(F.size("absent") > 0, "missing_column")
        .when(~F.col("fits_header"), "field_count")
        .when(has_null_key(), "missing_key")
        .when(~F.col("data_year").rlike(r"^[0-9]{4}\z"), "bad_year")
        .when(F.col("data_value").isNotNull() & value.isNull(), "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    key_cols = {name: F.col(name) for name in FIGURE_KEY} | {
        "data_year": F.col("data_year").try_cast("int")
    }
    return with_pushdown_barrier(parsed, verdict=verdict, number=value).select(
        "delivery_id",
        "line_no",
        "verdict",
        *(F.when(is_valid, column).alias(name) for name, column in key_cols.items()),
        F.when(is_valid, F.col("number")).alias("data_value"),
        "delivered_at",
        F.when(~is_valid, F.col("line")).alias("raw_line"),
    )


def get_latest_figures(lines: DataFrame) -> DataFrame:
    """Return the latest valid line per figure, with the valid line count as ``n_lines``. Supports streaming input."""
    valid_lines = lines.filter(F.col("verdict") == "ok").select(
        *FIGURE_KEY, "data_value", *DELIVERY_ORDER
    )
    return last_per_key(valid_lines, FIGURE_KEY, DELIVERY_ORDER, n_lines=F.count("*"))


def get_figures_to_upsert(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return delivered figures that are new (``inserted``) or more recent than the stored version (``updated``)."""
    joined = delivered.join(
        stored.select(*FIGURE_KEY, F.col("as_of").alias("stored_as_of")),
        list(FIGURE_KEY),
        "left",
    )
    is_new = F.col("stored_as_of").isNull()
    return joined.filter(
        is_new | (F.col("delivered_at") > F.col("stored_as_of"))
    ).select(
        *FIGURE_KEY,
        "data_value",
        F.col("delivered_at").alias("as_of"),
        F.when(is_new, "inserted").otherwise("updated").alias("change_type"),
    )


def with_change_types(
    figures: DataFrame, delivered: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Add ``change_type`` from ``upserts``. Other delivered figures are marked ``stale`` and the rest ``kept``."""
    outcomes = delivered.select(*FIGURE_KEY).join(
        upserts.select(*FIGURE_KEY, "change_type"), list(FIGURE_KEY), "left"
    )
    outcomes = hint_shuffle_hash_if_large(
        outcomes.fillna({"change_type": "stale"}), delivered.count()
    )
    return figures.join(outcomes, list(FIGURE_KEY), "left").fillna(
        {"change_type": "kept"}
    )


def is_delivered() -> Column:
    """Return a predicate that is true for figures inserted or updated by a delivery."""
    return F.col("change_type").isin("inserted", "updated")
