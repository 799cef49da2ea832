"""Parse, round and format numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "NA"
# Percentages are reported to at least one decimal place.
PERCENT_ROUNDING_TOLERANCE = 0.051

_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_MAX_FRACTIONAL_VALUE = 1e15
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Return null for anything else.

    A plain cast would also accept ``1d``, ``NaN``, ``Inf`` and hexadecimal floats.
    """
    return _parse_finite_number(text, F.lit(True))


def parse_formatted_number(text: Column) -> Column:
    """Parse a formatted number such as ``8,140`` or ``31.4%``. Sentinels such as ``(X)`` become null."""
    return _parse_finite_number(
        _remove_chars(text, ",%"), _occurs_at_most_once(text, "%")
    )


def parse_margin(text: Column) -> Column:
    """Parse a formatted margin of error such as ``±1,207``."""
    no_misplaced_sign = ~F.substr(text, F.lit(2)).contains("±")
    return _parse_finite_number(
        _remove_chars(text, ",%±"), _occurs_at_most_once(text, "%") & no_misplaced_sign
    )


def round_nearest(value: Column, digits: int = 1) -> Column:
    """Round to the nearest value with ``digits`` decimals, comparing distances as doubles. Ties round to even.

    0.15, 0.25, 0.35 and 0.65 round to 0.1, 0.2, 0.3 and 0.7. Spark's ``round`` and ``bround`` use the decimal
    string representation instead, so they disagree with figures published by statistics packages.
    """
    scale = 10.0**digits
    scaled = value * scale
    scaled_floor = F.floor(scaled)
    low = scaled_floor / scale
    high = F.ceil(scaled) / scale
    dist_low, dist_high = value - low, high - value
    return (
        F.when(F.abs(scaled) >= _MAX_FRACTIONAL_VALUE, value)
        .when(
            (dist_low < dist_high)
            | ((dist_low == dist_high) & (scaled_floor % 2 == 0)),
            low,
        )
        .otherwise(high)
    )


def print_number(value: Column) -> Column:
    """Format a number for a label without separators, exponent, trailing ``.0`` or negative zero. Null becomes ``NA``."""
    magnitude = F.abs(value)
    return (
        F.when(value.isNull(), MISSING)
        .when(
            (value == F.rint(value)) & (magnitude < _MAX_FRACTIONAL_VALUE),
            value.cast("bigint").cast("string"),
        )
        # Casting is much cheaper than format_number and does not use scientific notation in this range.
        .when(magnitude.between(1e-3, 1e6), value.cast("string"))
        .otherwise(
            F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))
        )
    )


def is_percent(value: Column) -> Column:
    """Check whether a value is a valid percentage (0 to 100 inclusive)."""
    return value.between(0, 100)


def _parse_finite_number(digits: Column, is_well_formed: Column) -> Column:
    number = digits.try_cast("double")
    return F.when(
        is_well_formed & digits.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf),
        number,
    )


def _remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters. Literal replacements operate on raw bytes, so they are faster than a single regex."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def _occurs_at_most_once(text: Column, character: str) -> Column:
    return F.substring_index(text, character, 2) == text
