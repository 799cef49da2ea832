"""Parse age ranges from row captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_UPPER_AGE = 999

_AGE_PREFIX = r"(?i)^(?:(?:people|persons|residents),? )?(?:age[sd]? )?"
_AGE = r"([0-9]{1,3})"
_UNIT = r"(?: (?:years|yrs)(?: old)?)?"
_UNDER_PATTERN = rf"{_AGE_PREFIX}(?:under|below|younger than|<) ?{_AGE}{_UNIT}$"
_UP_TO_PATTERN = rf"{_AGE_PREFIX}{_AGE}{_UNIT} (?:and|or) (?:less|under|younger)$"
_INCLUSIVE_RANGE_PATTERN = (
    rf"{_AGE_PREFIX}{_AGE} ?(?:to|through|\p{{Pd}}) ?{_AGE}{_UNIT}$"
)
_EXCLUSIVE_RANGE_PATTERN = (
    rf"{_AGE_PREFIX}{_AGE} (?:to <|to under|but under|but not yet) ?{_AGE}{_UNIT}$"
)
_AND_OVER_PATTERN = rf"{_AGE_PREFIX}{_AGE}{_UNIT}(?: (?:and|or) (?:over|older|above|more|up)|\+){_UNIT}$"
_AT_LEAST_PATTERN = rf"{_AGE_PREFIX}(?:at least|>=|≥) ?{_AGE}{_UNIT}$"


def age_span(caption: Column) -> Column:
    """Parse a caption containing only an age range ("Under 6", "19–25 years", "75 and over") into ``struct<low, high>``."""

    def extract_age(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(caption, pattern, group).try_cast("int")

    def make_span(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    return (
        F.when(
            caption.rlike(_UNDER_PATTERN),
            make_span(F.lit(0), extract_age(_UNDER_PATTERN) - 1),
        )
        .when(
            caption.rlike(_UP_TO_PATTERN),
            make_span(F.lit(0), extract_age(_UP_TO_PATTERN)),
        )
        .when(
            caption.rlike(_INCLUSIVE_RANGE_PATTERN),
            make_span(
                extract_age(_INCLUSIVE_RANGE_PATTERN),
                extract_age(_INCLUSIVE_RANGE_PATTERN, 2),
            ),
        )
        .when(
            caption.rlike(_EXCLUSIVE_RANGE_PATTERN),
            make_span(
                extract_age(_EXCLUSIVE_RANGE_PATTERN),
                extract_age(_EXCLUSIVE_RANGE_PATTERN, 2) - 1,
            ),
        )
        .when(
            caption.rlike(_AT_LEAST_PATTERN),
            make_span(extract_age(_AT_LEAST_PATTERN), F.lit(NO_UPPER_AGE)),
        )
        .when(
            caption.rlike(_AND_OVER_PATTERN),
            make_span(extract_age(_AND_OVER_PATTERN), F.lit(NO_UPPER_AGE)),
        )
    )
