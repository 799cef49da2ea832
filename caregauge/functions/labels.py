"""Match, rank and normalize text labels."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"
INDENT_WIDTH = 4


def matches_pattern(label: Column, pattern: str) -> Column:
    """Match a label against an unanchored, case-sensitive regex. Literal alternations like ``a|b`` use substring search."""
    if re.fullmatch(r"[\w |]+", pattern):
        return reduce(
            operator.or_, (label.contains(phrase) for phrase in pattern.split("|"))
        )
    return label.rlike(pattern)


def band_by_rules(label: Column, rules: Mapping[str, str]) -> Column:
    """Return the first band in ``{band: pattern}`` whose pattern matches the label, or null if none does."""
    return F.coalesce(
        *(
            F.when(matches_pattern(label, pattern), band)
            for band, pattern in rules.items()
        )
    )


def null_safe_not_in(value: Column, excluded: Sequence[str]) -> Column:
    """Return true unless the value is in ``excluded``. Unlike ``NOT IN``, null input returns true."""
    return ~value.isin(*excluded).eqNullSafe(True)


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a literal mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def level_rank(label: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based rank of a label in the ordered ``levels``, or null if it is not listed."""
    return lookup(label, {level: rank for rank, level in enumerate(levels, 1)})


def restrict_to_levels(label: Column, levels: Sequence[str]) -> Column:
    """Return the label if it is in ``levels``, otherwise null."""
    return F.when(label.isin(*levels), label)


def caption(label: Column) -> Column:
    """Strip the indentation from a report label."""
    return F.ltrim(label, F.lit(NO_BREAK_SPACE))


def indent_depth(label: Column) -> Column:
    """Return the number of full indentation levels in a report label."""
    return ((F.length(label) - F.length(caption(label))) / INDENT_WIDTH).cast("int")


def word_set(text: Column) -> Column:
    """Tokenize text into distinct, lowercase ASCII alphanumeric words."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0), F.lower)
    )


def jaccard_similarity(left_words: Column, right_words: Column) -> Column:
    """Return the Jaccard similarity of two word sets, or 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left_words, right_words))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(F.array_union(left_words, right_words))),
        F.lit(0.0),
    )


def normalized_name_key(name: Column) -> Column:
    """Build a match key that ignores common data-entry differences: case, spaces and no-break spaces."""
    return F.translate(F.lower(name), f" {NO_BREAK_SPACE}", "")
