"""Select rows within a report by position.

Line order is significant in a formatted report. These functions take the report's rows as an array,
which preserves that order and avoids a shuffle and sort.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RowPredicate = Callable[[Column], Column]

_NOT_FOUND_INDEX = -1


def head_rows(rows: Column, n: int) -> Column:
    """Return the first ``n`` rows."""
    return F.slice(rows, 1, n)


def find_marker(rows: Column, is_marker: RowPredicate) -> Column:
    """Return the first row that satisfies ``is_marker``, or null if none does."""
    return F.get(F.filter(rows, is_marker), 0)


def rows_after_marker(rows: Column, is_marker: RowPredicate) -> Column:
    """Return all rows after the first marker, including later sections, or an empty array if there is no marker."""
    marker_position = F.array_position(
        F.array_append(F.transform(rows, is_marker), True), True
    )
    return F.slice(rows, marker_position.cast("int") + 1, F.size(rows))


def ancestors(depths: Column) -> Column:
    """Return the 0-based ancestor indices of each row in a hierarchy, root first.

    For each distinct depth up to the row's own, the ancestor is the closest preceding row with a smaller depth.
    These indices are precomputed once per depth to avoid quadratic work in the number of rows.
    """
    levels = F.sort_array(F.array_distinct(depths))

    def find_shallower_indices(level: Column) -> Column:
        indices = F.array_compact(
            F.transform(depths, lambda depth, index: F.when(depth < level, index))
        )
        return F.array_prepend(indices, _NOT_FOUND_INDEX)

    def forward_fill(indices: Column) -> Column:
        ends = F.array_append(F.slice(indices, 2, F.size(indices)), F.size(depths))
        return F.flatten(
            F.zip_with(
                indices, ends, lambda start, end: F.array_repeat(start, end - start)
            )
        )

    def resolve_ancestors(lookup_table: Column) -> Column:
        def get_row_ancestors(depth: Column, index: Column) -> Column:
            level_lookups = F.slice(
                lookup_table["last_shallower"],
                1,
                F.array_position(lookup_table["levels"], depth).cast("int"),
            )
            return F.array_remove(
                F.array_distinct(
                    F.transform(level_lookups, lambda indices: indices[index])
                ),
                _NOT_FOUND_INDEX,
            )

        return F.transform(depths, get_row_ancestors)

    last_shallower = F.transform(
        F.transform(levels, find_shallower_indices), forward_fill
    )
    # Wrap the lookup table in a single-element array so Spark evaluates it once instead of once per row.
    return F.transform(
        F.array(
            F.struct(levels.alias("levels"), last_shallower.alias("last_shallower"))
        ),
        resolve_ancestors,
    )[0]
