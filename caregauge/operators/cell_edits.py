"""Apply a log of cell-level edits to a table.

An edit has key columns, a ``column_name``, a ``new_value`` and ordering columns. It updates that
column on every row with a matching key and never inserts a row. The latest edit of a cell is stored in the
struct ``<column>_edit``, which distinguishes "set to null" from "not edited".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.picks import group_by_hashed_keys


def edit_struct(column: str, *order_by: str) -> Column:
    """Return a struct of the edit's ordering columns and ``new_value``, or null if it targets another column."""
    return F.when(F.col("column_name") == column, F.struct(*order_by, "new_value"))


def edited_value(edit: Column, current_value: Column) -> Column:
    """Return the edit's value (even if null) when an edit exists, otherwise the current value."""
    return F.when(edit.isNotNull(), edit["new_value"]).otherwise(current_value)


def get_latest_edits(
    edits: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with the latest edit of each column. Idempotent under replay; supports streaming."""
    latest_edits = {
        f"{column}_edit": _latest_edit(column, order_by) for column in columns
    }
    agg_exprs = (expr.alias(name) for name, expr in (latest_edits | aggregates).items())
    return group_by_hashed_keys(edits, keys).agg(*agg_exprs).drop("_key_hash")


def merge_latest_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    edit_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join two sets of latest edits, keeping the newer edit in each of ``edit_columns``."""
    joined = left.join(
        right.select(*keys, F.struct(*edit_columns).alias("_other")), list(keys), how
    )
    return joined.withColumns(
        {name: F.greatest(name, f"_other.{name}") for name in edit_columns}
    ).drop("_other")


def apply_newer_edits(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows matched by a batch of latest edits, updating a cell only if the batch's edit is newer."""
    edit_columns = {column: f"{column}_edit" for column in columns}
    joined = df.join(
        batch.select(*keys, F.struct(*edit_columns.values()).alias("_batch")),
        list(keys),
    )
    updates = {}
    for column, edit_column in edit_columns.items():
        updates[edit_column] = latest = F.greatest(edit_column, f"_batch.{edit_column}")
        updates[column] = F.when(
            latest.eqNullSafe(F.col(edit_column)), F.col(column)
        ).otherwise(latest["new_value"])
    return joined.withColumns(updates).drop("_batch")


def with_edited_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite each column with the value of its ``<column>_edit``, where one exists."""
    return df.withColumns(
        {
            column: edited_value(F.col(f"{column}_edit"), F.col(column))
            for column in columns
        }
    )


def apply_edits(
    df: DataFrame,
    edits: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply all edits to ``columns``, keeping the latest edit of each in its ``<column>_edit`` column."""
    relevant = edits.filter(F.col("column_name").isin(*columns))
    return with_edited_values(
        df.join(
            get_latest_edits(relevant, keys, columns, order_by), list(keys), "left"
        ),
        columns,
    )


def _latest_edit(column: str, order_by: Sequence[str]) -> Column:
    if len(order_by) > 1:
        return F.max(edit_struct(column, *order_by))
    # A single ordering column needs no struct in the aggregate, so Spark can use hash instead of sort aggregation.
    sort_key = F.when(F.col("column_name") == column, F.col(order_by[0]))
    latest = F.struct(
        F.max(sort_key).alias(order_by[0]),
        F.max_by("new_value", sort_key).alias("new_value"),
    )
    return F.when(F.max(sort_key).isNotNull(), latest)
