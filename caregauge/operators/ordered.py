"""Skew-tolerant row numbers, running totals and lag/lead values over ordered groups of any size.

A window sorts each group in a single task. That is the cheapest plan for small groups, so it is used for
them. When a group is too large, the rows are instead sorted globally and split into blocks. The window runs
within each block, and the carry-over from the group's other blocks is computed from one summary row
per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caregauge.operators.joins import join_null_safe
from caregauge.sources.folders import materialize

MAX_GROUP_ROWS_SETTING = "spark.caregauge.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000
_SAMPLED_ROWS_AT_LIMIT = 500
# Blocks are hash-partitioned across tasks, so the load is balanced only if each task gets many.
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class RunningColumn:
    """A window expression and the functions needed to compute it block by block."""

    value: Column
    within_block: Callable[[Column, WindowSpec], Column]
    block_summary: Callable[[Column, Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_total(value: Column) -> RunningColumn:
    """Return the cumulative sum of a non-null value, up to and including the current row."""
    return RunningColumn(
        value,
        within_block=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        block_summary=lambda col, _: F.sum(col),
        across_blocks=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda block_total, carry: block_total + F.coalesce(carry, F.lit(0)),
    )


def position() -> RunningColumn:
    """Return the 1-based row number within the group, as a bigint."""
    return running_total(F.lit(1))


def last_non_null_before(value: Column) -> RunningColumn:
    """Return the last non-null value in the preceding rows. Wrap the value in a struct to carry nulls forward too."""

    def previous(col: Column, window: WindowSpec) -> Column:
        return F.last(col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return RunningColumn(
        value,
        previous,
        lambda col, row_id: F.max_by(col, F.when(col.isNotNull(), row_id)),
        previous,
    )


def next_value(value: Column) -> RunningColumn:
    """Return the next row's value, or null for the last row. ``value`` must not be null."""

    def lead(col: Column, window: WindowSpec) -> Column:
        return F.lead(col).over(window)

    return RunningColumn(value, lead, F.min_by, lead)


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any group has more rows than ``spark.caregauge.maxGroupRows``.

    The estimate only selects between two exact plans, so it does not affect results.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    group_sizes = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not group_sizes.filter(F.col("count") > max_rows * fraction).isEmpty()


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool | None = None,
    **columns: RunningColumn,
) -> DataFrame:
    """Add running columns computed over each group. ``order_by`` must have no ties within a group.

    Args:
        split: Whether to split groups into blocks. By default :func:`has_large_group` decides, at the cost of an
            extra scan of ``df``. To avoid that, pass its result for a cheaper table that bounds the group sizes.
    """
    if split is None:
        split = has_large_group(df, keys)
    if split:
        return _in_blocks(df, keys, order_by, columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: spec.within_block(spec.value, window) for name, spec in columns.items()}
    )


def _unique_column_name(name: str, existing: Sequence[str]) -> str:
    """Return a temporary column name that does not collide with ``existing``. Spark names are case-insensitive."""
    return (
        _unique_column_name(f"_{name}", existing)
        if name.lower() in map(str.lower, existing)
        else name
    )


def _split_into_blocks(sorted_df: DataFrame, row_id: str, block_id: str) -> DataFrame:
    """Add an increasing ``row_id`` and a ``block_id``. The number of blocks does not grow with the row count."""
    # Range boundaries are sampled, so materialize the sorted rows to give every consumer the same blocks.
    materialized = materialize(
        sorted_df.withColumn(row_id, F.monotonically_increasing_id())
    )
    n_partitions = int(
        materialized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_bits = (
        materialized.count() // (n_partitions * _BLOCKS_PER_TASK)
    ).bit_length()
    return materialized.withColumn(block_id, F.shiftright(row_id, block_bits))


def _in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    existing = [*df.columns, *columns]
    row_id = _unique_column_name("_row", existing)
    block_id = _unique_column_name("_block", existing)
    carry_names = {
        name: _unique_column_name(f"_carried_{name}", existing) for name in columns
    }
    blocks = _split_into_blocks(df.orderBy(*keys, *order_by), row_id, block_id)
    summaries = blocks.groupBy(*keys, block_id).agg(
        *(
            spec.block_summary(spec.value, F.col(row_id)).alias(name)
            for name, spec in columns.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(block_id)
    carry_exprs = {
        carry_names[name]: spec.across_blocks(F.col(name), summary_window)
        for name, spec in columns.items()
    }
    # Only a block's first and last group can cross a block boundary, so there are at most two rows per block.
    carry_df = (
        summaries.withColumns(carry_exprs)
        .drop(*columns)
        .dropna("all", subset=list(carry_exprs))
    )
    window = Window.partitionBy(*keys, block_id).orderBy(row_id)
    combined_exprs = {
        name: spec.combine(
            spec.within_block(spec.value, window), F.col(carry_names[name])
        )
        for name, spec in columns.items()
    }
    joined = join_null_safe(blocks, F.broadcast(carry_df), [*keys, block_id], "left")
    return joined.withColumns(combined_exprs).drop(block_id, row_id, *carry_exprs)
