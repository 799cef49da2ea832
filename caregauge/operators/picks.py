"""Select the first, last or top-k rows per group. Each task reduces its rows map-side, so skewed keys are safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, along with any additional per-key aggregates."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``, along with any additional per-key aggregates.

    With ``in_key_order``, tasks sort by the keys instead of their hash, which saves a later sort by the same keys.
    """
    return _select_row_per_key(F.max, df, keys, order_by, aggregates, in_key_order)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)


def group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and their hash, ``_key_hash``, to speed up ``min`` or ``max`` over structs.

    Spark uses sort-based aggregation for these. With the hash as the leading sort key, nearly every comparison
    is decided by one integer instead of by long strings with a common prefix.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
    in_key_order: bool = False,
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    grouped = df.groupBy(*keys) if in_key_order else group_by_hashed_keys(df, keys)
    aggregated = grouped.agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggregates
    )
