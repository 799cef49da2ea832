"""Helpers for adding columns and reshaping DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ensure_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    """Add a column with a default value if it is missing. Nulls in an existing column are not filled."""
    return df if name in df.columns else df.withColumn(name, default)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the expression at every reference. It cannot
    push one through a generator, so the computed columns are passed through a single-row generator.
    """
    computed = df.withColumns({f"_{name}": expr for name, expr in columns.items()})
    computed_struct = F.struct(*(F.col(f"_{name}").alias(name) for name in columns))
    return computed.select(*df.columns, F.inline(F.array(computed_struct)))


def unpivot_groups(
    df: DataFrame, label_column: str, groups: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Unpivot groups of columns into rows, keeping nulls.

    ``groups`` maps each label to ``{output column: input column}``. The input columns are dropped.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *(F.col(source).alias(target) for target, source in columns.items()),
        )
        for label, columns in groups.items()
    ]
    source_columns = {
        source for columns in groups.values() for source in columns.values()
    }
    return df.select(
        *(name for name in df.columns if name not in source_columns),
        F.inline(F.array(*structs)),
    )
