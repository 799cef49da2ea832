"""Test helpers for running reference SQL in DuckDB and comparing query results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.queries.listing import discover_queries
from caregauge.sources.tables import SCHEMAS, create_inline_table


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_query_rows(
    spark: SparkSession,
    data_dir: str,
    query_name: str,
    where: str,
    columns: str,
    expected: list[tuple],
) -> None:
    """Assert that a query's sorted rows match ``expected``. An empty ``where`` or ``columns`` selects everything."""
    actual = collect_sorted_tuples(
        discover_queries()[query_name](spark, data_dir).filter(where or "true"),
        *columns.split(),
    )
    assert [[*row] for row in actual] == [
        [
            pytest.approx(value, abs=1e-6) if type(value) in (int, float) else value
            for value in row
        ]
        for row in expected
    ], actual


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, schema: str = "x string"
) -> list:
    """Evaluate a column expression for each input and return the results in input order."""
    rows = [
        (index, *(item if isinstance(item, tuple) else (item,)))
        for index, item in enumerate(inputs)
    ]
    results = (
        create_inline_table(spark, rows, f"input_no int, {schema}")
        .select(F.col("input_no"), expression)
        .collect()
    )
    return [value for _, value in sorted(results, key=lambda row: row[0])]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            ()
            if value is None
            else (round(value, 6) if isinstance(value, float) else value,)
        )
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
