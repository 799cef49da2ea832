"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.sources.tables import create_inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c",
    "one",
    "no\xa0break \x1c \x00 É😀 \u2028",
    "x" * 70_000,
    "?!... 123",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return create_inline_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def random_words(
    rng: random.Random, n: int, letters: str = "bcdfghkmnprvwz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n)]


def prose(rng: random.Random, n_sentences: int, n_words: int = 8) -> str:
    return " ".join(
        " ".join(random_words(rng, n_words)) + "." for _ in range(n_sentences)
    )


def find_connected_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the lowest node id in its connected component, using depth-first search."""
    component_by_node = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += adjacency[node] - component_by_node.keys()
    return component_by_node


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))
