"""Tests that compare the operators with brute-force reference implementations."""

import math
import statistics
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregauge.operators import ordered
from caregauge.operators import neighbours
from caregauge.operators.columns import ensure_column
from caregauge.operators.components import connected_components
from caregauge.operators.intervals import find_conflicting_overlaps
from caregauge.operators.joins import join_all
from caregauge.operators.kmeans import kmeans
from caregauge.operators.medians import median_and_mad
from caregauge.operators.moments import pairwise_moments
from caregauge.operators.neighbours import nearest_neighbours
from caregauge.sources.tables import create_inline_table
from tests.builders import at
from tests.support import collect_sorted_tuples

COORDINATE_COLUMNS = ("w", "x", "y", "z")


def make_points_df(spark, points):
    rows = [(id_, *point) for id_, point in enumerate(points)]
    return create_inline_table(
        spark, rows, "id bigint, w double, x double, y double, z double"
    )


def test_ensure_column_preserves_existing_nulls(spark):
    df = create_inline_table(spark, [(None,)], "x double")
    assert collect_sorted_tuples(
        ensure_column(ensure_column(df, "x", F.lit(0.0)), "y", F.lit(0.0))
    ) == [(None, 0.0)]


def test_null_join_keys_match_only_when_null_safe(spark):
    dfs = [
        create_inline_table(spark, [(None, 1)], "key string, a int"),
        create_inline_table(spark, [(None, 2)], "key string, b int"),
    ]
    assert collect_sorted_tuples(join_all(dfs, ["key"], "full")) == [
        (None, None, 2),
        (None, 1, None),
    ]
    assert collect_sorted_tuples(join_all(dfs, ["key"], "full", null_safe=True)) == [
        (None, 1, 2)
    ]


@pytest.mark.parametrize(("split", "tasks"), ((False, "23"), (True, "23"), (True, "2")))
def test_running_columns(spark, configure, split, tasks):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": tasks,
        }
    )
    rng = Random(3)
    rows = [
        (
            rng.choice(("hot", "hot", None, f"cold {n % 40}")),
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(900)
    ]
    expected, groups = [], defaultdict(list)
    for key, n, sparse_value in reversed(rows):
        groups[key].append((n, sparse_value))
    for key, group_rows in groups.items():
        last_non_null = None
        for position, (n, sparse_value) in enumerate(group_rows, 1):
            expected.append(
                (
                    n,
                    position,
                    last_non_null,
                    group_rows[position][0] if position < len(group_rows) else None,
                )
            )
            last_non_null = last_non_null if sparse_value is None else sparse_value

    result = ordered.with_running_columns(
        create_inline_table(spark, rows, "key string, n int, rare int"),
        ["key"],
        [F.desc("n")],
        split=split,
        place=ordered.position(),
        last_rare=ordered.last_non_null_before(F.col("rare")),
        following=ordered.next_value(F.col("n")),
    )
    assert collect_sorted_tuples(
        result, "n", "place", "last_rare", "following"
    ) == sorted(expected)


@pytest.mark.parametrize("split", (False, True))
def test_running_columns_preserve_input_columns(spark, split):
    df = spark.range(40).withColumns(
        dict.fromkeys(("_block", "__block", "_ROW", "_carried_place"), -F.col("id"))
    )
    result = ordered.with_running_columns(
        df, [], ["_block"], split=split, place=ordered.position()
    )
    assert result.columns == [*df.columns, "place"]
    assert collect_sorted_tuples(result) == [
        (n, -n, -n, -n, -n, 40 - n) for n in range(40)
    ]


def test_has_large_group_detects_skewed_key(spark):
    df = spark.range(900_000).withColumn("key", F.greatest("id", F.lit(300_000)))
    assert ordered.has_large_group(df, ["key"])
    assert not ordered.has_large_group(df, ["id"])


def test_medians(spark):
    rng = Random(4)
    groups = {
        size: [rng.randrange(30) / 10 for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 201)
    }
    df = create_inline_table(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size int, x double",
    )
    expected = [
        (
            size,
            size,
            statistics.median(values),
            statistics.median(abs(x - statistics.median(values)) for x in values),
        )
        for size, values in groups.items()
    ]
    assert collect_sorted_tuples(median_and_mad(df, ["size"], "x")) == expected


def test_finds_conflicting_overlaps_across_interval_lengths(spark):
    rng = Random(5)
    spans = []
    for span_id in range(250):
        start = rng.choice((-(10**8), 0, 10**5)) + rng.randrange(300)
        length = rng.choice((-5, 0, 1, 7, 90, 10**4, 2 * 10**8))
        spans.append(
            (
                rng.choice("aab"),
                span_id,
                at(start),
                at(start + length),
                rng.choice((None, 0.0, -0.0, 1.0)),
            )
        )
    expected = [
        (a[1], b[1])
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3] and a[4] != b[4]
    ]
    schema = (
        "key string, span_id int, start timestamp_ntz, end timestamp_ntz, value double"
    )
    pairs = find_conflicting_overlaps(
        create_inline_table(spark, spans, schema), ["key"]
    )
    assert collect_sorted_tuples(pairs, "a.span_id", "b.span_id") == expected


def test_many_spans_with_equal_values_are_not_paired(spark):
    timestamp = F.lit("2024-01-01").cast("timestamp_ntz")
    spans = spark.range(200_000).select(
        F.lit("a").alias("key"),
        F.col("id").alias("span_id"),
        timestamp.alias("start"),
        timestamp.alias("end"),
        (F.col("id") == 7).alias("value"),
    )
    assert find_conflicting_overlaps(spans, ["key"]).count() == 199_999


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (-3, -2),
        (-2, -1),
        (-1, -3),
        (400, 400),
    ]
    expected = [
        (-2, -3),
        (-1, -3),
        *((n, 0) for n in range(1, 300)),
        *((n, 500) for n in (*range(501, 700), 999)),
    ]
    assert (
        collect_sorted_tuples(
            connected_components(
                create_inline_table(spark, edges, "a bigint, b bigint"), "a", "b"
            )
        )
        == expected
    )


def _generate_mixed_density_points() -> list[tuple]:
    rng = Random(7)
    sparse = [
        tuple(rng.randrange(1001) / 10 for _ in COORDINATE_COLUMNS) for _ in range(250)
    ]
    dense = [
        tuple(20 + rng.randrange(5) / 10 for _ in COORDINATE_COLUMNS)
        for _ in range(250)
    ]
    return rng.sample(
        sparse + dense + [(50.0,) * 4] * 250 + [(0.0,) * 4, (100.0,) * 4], 752
    )


@pytest.mark.parametrize(
    "points",
    (
        _generate_mixed_density_points(),
        _generate_mixed_density_points()[:4],
        _generate_mixed_density_points()[:1],
    ),
    ids=("many", "four", "one"),
)
def test_nearest_neighbours_are_exact(spark, configure, points):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def euclidean_distance(a, b):
        total = 0.0
        for x, y in zip(a, b):
            total += (x - y) * (x - y)
        return math.sqrt(total)

    expected = []
    for id_, point in enumerate(points):
        candidates = sorted(
            (euclidean_distance(point, other), other_id)
            for other_id, other in enumerate(points)
            if other_id != id_
        )
        expected += [
            (id_, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(candidates[:5], 1)
        ]
    assert (
        collect_sorted_tuples(
            nearest_neighbours(
                make_points_df(spark, points), "id", COORDINATE_COLUMNS, 5, 100.0
            )
        )
        == expected
    )


def test_kmeans_converges_deterministically_and_beats_equal_size_bins(spark):
    points = _generate_mixed_density_points()
    result = collect_sorted_tuples(
        kmeans(make_points_df(spark, points), "id", COORDINATE_COLUMNS, 5),
        "id",
        "cluster_no",
        "distance",
    )
    assert result == collect_sorted_tuples(
        kmeans(
            make_points_df(spark, points).repartition(3), "id", COORDINATE_COLUMNS, 5
        ),
        "id",
        "cluster_no",
        "distance",
    )

    matrix, (_, labels, distances) = np.array(points), np.array(result).T
    centroids = np.array(
        [matrix[labels == cluster_no].mean(axis=0) for cluster_no in range(1, 6)]
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert np.all(np.diff(centroids[:, 0]) >= 0)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels.astype(int) - 1]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99
    baseline_clusters = np.array_split(
        matrix[np.argsort(matrix[:, 0], kind="stable")], 5
    )
    assert np.sum(distances**2) <= sum(
        np.sum((cluster - cluster.mean(axis=0)) ** 2) for cluster in baseline_clusters
    )


@pytest.mark.parametrize(("n_distinct", "n_clusters"), ((1, 1), (3, 3), (6, 5)))
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(
    spark, n_distinct, n_clusters
):
    points = [(0.1, 0.1, 0.1, 0.1)] * 60 + [
        (0.1, 0.1, 0.1, float(n)) for n in range(1, n_distinct)
    ]
    clusters = kmeans(make_points_df(spark, points), "id", COORDINATE_COLUMNS, 5)
    assert {row.cluster_no for row in clusters.collect()} == set(
        range(1, n_clusters + 1)
    )


def test_moments_use_only_rows_that_have_both_values(spark):
    values = [
        (1, {0: 1.0, 9: 2.0}),
        (1, {0: 3.0, 9: 5.0}),
        (1, {0: 7.0}),
        (2, {9: 4.0}),
    ]
    rows = [
        (group, [{"number": number, "value": value} for number, value in row.items()])
        for group, row in values
    ]
    rows = create_inline_table(
        spark, rows, "g int, xs array<struct<number: int, value: double>>"
    )
    assert collect_sorted_tuples(
        pairwise_moments(rows.repartition(3), "xs", ["g"]).filter("a < b")
    ) == [(1, 0, 9, 2, 4, 7, 10, 29, 17)]


def test_nearest_neighbours_prunes_candidate_runs_for_outlier(spark, monkeypatch):
    rng, candidate_runs = Random(3), []
    points = [
        (100.0,) * len(COORDINATE_COLUMNS),
        *(tuple(rng.uniform(0, 9) for _ in COORDINATE_COLUMNS) for _ in range(3_200)),
    ]
    original_search = neighbours._runs_in_reach
    monkeypatch.setattr(
        neighbours,
        "_runs_in_reach",
        lambda *args: candidate_runs.append(original_search(*args))
        or candidate_runs[0],
    )
    nearest_neighbours(
        make_points_df(spark, points), "id", COORDINATE_COLUMNS, 5, 100.0
    )
    assert (
        1 <= candidate_runs[0].filter(F.col(COORDINATE_COLUMNS[0]) == 100).count() <= 40
    )
