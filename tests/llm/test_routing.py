from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caregauge.llm.routing import Router
from caregauge.llm.shingle_sets import address_postings


def by_first_column(rows: np.ndarray, _: int) -> tuple[np.ndarray, np.ndarray]:
    return rows, rows[0]


def simulate_routing(
    router: Router, partitions: list[np.ndarray]
) -> list[dict[int, np.ndarray]]:
    """Route the input partitions locally and return the rows in each bucket after every step."""
    rows_by_bucket, snapshots = dict(enumerate(partitions)), []
    for step in range(router.n_steps):
        packets = pa.concat_tables(
            router.send(rows, origin, step) for origin, rows in rows_by_bucket.items()
        )
        buckets = packets["bucket"].to_numpy()
        rows_by_bucket = {
            bucket: router.unpack(packets.filter(buckets == bucket))
            for bucket in set(buckets.tolist())
        }
        snapshots.append(rows_by_bucket)
    return snapshots


@pytest.mark.parametrize("n_buckets", [100, 10_000, 1_000_000, 30_000_000])
def test_packet_count_is_bounded_for_any_bucket_count(spark, n_buckets):
    router = Router.sized(spark, n_buckets, 1, by_first_column)
    assert n_buckets <= router.fanout**router.n_steps < 1.1 * n_buckets
    assert len(router.send(np.arange(300_000)[None], origin=7)) <= 1024


def test_colocates_equal_keys_without_losing_rows():
    partitions = [
        np.stack([np.arange(2_000), np.full(2_000, partition_id)])
        for partition_id in range(27)
    ]
    final_buckets = simulate_routing(
        Router(2, by_first_column, fanout=3, n_steps=3, n_tasks=1), partitions
    )[-1]
    assert (
        len(final_buckets) == 27
        and sum(rows.shape[1] for rows in final_buckets.values()) == 27 * 2_000
    )
    assert all(
        set(Counter(rows[0].tolist()).values()) == {27}
        for rows in final_buckets.values()
    )


def test_buckets_stay_balanced_with_skewed_shingles():
    def build_skewed_postings(partition_id: int) -> np.ndarray:
        shingles = np.concatenate(
            [
                np.zeros(72_000, int),
                np.repeat(1 + 4_500 * partition_id + np.arange(4_500), 32),
            ]
        )
        return np.stack([shingles << 8, np.arange(len(shingles))])

    partitions = list(map(build_skewed_postings, range(16)))
    for rows_by_bucket in simulate_routing(
        Router(2, address_postings, fanout=4, n_steps=2, n_tasks=1), partitions
    ):
        assert (
            max(rows.shape[1] for rows in rows_by_bucket.values())
            < 1.2 * partitions[0].shape[1]
        )
