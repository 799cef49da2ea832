"""Multi-stage shuffle that packs small integer rows into binary packets, which stay large at any bucket count.

On a large input, partitioning a batch across all buckets in one shuffle would leave about one row per packet.
Instead, this uses radix partitioning: each shuffle step resolves one base-``fanout`` digit of the bucket id. A sender
therefore emits at most ``fanout`` packets, and buckets hold the same fraction of the rows at every step.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caregauge.llm.batches import run_starts, to_python_strings
from caregauge.llm.words import splitmix64

PACKET_SCHEMA = "bucket int, payload binary"

_MAX_FANOUT = 1024

# Maps an (n_columns, n_rows) matrix and its source bucket to the rows to forward and their partition keys.
Partitioner = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Router:
    """Shuffles rows of ``n_columns`` integers into ``fanout ** n_steps`` buckets, co-locating equal partition keys."""

    n_columns: int
    address: Partitioner
    fanout: int
    n_steps: int
    n_tasks: int

    @classmethod
    def sized(
        cls, spark: SparkSession, n_buckets: int, n_columns: int, address: Partitioner
    ) -> "Router":
        """Create a router with at least ``n_buckets`` buckets, using the fewest steps that ``_MAX_FANOUT`` allows."""
        max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(max_tasks, max(n_buckets, spark.sparkContext.defaultParallelism))
        n_buckets = n_tasks * math.ceil(n_buckets / n_tasks)
        n_steps = next(steps for steps in count(1) if _MAX_FANOUT**steps >= n_buckets)
        return cls(
            n_columns, address, math.ceil(n_buckets ** (1 / n_steps)), n_steps, n_tasks
        )

    def send(self, columns: np.ndarray, origin: int, step: int = 0) -> pa.Table:
        """Pack rows into one packet per target bucket. At step 0, ``origin`` is any number that varies by sender.

        Payloads are byte-transposed (grouped by byte significance) to improve shuffle compression.
        """
        columns, partition_keys = self.address(columns, origin)
        digits = (
            splitmix64(partition_keys) // self.fanout**step % self.fanout
        ).astype(np.int16)
        order = np.argsort(digits, kind="stable")
        starts = run_starts(digits[order])
        row_bytes = np.column_stack([column[order] for column in columns]).view(
            np.uint8
        )
        payloads = pa.array(
            [packet.T.tobytes() for packet in np.split(row_bytes, starts)[1:]],
            pa.binary(),
        )
        first_bucket = origin * self.fanout % self.fanout**self.n_steps
        return pa.table(
            {
                "bucket": first_bucket + digits[order[starts]].astype(np.int32),
                "payload": payloads,
            }
        )

    def deliver(
        self,
        packets: DataFrame,
        process_bucket: Callable[[np.ndarray, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the remaining shuffle steps, then call ``process_bucket`` with each bucket's rows and id."""
        for step in range(1, self.n_steps):
            packets = self._open(packets, partial(self.send, step=step), PACKET_SCHEMA)
        return self._open(packets, process_bucket, schema)

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Deserialize packets into an ``(n_columns, n_rows)`` matrix."""
        row_width = 8 * self.n_columns
        planes = [
            np.frombuffer(payload, np.uint8).reshape(row_width, -1)
            for payload in to_python_strings(packets["payload"])
        ]
        row_bytes = np.empty(
            (sum(plane.shape[1] for plane in planes), row_width), np.uint8
        )
        return (
            np.concatenate([plane.T for plane in planes], out=row_bytes)
            .view(np.int64)
            .T
        )

    def _open(
        self,
        packets: DataFrame,
        process_bucket: Callable[[np.ndarray, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Assign buckets to tasks round-robin and process each. Hash partitioning so few keys would cause heavy skew."""
        buckets = packets.repartitionById(self.n_tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda group: process_bucket(
                self.unpack(group), group["bucket"][0].as_py()
            ),
            schema,
        )
