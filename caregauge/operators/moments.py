"""Pairwise sums and cross-products: the sufficient statistics for correlation, regression and PCA."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_BATCHES_PER_CHUNK = 4
_MAX_CELLS = 1 << 22


def pairwise_moments(
    df: DataFrame, variables_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute sums per group and co-occurring pair of variable numbers ``a <= b``, over the rows that have both.

    ``variables_column`` is an ``array<struct<number: int, value: double>>`` of the values present in a row. The sums
    are ``n``, ``sum_a``, ``sum_b``, ``sum_aa``, ``sum_bb`` and ``sum_ab``. Each task computes them with four matrix
    products, so rows are never exploded into pairs. The ``keys`` columns must not contain nulls.
    """
    keys = list(keys)

    def compute_sums(vectors: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
        variable_ids, col_indices = np.unique(
            vectors.flatten().field("number").to_numpy(), return_inverse=True
        )
        # Split large sparse inputs recursively to keep the matrices dense and small.
        is_sparse = len(variable_ids) * len(vectors) > 4 * len(col_indices)
        if (
            is_sparse
            and len(variable_ids) * max(len(variable_ids), len(vectors)) > _MAX_CELLS
        ):
            yield from compute_sums(vectors[: len(vectors) // 2])
            yield from compute_sums(vectors[len(vectors) // 2 :])
            return
        mask, values = np.zeros((2, len(vectors), len(variable_ids)))
        indices = pc.list_parent_indices(vectors).to_numpy(), col_indices
        mask[indices], values[indices] = 1, vectors.flatten().field("value").to_numpy()
        n = mask.T @ mask
        sums = values.T @ mask
        squares = (values**2).T @ mask
        cross = values.T @ values
        a, b = np.nonzero(np.triu(n))
        moments = (
            n[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            cross[a, b],
        )
        yield {"a": variable_ids[a], "b": variable_ids[b], **dict(zip(_SUMS, moments))}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            batch = pa.concat_batches(chunk)
            groups = (
                batch.select(keys).to_pandas().groupby(keys).indices.values()
                if keys
                else [np.arange(len(batch))]
            )
            for row_indices in groups:
                for sums in compute_sums(batch[variables_column].take(row_indices)):
                    key_arrays = {
                        name: pa.repeat(batch[name][row_indices[0]], len(sums["a"]))
                        for name in keys
                    }
                    yield pa.record_batch(key_arrays | sums)

    dtypes = (
        dict(df.select(*keys).dtypes)
        | {"a": "int", "b": "int"}
        | dict.fromkeys(_SUMS, "double")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    partial_sums = df.select(*keys, variables_column).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*keys, "a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
