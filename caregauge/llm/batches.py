"""Helpers for running vectorized kernels over a column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` over a string or list array. A single value is never split."""
    sizes = (
        4 * pc.list_value_length(values).to_numpy()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.cumsum(sizes, dtype=np.int64) - np.asarray(sizes)
    for start, end in pairwise(
        [*run_starts(offsets // max_bytes).tolist(), len(values)]
    ):
        for slice_start in range(start, end, max_rows):
            yield slice(slice_start, min(slice_start + max_rows, end))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at twice ``SLICE_BYTES``, unless a limit is already configured.

    Spark's default is 64 MB. The JVM and the Python workers each hold several off-heap buffers of that size
    for the lifetime of the executor.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)
    return df


def with_kernel_columns(
    df: DataFrame, values: Column, kernel: Kernel, schema: str, **slice_limits: int
) -> DataFrame:
    """Add the columns in ``schema``, computed from non-null ``values`` without a shuffle.

    ``kernel`` is called once per task. It receives the task's slices (see :func:`iter_slices`) and yields one
    array per output column for each slice. No other column is serialized to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch, **slice_limits)
        ):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # The worker is reused across tasks, and its allocator would otherwise retain this task's freed buffers.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a downstream filter on the result does not make Spark evaluate it twice.
    result = compute.asNondeterministic()(values)
    return limit_arrow_batch_size(df).withColumns(
        {name: result[name] for name in output_schema.names}
    )


def to_python_strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets. Nulls are not supported."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and value offsets. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
