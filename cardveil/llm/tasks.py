"""Helpers for running NumPy and tokenizer code in Spark tasks, on slices of about 1 MB of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about 1 MB, without splitting any value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def make_sliced_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to batch slices, sized by the bytes in the first input column."""

    @arrow_udf(return_type)
    def sliced_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return sliced_udf


def flatten_binary_array(
    values: pa.Array, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat ``dtype`` array, along with the value offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return data, (byte_offsets - byte_offsets[0]) // data.itemsize


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from flat data and offsets; the inverse of ``flatten_binary_array``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def join_bytes(values: pa.BinaryArray, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between each pair of consecutive group offsets."""
    data, byte_offsets = flatten_binary_array(values, np.uint8)
    return build_binary_array(data, byte_offsets[group_offsets])
