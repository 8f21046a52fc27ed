"""Utilities for passing texts and models to Python tasks with bounded memory use."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pitwall.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
)

T = TypeVar("T")

CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 64
_REUSED_BYTES = 15 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches sent to Python under 4 MB, unless the session already sets a limit.

    Several copies of a batch are held off-heap at once. Spark reads the setting at query execution
    time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes``, with nulls as empty strings.

    Texts are never split, so a task's working memory scales with its longest text rather than with
    Spark's batch size.
    """
    # After freeing a block this large, glibc reuses memory instead of mapping new pages per array.
    np.empty(_REUSED_BYTES, np.uint8)
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    for row_slice in iter_bounded_slices(sizes + _BYTES_PER_ROW, chunk_bytes):
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in encoded[row_slice].to_pylist()
        ]
    pa.default_memory_pool().release_unused()


def per_text(
    chunk_func: Callable[[list[str]], pa.Array],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying ``chunk_func`` in an Arrow UDF, without a shuffle."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    column = col(text_col) if isinstance(text_col, str) else text_col
    return arrow_udf(process_batch, return_type)(column.cast("string"))


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged record array into one binary value, sharing the input's memory."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = map(pa.py_buffer, (values.itemsize * offsets.astype(np.int32), data))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def records(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``binary`` into flat records and the source row index of each."""
    record_counts = pc.binary_length(values).to_numpy() // dtype.itemsize
    chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    data = b"".join(_get_data_buffer(chunk) for chunk in chunks if len(chunk))
    return np.frombuffer(data, dtype), offsets_to_row_indices(
        lengths_to_offsets(record_counts)
    )


def _get_data_buffer(values: pa.Array) -> pa.Buffer:
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]]


def to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a column of Spark's signed 64-bit integers as unsigned."""
    return column.to_numpy().view(np.uint64)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped value itself, even where pitwall is not installed."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
