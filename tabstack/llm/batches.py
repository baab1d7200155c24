"""Utilities for processing Arrow batches of text in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_SIZE = 2 * 1024 * 1024

# Parquet options for tables whose rows hold megabytes of already compressed binary data.
PACKED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

Built = TypeVar("Built")


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row i is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Interpret each binary value as a row of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Convert an Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            array.flatten().to_numpy(zero_copy_only=False), _row_sizes(array)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def take(self, indices: np.ndarray | pa.Array) -> "Ragged":
        return Ragged.of_binary(self.to_binary().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive entries of ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class WorkerCache(Generic[Built]):
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks.

    ``source`` must be plain data whose size does not depend on the corpus, such as a vocabulary.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], source: Any = None
    ):
        self._build = factory
        self._shipped = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        local_cache = self._shipped.value
        if "built" not in local_cache:
            local_cache["built"] = self._build(local_cache["source"])
        return local_cache["built"]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that Python workers can read it even if it is not valid UTF-8."""
    return (
        (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows so that ``column`` holds about ``chunk_size`` bytes or elements."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        end_offsets = np.cumsum(_row_sizes(batch[column]) + 1, dtype=np.int64)
        start = consumed = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed + remaining)) + 1, len(batch)
            )
            buffer.append(batch[start:stop])
            remaining -= end_offsets[stop - 1] - consumed
            start, consumed = stop, end_offsets[stop - 1]
            if remaining <= 0:
                yield _merged(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield _merged(buffer)


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a text or array column as an Arrow UDF, in bounded-size chunks."""

    @F.arrow_udf(result_type)
    def process_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in iter_chunks([pa.record_batch({"values": array})], "values"):
                yield func(chunk["values"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return process_chunks.asNondeterministic()(column)


def _row_sizes(array: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy()


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
