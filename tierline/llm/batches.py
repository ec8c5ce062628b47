"""Helpers for processing Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import wraps
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tierline.session import default_options

Made = TypeVar("Made")
Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
PartitionFunction = Callable[[Iterator[Batch]], Iterator[Batch]]

SLICE_BYTES = 4 * 2**20


def make_text_udf(
    factory: Callable[[], Callable[[str], Any]], ddl: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF of type ``ddl``. ``factory`` runs once per task and returns the per-text function."""
    result_type = DataType.fromDDL(ddl)

    @returning_memory
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_text = factory()
        for texts in batches:
            yield pa.array(
                [process_text(text.as_py()) for text in texts],
                to_arrow_type(result_type),
            )

    return F.arrow_udf(apply, result_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Wrap ``factory`` to run once per Python worker, caching its result in a broadcast value reused across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def with_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about ``SLICE_BYTES`` for jobs run in this context.

    Spark targets 10,000 rows per batch. For full documents that is tens of megabytes, with several copies off-heap.
    """
    return default_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def returning_memory(task: PartitionFunction[Batch]) -> PartitionFunction[Batch]:
    """Wrap ``task`` to release unused Arrow memory to the operating system when it finishes.

    Workers are reused across tasks, and Arrow's allocator would retain most of their peak memory in later stages.
    """

    @wraps(task)
    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            # Arrow only releases memory from its current default pool.
            for pool in (system_pool, default_pool):
                pa.set_memory_pool(pool)
                pool.release_unused()

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size`` bytes or list items in ``column``, to bound the size of derived arrays."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
            // size
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and data; the inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    if is_word.all():
        return parts
    return list_array(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        parts.values.filter(is_word),
    )


class CachedPieceEncoder:
    """Encodes lists of short strings as lists of token ids, encoding each distinct string only once.

    Caches the first ``capacity`` distinct strings it sees, which in practice include the most frequent ones.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 500_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        dict_array = texts.values.cast(pa.string()).dictionary_encode()
        # Look up the cached strings in the batch's smaller dictionary, whose hash table fits in the CPU cache.
        batch_indices = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(batch_indices >= 0)
        positions = np.full(len(dict_array.dictionary), -1)
        positions[batch_indices[cache_hits]] = np.arange(len(cache_hits))
        new_pieces = dict_array.dictionary.filter(positions < 0)
        positions[positions < 0] = len(cache_hits) + np.arange(len(new_pieces))

        new_ids = self._encode(new_pieces)
        if free_slots := self._capacity - len(self._pieces):
            self._pieces = pa.concat_arrays([self._pieces, new_pieces[:free_slots]])
            self._ids = pa.concat_arrays([self._ids, new_ids[:free_slots]])
        ids_by_piece = (
            pa.concat_arrays([self._ids.take(cache_hits), new_ids])
            .take(positions)
            .take(dict_array.indices)
        )
        return list_array(
            ids_by_piece.offsets.to_numpy()[texts.offsets.to_numpy()],
            ids_by_piece.values,
        )
