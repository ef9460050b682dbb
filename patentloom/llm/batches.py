"""Helpers for processing Arrow string arrays in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048
WORD_SLICE_BYTES = 256 << 10
WORD_CACHE_BYTES = 48 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    Spark's default batch is sixteen times larger, and several copies of it are held off-heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, SLICE_BYTES * 3 // 4)


def sliced_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    *inputs: Column | str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel (Arrow arrays in, one Arrow array out) as a UDF over size-bounded slices.

    ``kernel_factory`` runs once per task, so the kernel can hold lookup tables and caches. Slices
    are sized by the first input, which must be a string or array column.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], most_bytes):
                yield kernel(*(column[row_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(*inputs)


def iter_slices(
    values: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of strings or lists within both limits. An oversized value is sliced alone."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = np.searchsorted(offsets, offsets[start] + most_bytes, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + most_rows))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offset of each string."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the offset of each list, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed(lists: pa.ListArray) -> pa.Array:
    """Serialise each list of ids to bytes as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_lists(lists)
    id_arrays = np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
    return pa.array([id_array.tobytes() for id_array in id_arrays], pa.binary())


class WordCache:
    """Encodes lists of words as lists of ids, caching the result for each distinct word.

    ``encode_fn`` receives at most ``most_bytes`` of uncached words per call. When the cache is
    full, the newer half is evicted, because the words seen first tend to be the most frequent.
    """

    def __init__(self, encode_fn: Kernel, most_bytes: int = WORD_SLICE_BYTES) -> None:
        self._translate = encode_fn
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        words, text_offsets = flatten_lists(texts)
        n_cached = len(self._words)
        # Dictionary encoding uses first-seen order, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words, new_words = encoded.dictionary, encoded.dictionary[n_cached:]
        slices = iter_slices(new_words, self._most_bytes, most_rows=len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, *(self._translate(new_words[s]) for s in slices)]
        )
        ids, word_offsets = flatten_lists(self._ids.take(encoded.indices[n_cached:]))
        return to_list_array(ids, word_offsets[text_offsets])
