"""Numpy helpers over Arrow text columns: row blocks, word spans and hashes of byte spans.

Texts stay UTF-8 bytes in one buffer with row offsets, as Arrow delivers them, so a block of
documents is handled by a few array operations instead of a loop over rows.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once; intermediate arrays take some tens of bytes per text byte.
BLOCK_BYTES = 2 << 20

#: Bytes of rows that Spark hands to a Python worker at once within ``small_batches``. Both sides hold a copy.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Bytes with A-Z lower-cased and all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the batches of jobs that run inside, then restores the session's setting."""
    former = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, former)


def return_memory() -> None:
    """Gives memory that this process has freed back to the system, instead of keeping it for later."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)


def frugal(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step``, a function for ``mapInArrow``, returning freed memory after each batch and at the end.

    Spark keeps Python workers for later tasks. Idle ones would hold as much as their largest step took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                return_memory()

        yield from step(each())
        return_memory()

    return run


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 row offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def row_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``limit`` bytes of text each; a longer text stands alone."""
    lengths = np.diff(text_buffer(batch.column(column))[1])
    start, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if held and held + length > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def one_row(**values: int | bytes) -> pa.RecordBatch:
    """A batch of one row with long and binary columns."""
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in values.values()], list(values))


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that are no separators; rows never join."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one-to-one)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the hash base, or of its inverse, modulo 2^64."""
    if len(_powers.get(inverse, ())) < count:
        steps = np.full(1 << count.bit_length(), _BASE_INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; feeds ``span_hashes``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=total[1:])
    return total


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal spans have equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(len(running), inverse=True)[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``width`` words; a row with fewer words gives its whole sequence."""
    counts = np.bincount(rows, minlength=n_rows)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    place = np.arange(len(words)) - first[rows]
    left = counts[rows] - place
    out = np.zeros(len(words), np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(3) + np.where(left > k, padded[k : k + len(words)], np.uint64(k + 1)))
    keep = (left >= width) | (place == 0)
    return out[keep], rows[keep]
