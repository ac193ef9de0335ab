"""Vectorised word splitting for Arrow batches of texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Upper-case A-Z become lower case unless asked
otherwise; other characters are untouched. A batch's words are returned as
codes into the distinct words of the batch, so that per-word Python work is
done once for each distinct word and everything per occurrence stays in numpy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

# Text bytes handled at once. One longer text is still taken whole.
SLICE_BYTES = 4 << 20
# For steps that judge each text by itself. Counting steps shuffle less with larger slices; these only need more memory.
ROW_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    row_starts: np.ndarray  # first word of each row, and the total at the end
    codes: np.ndarray  # for each word, its index in distinct
    distinct: pa.Array  # binary

    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))


def release_memory() -> None:
    """Give freed memory back to the system; allocators keep most of it for later, while other processes may need it now."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing_memory(process: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``process``, and then a release of its memory: Spark keeps the Python process of a task for later tasks."""

    @wraps(process)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from process(batches)
        release_memory()

    return run


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no slice of several rows holds over ``most`` bytes of text; memory is released after each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            release_memory()
            start = stop


def split_words(texts: pa.Array, lower: bool = True, white: np.ndarray = _WHITE) -> Words:
    """The words of each text; a null text has none."""
    data, bounds = text_bytes(texts)
    space = white[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    solid = np.concatenate([[0], np.cumsum(~space, dtype=np.int64)])
    offsets = np.append(solid[starts], solid[-1]).astype(np.int32)
    packed = (_LOWER if lower else _SAME)[data[~space]]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    encoded = words.dictionary_encode()
    return Words(np.searchsorted(starts, bounds), encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each text begins and ends in them."""
    plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(plain):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[plain.offset : plain.offset + len(plain) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def sums_by_row(values: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; 0 for a row without words."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[row_starts[1:]] - total[row_starts[:-1]]
