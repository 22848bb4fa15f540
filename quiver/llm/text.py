"""Words, word hashes and rolling window hashes of whole Arrow text batches.

A word is a run of characters other than the space and the controls 9 to 13.
Those are single bytes in UTF-8, so words are found on the bytes of a batch
with NumPy, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``limit`` text bytes; a longer text makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends, start = np.cumsum(sizes.to_numpy(zero_copy_only=False)), 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``; text ``t`` has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts); NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]] if body is not None and len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(column: pa.Array) -> Words:
    """All words of a string column."""
    data, offsets = text_bytes(column)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner + 1]
    closes[inner - 1] = solid[inner]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``values[start:end]``; equal spans hash alike wherever they stand."""
    if len(_powers[0]) <= len(values):
        n = max(1 << 20, 2 * len(values))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(_BYTE[words.data], words.start, words.end)


def windows(words: Words, length: int) -> np.ndarray:
    """First words of all windows of ``length`` words that stay within one text."""
    at = np.arange(len(words.start))
    return at[at + length <= np.repeat(words.first[1:], words.counts)]
