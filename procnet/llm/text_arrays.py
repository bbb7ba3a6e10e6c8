"""Arrow text columns as flat byte arrays, with word bounds and rolling hashes over them.

The operators that look at every word or byte of a corpus work on these arrays inside
their tasks: one NumPy pass over a few megabytes of text at a time, never a Python loop
per character. A word is a run of ASCII letters, digits and non-ASCII characters; hashes
ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_codes = np.arange(256)
IS_WORD = ((_codes >= 0x80) | ((_codes >= 0x30) & (_codes <= 0x39))
           | ((_codes >= 0x41) & (_codes <= 0x5A)) | ((_codes >= 0x61) & (_codes <= 0x7A)))
_lower = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits (a one-to-one map)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = EXACT_CODES[_lower]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, CHUNK_BYTES + 1), _powers(_INVERSE, CHUNK_BYTES + 1)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 .. size - 1.

    Those for a usual run of texts are kept; a single longer text has its own for a while.
    """
    if size > CHUNK_BYTES + 1:
        return _powers(_BASE, size), _powers(_INVERSE, size)
    forward, back = _kept_powers()
    return forward[:size], back[:size]


class RollingHash:
    """Hashes of any byte range of ``data`` in constant time each, equal for equal content."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = EXACT_CODES):
        forward, self._back = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * forward[:-1], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range ``data[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, width: int) -> np.ndarray:
        """One hash per window of ``width`` bytes, by its start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._back[:count])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and the bounds of its rows (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: (first row, end row, bytes, row bounds)."""
    data, bounds = text_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the bounds of each row's words among them."""
    inside = IS_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside.copy()
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside.copy()
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word, the same for words that differ only in the case of A-Z."""
    return RollingHash(data, FOLDED_CODES).ranges(starts, ends)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive values, by its first value."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + values[i:i + count]
    return mix(out)


def as_long(values: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed longs that Spark columns hold."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def large_text(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
