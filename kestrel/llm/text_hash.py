"""Vectorised hashing of whole texts inside Arrow batches.

All texts of a slice are laid out in one byte buffer with a line feed after
each text, so word and window hashes of every position come from a few numpy
passes instead of Python loops over characters. A window hash is the
difference of two prefix sums, so it takes the same time for any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
#: bytes that separate words: space and 0x09 to 0x0D
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, everything else unchanged
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, U64)
        table[0] = 1
        _powers[name] = table = np.cumprod(table, dtype=U64)
    return table[:n]


class WindowHasher:
    """Hashes of any ``[start, end)`` window of a byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, U64)
        np.cumsum(_BYTE_CODES[data] * _power_table("up", _BASE, n), out=self._sums[1:])
        self._down = _power_table("down", pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(U64))

    def every(self, width: int) -> np.ndarray:
        """The hash of each window of ``width`` bytes."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:width + n] - self._sums[:n]) * self._down[:n] + U64(width))


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices of bounded size.

    Yields ``(first_row, data, starts)``: ``data`` holds the UTF-8 bytes of the
    slice's texts, each followed by one line feed, and text ``i`` of the slice
    takes ``data[starts[i] : starts[i + 1] - 1]``. Null texts count as empty. A
    text longer than ``max_bytes`` gets a slice of its own.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        part = texts.slice(first, last - first).to_pylist()
        data = np.frombuffer("\n".join([t or "" for t in part] + [""]).encode(), np.uint8)
        yield first, data, np.concatenate([[0], ends[first:last] - done])
        first = last


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a slice."""
    change = np.diff(SEPARATOR[data].astype(np.int8), prepend=np.int8(1))
    return np.flatnonzero(change == -1), np.flatnonzero(change == 1)
