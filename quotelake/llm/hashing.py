"""Hashes of words and byte strings, computed for whole Arrow batches at once.

Texts are handled as one flat array of UTF-8 bytes with the position where
each document begins.  A prefix polynomial hash (mod 2^64, with an odd and so
invertible base) gives the hash of any stretch of bytes from two look-ups.
Letters A-Z hash like a-z where a byte table says so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random number for each byte, and the same with A-Z valued like a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

#: Bytes that belong to words: all but white space, or letters, digits and non-ASCII text.
SPACED = np.ones(256, bool)
SPACED[_WHITE_SPACE] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(base: int) -> np.ndarray:
                out = np.full(n, base, np.uint64)
                out[0] = 1
                return np.multiply.accumulate(out)

            self.up, self.down = powers(BASE), powers(pow(BASE, -1, 2**64))
        return self.up, self.down


_powers = _Powers()


class PrefixHash:
    """Hash of any stretch of ``data`` in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end], elementwise; not mixed, so near texts can have near hashes."""
        return (self.sums[end] - self.sums[start]) * self.down[start]


def flat_texts(column: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """first row, end row, bytes and document offsets (one more than rows) of chunks of a text column.

    A chunk has about ``most`` bytes, or one document if that is longer.  NULL is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    if not len(column):
        return
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(places, places[first] + most, side="right")) - 1)
        yield first, end, data[places[first] : places[end]], places[first : end + 1] - places[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start and end of each word in ``data``, and the number of the first word of each document."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + words[i : i + len(out)]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out
