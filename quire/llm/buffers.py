"""Whole columns of text as byte arrays: word positions and hashes without Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once; the working arrays of a block hold eight bytes for each of them.
BLOCK_BYTES = 1 << 20
WHITE_SPACE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]

IS_SPACE = np.zeros(256, bool)
IS_SPACE[WHITE_SPACE] = True
# Gaps between words when punctuation and digits count as gaps too.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[np.r_[65:91, 97:123, 128:256]] = False
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32

# An odd base has an inverse modulo 2**64, so the hash of any substring follows from prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


class Prefix(NamedTuple):
    """Prefix sums of a byte block or of hashes, from which any substring's 64-bit hash follows."""

    sums: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Prefix:
        return cls.over(BYTE_VALUES[block])

    @classmethod
    def over(cls, values: np.ndarray) -> Prefix:
        size = 1 << max(20, int(len(values)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return cls(sums, down)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of block[start:end]; equal strings have equal hashes."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the len + 1 row offsets into them; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, 8 * column.offset)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes, each of one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of many texts in order: their hashes, byte ranges, and each row's first word."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE, size: int = BLOCK_BYTES) -> Words:
    """Words of every row, A-Z lower-cased: runs of bytes other than ``gaps``, by default white space.

    Works in slices that end between words, so that a very long text needs little more
    memory than its own words.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + size, len(data))
        if stop < len(data):
            stop = _gap_near(data, at, stop)
        part = LOWER_CASE[data[at:stop]]
        solid, breaks = ~gaps[part], cut[at + 1 : stop]
        begins, finishes = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | breaks
        finishes[:-1] &= ~solid[1:] | breaks
        start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        hashes.append(mixed(Prefix.of(part).hash(start, end)))
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    if not starts:
        nothing = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), nothing, nothing, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets))


def _gap_near(data: np.ndarray, at: int, stop: int) -> int:
    """The end of the last white space in data[at:stop], or else of the first one after it."""
    gaps = np.flatnonzero(IS_SPACE[data[at:stop]])
    if len(gaps):
        return at + int(gaps[-1]) + 1
    while stop < len(data):
        gaps = np.flatnonzero(IS_SPACE[data[stop : stop + BLOCK_BYTES]])
        if len(gaps):
            return stop + int(gaps[0]) + 1
        stop += BLOCK_BYTES
    return len(data)
