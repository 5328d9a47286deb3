"""Splitting Arrow text columns into hashed words, many texts at once.

Tasks that only compare or count words do not need them as Python strings.
This module finds the words of a whole Arrow column with numpy and gives each a
64-bit hash, so the cost per word is a few vectorised operations.  Hashes
depend on the word alone: every task, executor and run gives the same value.

A word is a run of bytes that its byte table does not mark as separators.
Characters beyond ASCII are stored as bytes from 0x80 up, so tables that keep
all of those never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are taken in groups of about this many bytes, which bounds the arrays.
GROUP_BYTES = 1 << 22
# Hashes are computed over stretches of this many bytes, which fit the CPU cache.
_STRETCH = 1 << 16

_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit affects every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A value for each byte, 0 for separators; A-Z share those of a-z if ``lower``."""
    table = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words between white space, lower-cased.
SPACED = byte_table(SPACES)
#: Words between white space, as written.
SPACED_EXACT = byte_table(SPACES, lower=False)
#: Words of ASCII letters, digits and all characters beyond ASCII, lower-cased.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Texts(NamedTuple):
    """Consecutive rows of a text column: their bytes, and each row's bounds in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The words of a ``Texts``: byte bounds, hashes, and each row's bounds in these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_groups(column: pa.Array | pa.ChunkedArray, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The column in groups of rows of about ``group_bytes``; a longer text is a group of its own.

    Nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + group_bytes, side="right")) - 1)
        stop = min(stop, n)
        yield Texts(row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, _STRETCH + 1024)
        made = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, np.uint64(base))
            table[0] = 1
            made.append(np.cumprod(table, dtype=np.uint64))
        _powers[:] = made
    return _powers[0], _powers[1]


def split_words(texts: Texts, table: np.ndarray) -> Words:
    """The words of the texts by a byte table such as ``SPACED``."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    word = (table != 0)[data]
    begin, finish = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    finish[:-1] &= ~word[1:]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begin[heads] = word[heads]
    tails = heads[heads > 0] - 1
    finish[tails] = word[tails]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _STRETCH, side="right")))
        size = int(ends[j - 1] - low)
        power, inverse = _power_tables(size)
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * power[:size], out=running[1:])
        s = starts[i:j] - low
        hashes[i:j] = (running[ends[i:j] - low] - running[s]) * inverse[s]
        i = j
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + count]
    return mix(out)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row that each item belongs to, given the rows' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def text_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each row's word sequence, to tell rows that repeat an id apart."""
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(place.view(np.uint64))), dtype=np.uint64)])
    return (sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64)
