"""Counts over stretches of text, for many texts at once."""

from __future__ import annotations

import numpy as np

from plateful.llm.words import Words, mix, row_of, shingles


def byte_set(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_set("0123456789")
SYMBOLS = byte_set("#*$%&|<>")
PUNCTUATION = byte_set("!\"'(),-./:;?@[\\]^_`{}~+=")
STOPS = byte_set(".!?:;")
#: Bytes that begin a character: all but the continuation bytes of UTF-8.
CHARACTERS = np.array([b & 0xC0 != 0x80 for b in range(256)])


def count_in(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many items are marked in each stretch [start, end)."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return sums[ends] - sums[starts]


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Marks the words inside any run of ``size`` words that its own text has more than once."""
    n = len(words.hashes)
    marked = np.zeros(n, bool)
    if n < size:
        return marked
    row = row_of(words.bounds)
    start = np.flatnonzero(row[: n - size + 1] == row[size - 1 :])
    key = shingles(words.hashes, size)[start] ^ mix(row[start].astype(np.uint64))
    order = np.argsort(key)
    ordered = key[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start[twice], 1)
    np.add.at(edges, start[twice] + size, -1)
    return np.cumsum(edges[:-1]) > 0


def repeats_near(words: Words) -> np.ndarray:
    """Marks words equal to one of the two before them in the same text."""
    h, row = words.hashes, row_of(words.bounds)
    marked = np.zeros(len(h), bool)
    for back in (1, 2):
        marked[back:] |= (h[back:] == h[:-back]) & (row[back:] == row[:-back])
    return marked
