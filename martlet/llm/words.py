"""Words of whole Arrow batches as 64-bit hashes, without a Python loop.

All words of a batch are found and hashed with array operations over its
UTF-8 bytes. A word's hash depends on its bytes alone, so it is the same in
every batch, task and run. Two different words share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martlet.llm.batches import text_bytes

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Words parted by ASCII white space.
BETWEEN_BLANKS = np.ones(256, bool)
BETWEEN_BLANKS[[0x20, *range(0x09, 0x0E)]] = False

# Runs of digits, lower-case Latin letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 18), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """The words of all rows in order; row i has ``first[i]:first[i + 1]``.

    Word k is ``data[start[k]:stop[k]]``, with A-Z in lower case.
    """

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def bytes_of(self, which: np.ndarray) -> pa.Array:
        """The UTF-8 bytes of some words."""
        # Words and the gaps between them, all cut from the same buffer.
        cuts = np.append(np.stack([self.start, self.stop], 1).ravel(), len(self.data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts), pa.py_buffer(self.data)])
        return pieces.take(pa.array(2 * which))


def hash_words(column: pa.Array, kind: np.ndarray = BETWEEN_BLANKS) -> Words:
    """Words of each text after lower-casing A-Z; a null text has none."""
    data, ends = text_bytes(column)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(ends), np.int64), data, none, none)
    data = LOWER[data]
    inside = kind[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = True
    edge[ends] = True
    cuts = np.flatnonzero(edge)
    word = inside[cuts[:-1]]
    starts, stops = cuts[:-1][word], cuts[1:][word]
    up, down = powers(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_VALUES[data] * up, out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, ends), data, starts, stops)


class HashIndex:
    """A sorted set of hashes, with a bit table in front of the binary search."""

    def __init__(self, values: np.ndarray, bits: int = 22):
        self.values = np.unique(values)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.values >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and which member each is."""
        places = np.flatnonzero(self.table[hashes >> self.shift])
        if not len(places):
            return places, places
        member = np.searchsorted(self.values, hashes[places])
        member[member == len(self.values)] = 0
        same = self.values[member] == hashes[places]
        return places[same], member[same]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each place on, across row ends."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[k:k + count]
    return mix(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each row.

    A row with fewer words has its whole sequence as the one shingle, and a
    row without words has none.
    """
    whole = shingles(words.hashes, size)
    found = []
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if stop - start >= size:
            found.append(np.unique(whole[start:stop - size + 1]))
        else:
            found.append(shingles(words.hashes[start:stop], max(stop - start, 1)))
    return found
