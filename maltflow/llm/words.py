"""Words of whole Arrow text columns as flat numpy arrays, with 64-bit hashes.

Texts stay in one byte buffer: words are byte ranges found with a table of
word bytes, which works on UTF-8 because every byte of a non-ASCII character
counts as a word byte.  Nothing here loops over words or texts in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to words: everything but ASCII white space.
PRINTED = np.ones(256, bool)
PRINTED[[0x20, *range(0x09, 0x0E)]] = False

# ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 6364136223846793005
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Random codes of the bytes, in two sets that give independent hashes.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Powers of the hash base that a worker keeps; longer texts work out their own.
_KEPT_POWERS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables


@cache
def _kept_powers() -> list[np.ndarray]:
    return _powers(_KEPT_POWERS)


def _power_tables(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse."""
    return _kept_powers() if n <= _KEPT_POWERS else _powers(n)


class Words:
    """The words of some texts: byte ranges ``start``/``end`` in ``data``, and
    ``first``, the index of each text's first word (one more entry at the end)."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = PRINTED, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]] if body else np.zeros(0, np.uint8)
        self.raw = data
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        inside = word_bytes[data]
        # A text's first byte never continues the word before it.
        opens = np.zeros(len(data) + 1, bool)
        opens[self.offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | opens[1:-1]
        ends[:-1] &= ~inside[1:] | opens[1:-1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, kind: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes; kinds 0 and 1 are independent."""
        if not len(self):
            return np.zeros(0, np.uint64)
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[kind][self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the index of each window's first word.
    Windows never cross from one text into the next."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += hashes[k: n + k]
    counts = np.diff(first)
    left = np.repeat(first[1:], counts)[:n] - np.arange(n)  # words from here to the text's end
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def range_hashes(hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of the words in each range, whatever its length."""
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[start + length] - sums[start]) * inverse[start] + length.astype(np.uint64))


def slices(texts: pa.Array, most_bytes: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges that together cover all texts, each holding at most ``most_bytes`` bytes
    or a single text, so that memory stays bounded whatever the batch holds."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(lengths)])
    begin = 0
    while begin < len(lengths):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + most_bytes, side="right")) - 1)
        yield begin, end
        begin = end
    # Arrow keeps freed memory to itself, and workers stay alive between tasks.
    pa.default_memory_pool().release_unused()


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths: each member's group, and its place in the group."""
    group = np.repeat(np.arange(len(lengths)), lengths)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def covered(total: int, start: np.ndarray, length) -> np.ndarray:
    """Which of ``total`` places lie in any of the ranges."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0
