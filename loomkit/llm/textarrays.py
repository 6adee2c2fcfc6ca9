"""Word and substring fingerprints of many texts at once, on whole Arrow batches.

A batch of strings arrives from Spark as one UTF-8 buffer with offsets. The
functions here work on that buffer with numpy, so no text becomes a Python
object and the cost per byte is a few array operations.

A *word* is a maximal run of bytes other than space and 0x09-0x0D. Those bytes
never occur inside a multi-byte UTF-8 character, so words are the same on bytes
and on characters.

Fingerprints are 64-bit: a polynomial over random byte values, with prefix sums,
so the fingerprint of any substring costs one subtraction and one product.
Callers that decide on equality alone combine two of them (``seed`` 0 and 1).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
"""Texts are worked on in slices of about this many bytes (one text at least)."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class Texts:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of ``column`` in slices of about ``size`` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        part = offsets[first : last + 1]
        yield Texts(first, data[part[0] : part[-1]], part - part[0])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z as a-z; other bytes as they are."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed + 20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the next slice."""
    if seed not in _powers or len(_powers[seed][0]) < n:
        n = max(n, SLICE_BYTES + (SLICE_BYTES >> 3))
        base = _BASES[seed]
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(n, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[seed] = (tables[0], tables[1])
    return _powers[seed]


class Fingerprints:
    """Fingerprints of any substrings of ``data``: bytes, or 64-bit values such as words' fingerprints."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        powers, self._inverse = _power_tables(seed, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = data if data.dtype == np.uint64 else _byte_values(seed)[data]
        np.cumsum(values * powers[: len(data)], out=self._sums[1:])

    def runs(self, length: int) -> np.ndarray:
        """A value for every substring of ``length`` bytes, in order; comparable only with each other."""
        count = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:count]) * self._inverse[:count]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One value for each ``data[start:end]``; the length takes part."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """Words of a slice: byte range of each, and ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(texts: Texts) -> Words:
    """Where the words of each text begin and end; a word never spans two texts."""
    inside = ~_SPACE[texts.data]
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[texts.offsets] = True
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def grams(word_hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``n`` words within one text, and the first word of each."""
    total = max(0, len(word_hashes) - n + 1)
    value = np.zeros(total, dtype=np.uint64)
    for k in range(n if total else 0):
        value = value * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k : k + total]
    first = np.flatnonzero(owner[:total] == owner[len(owner) - total :])
    return mix(value[first]), first
