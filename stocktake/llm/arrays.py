"""Numpy views of a column of texts, used inside Spark tasks.

A column arrives from Arrow as one byte buffer with offsets. Everything here
works on that buffer at once: no Python object is made per word or per byte.
Hashes are polynomials over 64-bit numbers, so the hash of any stretch is a
difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(65).integers(0, 2**64, 256, dtype=U)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 18)
        rows = []
        for factor in (base, pow(base, -1, 2**64)):
            p = np.full(size, factor, U)
            p[0] = 1
            rows.append(np.multiply.accumulate(p))
        have = _powers[base] = (rows[0], rows[1])
    return have[0][:n], have[1][:n]


def running(values: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Running sums of ``values`` weighted by powers of ``base``."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(len(values), base)[0], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, base: int = _BASE) -> np.ndarray:
    """Hashes of the stretches [start, end) of the values behind ``sums``."""
    return (sums[end] - sums[start]) * powers(len(sums), base)[1][start]


@dataclass
class Texts:
    """Texts of a batch: text ``i`` is ``buf[start[i]:end[i]]``; null texts are empty."""

    buf: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def of(self, i: int) -> np.ndarray:
        return self.buf[self.start[i] : self.end[i]]

    def slices(self, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
        """Ranges of texts of about ``limit`` bytes, so that temporary arrays
        stay small; a longer text is a range of its own."""
        lo = 0
        while lo < len(self):
            hi = max(lo + 1, int(np.searchsorted(self.end, self.start[lo] + limit, "right")))
            yield lo, hi
            lo = hi


def texts(column: pa.ChunkedArray | pa.Array) -> Texts:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    buf = buf[at[0] : at[-1]]
    start, end = at[:-1] - at[0], at[1:] - at[0]
    if column.null_count:
        end = np.where(column.is_null().to_numpy(zero_copy_only=False), start, end)
    return Texts(buf, start, end)


def words(t: Texts, lo: int, hi: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts ``lo`` to ``hi`` and, for each text, where
    its words begin in that array (one more entry at the end). Words are
    separated by space, tab, line feed, vertical tab, form feed and return."""
    a, b = t.start[lo], t.end[hi - 1]
    x = t.buf[a:b]
    if lower:
        x = np.where((x >= 65) & (x <= 90), x | 32, x)
    gap = _SPACE[x]
    before = np.ones(len(x) + 1, bool)
    before[1:] = gap
    edges = np.concatenate([t.start[lo:hi], t.end[lo:hi]]) - a
    before[edges] = True
    first = np.flatnonzero(~gap & before[:-1])
    after = np.ones(len(x) + 1, bool)
    after[:-1] = gap
    after[edges] = True
    last = np.flatnonzero(~gap & after[1:]) + 1
    sums = running(_BYTE[x])
    h = mix(stretch(sums, first, last) + (last - first).astype(U))
    return h, np.concatenate([np.searchsorted(first, t.start[lo:hi] - a), [len(first)]])


def byte_sums(x: np.ndarray) -> np.ndarray:
    return running(_BYTE[x])


def equal_runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For arrays sorted together: where each run of equal keys begins, and
    the number of the run that each entry belongs to."""
    n = len(sorted_keys[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new), np.cumsum(new) - 1


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` and how often each occurs."""
    keys = np.sort(keys)
    first, _ = equal_runs(keys)
    return keys[first], np.diff(np.append(first, len(keys)))


def positions(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys`` stands in ``sorted_keys`` (all are present)."""
    return np.searchsorted(sorted_keys, keys)
