"""Suffix arrays by induced sorting, with numpy doing each bucket at once."""

from __future__ import annotations

import numpy as np

_PACK = 7  # symbols of nine bits (byte and type) in one 64-bit word


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows compared by the first key, then the second."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Suffix types: True where a suffix is smaller than the one after it.
    Within a run of one byte, the byte after the run decides."""
    n = len(text)
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.zeros(len(last), bool)
    rises[:-1] = text[last[:-1]] < text[last[:-1] + 1]
    return np.repeat(rises, np.diff(np.append(-1, last)))


def _leftmost_order(text: np.ndarray, small: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at the leftmost-smaller positions ``at``, in order of
    their first ``depth`` bytes. The substrings between these positions get
    names by rank; the string of names is then sorted by doubling."""
    typed = np.concatenate([(text.astype(np.uint64) << np.uint64(1)) | small, np.zeros(_PACK, np.uint64)])
    width = np.append(at[1:] - at[:-1] + 1, len(text) - at[-1])
    name = np.zeros(len(at), np.int64)
    for done in range(0, int(width.max()), _PACK):
        word = np.zeros(len(at), np.uint64)
        for k in range(done, done + _PACK):
            here = typed[np.minimum(at + k, len(typed) - 1)]
            word = (word << np.uint64(9)) | np.where(k < width, here, 0).astype(np.uint64)
        name = _ranks(name, word)
    step = 1
    while step * 2 <= depth + 2 and name.max() < len(name) - 1:
        name = _ranks(name, np.append(name[step:] + 1, np.zeros(min(step, len(name)), np.int64))[: len(name)])
        step *= 2
    return at[np.argsort(name, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of the byte array ``text``, ordered by
    at least their first ``depth`` bytes; the end of the text ranks lowest."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    small = _smaller_than_next(text)
    at = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = _leftmost_order(text, small, at, depth) if len(at) else at
    present = np.flatnonzero(np.bincount(text, minlength=256))

    def deal(found: np.ndarray, to: list[list[np.ndarray]]) -> None:
        byte = text[found]
        found = found[np.argsort(byte, kind="stable")]
        counts = np.bincount(byte, minlength=256)
        ends = np.cumsum(counts)
        for b in np.flatnonzero(counts):
            to[b].append(found[ends[b] - counts[b] : ends[b]])

    def induced(bucket: int, blocks: list[np.ndarray], kind: bool, to: list[list[np.ndarray]]) -> np.ndarray:
        """The whole part of a bucket: what it was dealt, and what its own
        members put behind them; all others found go to their buckets."""
        front, part = np.concatenate([*blocks, np.zeros(0, np.int64)]), []
        while len(front):
            part.append(front)
            before = front[front > 0] - 1
            before = before[small[before] == kind]
            own = text[before] == bucket
            deal(before[~own], to)
            front = before[own]
        return np.concatenate([*part, np.zeros(0, np.int64)])

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    deal(seeds, seeded)
    larger[text[-1]].append(np.array([n - 1]))
    falling = {}
    for b in present:
        falling[b] = induced(b, larger[b], False, larger)
        before = np.concatenate([*seeded[b], np.zeros(0, np.int64)]) - 1
        deal(before[(before >= 0) & ~small[before]], larger)
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for b in present[::-1]:
        rising = induced(b, smaller[b], True, smaller)
        before = falling[b][::-1] - 1
        before = before[before >= 0]
        deal(before[small[before]], smaller)
        out.append(np.concatenate([falling[b], rising[::-1]]))
    return np.concatenate(out[::-1])


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each entry of ``order`` but the first: whether its suffix and the
    one before it have ``length`` bytes in common. Worked out in text order
    (permuted common prefixes), so that neighbouring positions are read
    together; both suffixes must be at least that long."""
    word = np.zeros(len(text), np.uint64)
    for k in range(8):
        word[: len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    for k in [*range(0, length - 8, 8), length - 8]:
        at = at[word[at + k] == word[before[at] + k]]
    same = np.zeros(len(text), bool)
    same[at] = True
    return same[order[1:]]
