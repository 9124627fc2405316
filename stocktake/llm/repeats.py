"""Removal of byte strings that an earlier document already holds.

Every window of ``length`` bytes is assigned to an anchor, the 16-byte string
in it with the smallest hash, so equal windows have equal anchors wherever they
occur. Windows that follow each other with one anchor form a fragment. Every
window also holds half of its other bytes on the left or on the right of its
anchor, so fragments with a common window agree in the anchor with that many
bytes on one side. Batches of documents first learn which of these sides occur
elsewhere, then which whole fragments an earlier document has. Only fragments
that share a side but differ, the edges of copied passages, are sent as text;
their shards get a suffix array by induced sorting, and permuted common prefixes
show which windows are equal.

An anchor alone is short enough to be a common phrase. The larger a corpus is,
the more of its anchors occur twice, while sides stay rare outside of copies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.arrays import U, Texts, byte_sums, distinct, equal_runs, mix, positions, stretch, texts
from stocktake.llm.exchange import Asked, Route, answer_shared, ask, ask_texts, batch_of, bucket_count, ids, in_batches, with_answers
from stocktake.llm.suffixes import shares_prefix, suffix_array

_GRAM = 16
_SIDES, _COPIES, _EDGES = 1, 2, 3
_COPIED, _NEEDED = 1, 2
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


@dataclass
class Fragments:
    first: np.ndarray  # where its first window starts
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray  # number of the text
    sides: np.ndarray  # anchor with the bytes on its left and on its right, 0 where no window holds these


def fragments(t: Texts, length: int) -> Fragments:
    choices = length - _GRAM + 1
    half = choices // 2
    parts: list[tuple[np.ndarray, ...]] = []
    for lo, hi in t.slices():
        a, b = t.start[lo], t.end[hi - 1]
        if b - a < length:
            continue
        n = int(b - a)
        sums = byte_sums(t.buf[a:b])
        gram = mix(stretch(sums, slice(0, n - _GRAM + 1), slice(_GRAM, None)))
        bits = U(max(1, n.bit_length()))
        best = ((gram >> bits) << bits) | np.arange(len(gram), dtype=U)
        span = 1
        while span * 2 <= choices:
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        if span < choices:
            best = np.minimum(best[: span - choices], best[choices - span :])
        anchor = (best & ((U(1) << bits) - U(1))).astype(np.int64)
        whole = np.zeros(n + 1, np.int32)
        room = t.end[lo:hi] - t.start[lo:hi] >= length
        np.add.at(whole, t.start[lo:hi][room] - a, 1)
        np.add.at(whole, t.end[lo:hi][room] - a - length + 1, -1)
        anchor = np.where(np.cumsum(whole)[: len(anchor)] > 0, anchor, -1)
        new = np.append(True, anchor[1:] != anchor[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(anchor)))
        real = anchor[first] >= 0
        first, windows = first[real], windows[real]
        content = mix(stretch(sums, first, first + windows + length - 1) + windows.astype(U))
        at = anchor[first]
        left, right = at - half >= first, at + _GRAM + half <= first + windows + length - 1
        sides = np.zeros((len(at), 2), U)
        sides[left, 0] = mix(stretch(sums, at[left] - half, at[left] + _GRAM))
        sides[right, 1] = mix(stretch(sums, at[right], at[right] + _GRAM + half) + U(1))
        parts.append((first + a, windows, gram[at], content, np.searchsorted(t.start[lo:hi] - a, first, "right") - 1 + lo, sides))
    if not parts:
        none = np.zeros(0, np.int64)
        return Fragments(none, none, none.astype(U), none.astype(U), none, np.zeros((0, 2), U))
    return Fragments(*(np.concatenate(p) for p in zip(*parts, strict=True)))


class Batch:
    """What a batch knows; each pass repeats the steps before it."""

    def __init__(self, table: pa.Table, length: int):
        self.number, self.ids, self.texts = batch_of(table), ids(table), texts(table.column("text"))
        self.found = fragments(self.texts, length)
        self.sides, self.times = distinct(self.found.sides[self.found.sides > 0])
        self.by_side = Route(self.sides, self.buckets)

    buckets = 1

    def copies(self, known: pa.Table) -> None:
        """Distinct fragments with a side that occurs twice or more, each with
        the smallest id that has it here."""
        again = self.by_side.marked(known, _SIDES) | (self.times > 1)
        there = self.found.sides > 0
        there[there] = again[positions(self.sides, self.found.sides[there])]
        self.chosen = np.flatnonzero(there.any(axis=1))
        content, owner = self.found.content[self.chosen], self.ids[self.found.text[self.chosen]]
        order = np.lexsort((owner, content))
        first, run = equal_runs(content[order])
        self.each = np.empty(len(order), np.int64)
        self.each[order] = run
        self.one = self.chosen[order[first]]
        self.owner = owner[order[first]]
        self.by_copy = Route(self.found.anchor[self.one], self.buckets)

    def edges(self, known: pa.Table) -> None:
        detail = np.zeros(len(self.one), np.uint8)
        for at, value in self.by_copy.answers(known, _COPIES):
            detail[at] = value
        self.copied = detail == _COPIED
        self.needed = np.flatnonzero(detail == _NEEDED)
        self.by_edge = Route(self.found.anchor[self.one[self.needed]], self.buckets)


def _answer_copies(table: pa.Table) -> pa.Table:
    asked = Asked(table, U)
    sides, owner = asked.plane("extra", np.uint32).reshape(-1, 2), asked.owners()
    order = np.lexsort((owner, asked.keys))
    first, run = equal_runs(asked.keys[order])
    detail = np.zeros(len(order), np.uint8)
    detail[order[owner[order] > owner[order][first][run]]] = _COPIED
    leads = order[first]
    for side in sides[leads].T:
        values, times = distinct(side)
        detail[leads[(side > 0) & (times[positions(values, side)] > 1)]] = _NEEDED
    chosen = np.flatnonzero(detail)
    return asked.answer(chosen, _COPIES, detail[chosen])


def earlier_windows(text: np.ndarray, width: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For strings end to end in ``text``: the string and offset of each
    window of ``length`` bytes that a string of a smaller owner also has."""
    order = suffix_array(text, length)
    start = np.cumsum(width) - width
    string = np.repeat(np.arange(len(width)), width)
    fits = np.arange(len(text)) + length <= (start + width)[string]
    order = order[fits[order]]
    if not len(order):
        return order, order
    new = np.append(True, ~shares_prefix(text, order, length))
    owners = owner[string[order]]
    least = np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
    at = np.sort(order[owners > least])
    return string[at], at - start[string[at]]


def _answer_edges(length: int, table: pa.Table) -> pa.Table:
    """Windows that earlier documents have, as runs: the offset of the first
    one in its string and how many follow each other."""
    entries = Asked(table.set_column(table.column_names.index("keys"), "keys", table.column("extra")))
    text = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8)
    string, offset = earlier_windows(text, entries.keys.astype(np.int64), entries.owners(), length)
    first, _ = equal_runs(string, offset - np.arange(len(offset)))
    runs = np.column_stack([offset[first], np.diff(np.append(first, len(offset)))])
    return entries.answer(string[first], _EDGES, runs.astype(np.uint8))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each document every byte covered by a string of ``length``
    bytes that a document with a smaller ``doc_id`` also contains.

    Returns per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes, end to
    end; binary, since a cut may fall inside a character). Texts are UTF-8;
    strings are judged on the input, and matches never cross documents. A null
    text is empty; a null id ranks last; rows that share an id do not remove
    each other's text. Other columns are ignored. ``length`` is 24 to 255.
    """
    if not 24 <= length <= 255:
        raise ValueError("length must be 24 to 255 bytes")
    batched = in_batches(docs)
    buckets = bucket_count(docs)

    def prepare(table: pa.Table) -> Batch:
        Batch.buckets = buckets
        return Batch(table, length)

    def ask_sides(table: pa.Table) -> pa.Table:
        b = prepare(table)
        return b.by_side.ask(b.number, _SIDES, b.sides.astype(np.uint32))

    def ask_copies(table: pa.Table, known: pa.Table) -> pa.Table:
        b = prepare(table)
        b.copies(known)
        f = b.found
        return b.by_copy.ask(b.number, _COPIES, f.content[b.one], f.sides[b.one].astype(np.uint32), b.owner)

    def ask_edges(table: pa.Table, known: pa.Table) -> pa.Table:
        b = prepare(table)
        b.copies(known)
        b.edges(known)
        one = b.one[b.needed]
        return ask_texts(b.number, _EDGES, b.by_edge, b.texts.buf, b.found.first[one], b.found.windows[one] + length - 1, b.owner[b.needed])

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        b = prepare(table)
        b.copies(known)
        b.edges(known)
        f, t = b.found, b.texts
        whole = (b.ids[f.text[b.chosen]] > b.owner[b.each]) | b.copied[b.each]
        start = [f.first[b.chosen][whole]]
        end = [start[0] + f.windows[b.chosen][whole] + length - 1]
        place = np.full(len(b.one), -1, np.int64)
        place[b.needed] = np.arange(len(b.needed))
        open_at = np.flatnonzero(~whole & (place[b.each] >= 0))
        open_at = open_at[np.argsort(place[b.each[open_at]], kind="stable")]
        edge = place[b.each[open_at]]
        for at, runs in b.by_edge.answers(known, _EDGES):
            offset, windows = runs.reshape(-1, 2).astype(np.int64).T
            lo, hi = np.searchsorted(edge, at, "left"), np.searchsorted(edge, at, "right")
            times = hi - lo
            entry = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
            start.append(f.first[b.chosen[open_at[entry]]] + np.repeat(offset, times))
            end.append(start[-1] + np.repeat(windows, times) + length - 1)
        size = len(t.buf) + 1
        depth = np.bincount(np.concatenate(start), minlength=size).astype(np.int32) - np.bincount(np.concatenate(end), minlength=size).astype(np.int32)
        gone = np.cumsum(depth, dtype=np.int32)[:-1] > 0
        rows = []
        for i in range(len(t)):
            here = gone[t.start[i] : t.end[i]]
            removed = int(np.count_nonzero(here))
            spans = int(np.count_nonzero(here[1:] & ~here[:-1]) + here[0]) if removed else 0
            rows.append((len(here), removed, spans, (t.of(i)[~here] if removed else t.of(i)).tobytes()))
        columns = list(zip(*rows, strict=True))
        return pa.table(
            [table.column("doc_id").combine_chunks(), *(pa.array(list(c), pa.int64()) for c in columns[:3]), pa.array(list(columns[3]), pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    sides = ask(batched, ask_sides, answer_shared)
    copies = ask(batched, ask_copies, _answer_copies, sides)
    edges = ask(batched, ask_edges, lambda table: _answer_edges(length, table), sides.unionAll(copies))
    return with_answers(batched, sides.unionAll(copies).unionAll(edges), cut, KEPT)


def removal_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` takes from each document, with a digest of the rest."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
