"""Removal of word windows that already occurred earlier in the corpus.

Texts are recompressed: in each round, short runs of one token and then pairs
of neighbouring tokens get a new name. A name is a hash of what it stands for,
so all tasks of a round name globally without a dictionary. Whether two tokens
are joined depends only on the few words around them; equal passages therefore
break at the same places in their interior, wherever they occur. Each such
break and the words around it form a high-level symbol. A window can only
repeat if the symbol at its first interior break does, so one exchange of
symbols finds the long repeats, and a second one compares the whole windows
there.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.arrays import U, Texts, distinct, equal_runs, mix, positions, running, stretch, texts, words
from stocktake.llm.exchange import Asked, Route, answer_shared, ask, batch_of, bucket_count, ids, in_batches, with_answers

_REACH = 8  # words on either side that a break depends on, see breaks()
_WIDEST = 5  # words in a final symbol
_SYMBOLS, _WINDOWS = 1, 2
_SECOND = 0xD1342543DE82EF95
KEPT = "doc_id long, n_words long, n_removed long, kept string"


def breaks(token: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Word positions where the recompressed text has a symbol boundary.

    ``opens`` marks the first word of each text. A run of exactly two equal
    words is named first: that looks at two words on either side. Joining a
    pair then looks at both symbols whole, which adds the length of one (2,
    then 4 words), so a break depends on 8 words on either side. Symbols stay
    within 5 words: any 5 positions in a row hold a break.
    """
    start, name, size = np.arange(len(token)), token, np.ones(len(token), np.int64)
    for level in range(3):
        if len(start) < 2:
            break
        inside = ~opens[start[1:]]
        if level == 0:
            equal = np.concatenate([[False], (name[1:] == name[:-1]) & inside, [False]])
            join = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            left = ((name >> U(17 + level)) & U(1)).astype(bool)
            join = left[:-1] & ~left[1:] & inside & (size[:-1] + size[1:] <= _WIDEST)
        head = np.flatnonzero(join)
        name, size = name.copy(), size.copy()
        name[head] = mix(name[head] * U(3) + name[head + 1] + U(level))
        size[head] += size[head + 1]
        keep = np.ones(len(start), bool)
        keep[head + 1] = False
        start, name, size = start[keep], name[keep], size[keep]
    return start


class Batch:
    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.buckets, self.window = buckets, window
        self.number, self.ids, self.texts = batch_of(table), ids(table), texts(table.column("text"))
        tokens, begins, total = [], [], 0
        for lo, hi in self.texts.slices():
            h, at = words(self.texts, lo, hi)
            tokens.append(h)
            begins.append(at[:-1] + total)
            total += len(h)
        self.token = np.concatenate(tokens)
        self.begin = np.append(np.concatenate(begins), total)
        self.text = np.repeat(np.arange(len(self.ids)), np.diff(self.begin))
        opens = np.zeros(total + 1, bool)
        opens[self.begin] = True
        at = breaks(self.token, opens)
        whole = (at - self.begin[self.text[at]] >= _REACH) & (self.begin[self.text[at] + 1] - at >= _REACH)
        self.breaks = at[whole]
        self.sums = running(self.token)
        self.symbol = mix(stretch(self.sums, self.breaks - _REACH, self.breaks + _REACH))
        self.symbols, self.times = distinct(self.symbol)
        self.by_symbol = Route(self.symbols, buckets)

    def windows(self, known: pa.Table) -> None:
        """Distinct windows whose first interior break has a symbol that
        occurs again, with the smallest id that has each of them here."""
        again = self.by_symbol.marked(known, _SYMBOLS) | (self.times > 1)
        live = again[positions(self.symbols, self.symbol)]
        at = np.arange(max(0, len(self.token) - self.window + 1))
        at = at[self.begin[self.text[at] + 1] - at >= self.window]
        at = at[live[np.searchsorted(self.breaks, at + _REACH)]] if len(at) else at
        one = mix(stretch(self.sums, at, at + self.window))
        second = running(self.token, _SECOND)
        two = mix(stretch(second, at, at + self.window, _SECOND)).astype(np.uint32)
        order = np.lexsort((two, one))
        at, one, two = at[order], one[order], two[order]
        first, run = equal_runs(one, two)
        owner = self.ids[self.text[at]]
        self.at, self.run = at, run
        self.owner = np.minimum.reduceat(owner, first) if len(first) else owner
        self.later = owner > self.owner[run]
        self.later[1:] |= (run[1:] == run[:-1]) & (self.text[at[1:]] == self.text[at[:-1]])
        self.one, self.two = one[first], two[first]
        self.by_window = Route(self.one, self.buckets)


def _answer_windows(table: pa.Table) -> pa.Table:
    asked = Asked(table, U)
    two, owner = asked.plane("extra", np.uint32), asked.owners()
    order = np.lexsort((two, asked.keys))
    first, run = equal_runs(asked.keys[order], two[order])
    owner = owner[order]
    return asked.answer(np.sort(order[owner > np.minimum.reduceat(owner, first)[run]]), _WINDOWS)


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each document every word covered by a window of ``window``
    consecutive words that also starts earlier: in a document with a smaller
    ``doc_id``, or further ahead in the same document.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space. Words are separated by
    space, tab, line feed, vertical tab, form feed or return, and compared
    unchanged; windows are judged on the input. A null text has no words; a
    null id ranks last; rows that share an id do not remove each other's
    words. Other columns are ignored. ``window`` is 20 or more.
    """
    if window < 2 * _REACH + _WIDEST - 1:
        raise ValueError("window must be 20 words or more")
    batched = in_batches(docs)
    buckets = bucket_count(docs)

    def ask_symbols(table: pa.Table) -> pa.Table:
        b = Batch(table, window, buckets)
        return b.by_symbol.ask(b.number, _SYMBOLS, b.symbols.astype(np.uint32))

    def ask_windows(table: pa.Table, known: pa.Table) -> pa.Table:
        b = Batch(table, window, buckets)
        b.windows(known)
        return b.by_window.ask(b.number, _WINDOWS, b.one, b.two, b.owner)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        b = Batch(table, window, buckets)
        b.windows(known)
        start = b.at[b.later | b.by_window.marked(known, _WINDOWS)[b.run]]
        size = len(b.token) + 1
        gone = np.cumsum(np.bincount(start, minlength=size) - np.bincount(start + window, minlength=size))[:-1] > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[b.begin])
        kept = []
        for i, n in enumerate(removed.tolist()):
            parts = b.texts.of(i).tobytes().split()
            kept.append(b" ".join(itertools.compress(parts, ~gone[b.begin[i] : b.begin[i + 1]]) if n else parts))
        return pa.table(
            [table.column("doc_id").combine_chunks(), pa.array(np.diff(b.begin), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )

    symbols = ask(batched, ask_symbols, answer_shared)
    found = ask(batched, ask_windows, _answer_windows, symbols)
    return with_answers(batched, symbols.unionAll(found), cut, KEPT)


def removal_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeated_windows`` takes from each document, with a digest of the rest."""
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
