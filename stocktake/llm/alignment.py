"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizations of a text are intervals over its bytes. An as-of join gives
each token start the token of the other side that covers it; both directions
together are all overlaps, and where two overlapping tokens end at the same
byte, a group of tokens ends that says the same on both sides. Tokens of one
group are linked. Links counted over the whole corpus tell which id of one
vocabulary stands for which of the other.

A block of documents is tokenized once and stored with its links, in a row for
each document: writers and sorts hold a number of rows in memory, so a row must
not grow with its block. Spark sums up how many documents hold each pair of ids,
and each block gets the sums of its own pairs back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.arrays import distinct, equal_runs
from stocktake.llm.graph import written
from stocktake.llm.tokenizers import byte_tokenizer, piece_bytes, piece_tokenizer

# Characters that are aligned at once, and that a stored block holds; a longer text is a block of its own.
AT_ONCE = 1 << 20
PER_BLOCK = 1 << 22
# Groups with more links than this list their distinct ids first.
MANY = 1 << 12
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK = f"block long, {DOCUMENT}, pairs array<struct<a int, b int, documents int>>, held array<int>, times array<long>"
LINKS = f"{DOCUMENT}, n_best long, count_sum long"


class Vocabularies:
    """Both tokenizers, the length in bytes of each of their tokens, and their
    ids as text."""

    def __init__(self, ranks_file: str, model_file: str):
        self.bytes, self.pieces = byte_tokenizer(ranks_file), piece_tokenizer(model_file)
        self.piece_bytes = piece_bytes(self.pieces)
        self.width_a = np.zeros(len(self.bytes.ranks), np.int64)
        self.width_a[list(self.bytes.ranks.values())] = [len(t) for t in self.bytes.ranks]
        self.width_b = np.array([len(t) for t in self.piece_bytes], np.int64)
        self.printed = {mark: self._printed(mark) for mark in b",;|"}

    def _printed(self, mark: int) -> np.ndarray:
        """``mark`` and the decimal id for every id, as eight bytes each."""
        return np.array([bytes([mark]) + b"%d" % i for i in range(max(len(self.width_a), len(self.width_b)))], "S8").view(np.uint64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` in both vocabularies. None if the text is
        null or empty, or if the pieces do not give its bytes back; the byte
        vocabulary always does."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return nothing, nothing
        b = self.pieces.encode(text)
        if b"".join(map(self.piece_bytes.__getitem__, b)) != b" " + text.encode():
            return nothing, nothing
        return self.bytes.encode(" " + text).astype(np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def vocabularies(ranks_file: str, model_file: str) -> Vocabularies:
    return Vocabularies(ranks_file, model_file)


@dataclass
class Aligned:
    """Tokens of some documents, one document after the other, so that each
    byte position belongs to one document alone."""

    vocabularies: Vocabularies
    texts: list[str | None]

    def __post_init__(self) -> None:
        ids = [self.vocabularies.encode(t) for t in self.texts]
        self.a, self.b = (np.concatenate(side) for side in zip(*ids, strict=True))
        # Where the tokens of each document begin, and the end.
        self.from_a, self.from_b = (np.cumsum([0, *map(len, side)]) for side in zip(*ids, strict=True))
        self.end_a, self.end_b = np.cumsum(self.vocabularies.width_a[self.a]), np.cumsum(self.vocabularies.width_b[self.b])

    @cached_property
    def overlaps(self) -> pd.DataFrame:
        """Positions ``a`` and ``b`` of all overlapping tokens, in order of the
        byte ``start`` at which they begin to overlap."""
        a = pd.DataFrame({"start": self.end_a - self.vocabularies.width_a[self.a], "a": np.arange(len(self.a))})
        b = pd.DataFrame({"start": self.end_b - self.vocabularies.width_b[self.b], "b": np.arange(len(self.b))})
        both = pd.concat([pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")], ignore_index=True)
        both = both.take(np.argsort(both["start"].to_numpy(), kind="stable"))
        # Tokens that start together are found from both sides.
        return both[np.diff(both["start"].to_numpy(), prepend=-1) > 0]

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each token's group, for both sides."""
        a, b = self.overlaps["a"].to_numpy(), self.overlaps["b"].to_numpy()
        closes = self.end_a[a] == self.end_b[b]
        group = np.cumsum(closes) - closes
        of_a, of_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        of_a[a], of_b[b] = group, group
        return of_a, of_b

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each group has, for both sides."""
        return tuple(np.bincount(of) for of in self.groups)

    def per_document(self, of_groups: np.ndarray) -> np.ndarray:
        """Sums of a value of the groups for each document."""
        first = np.append(self.groups[0], len(of_groups))[self.from_a]
        sums = np.concatenate([[0], np.cumsum(of_groups)])
        return sums[first[1:]] - sums[first[:-1]]

    def digests(self) -> list[str]:
        """Digest of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        (of_a, of_b), (size_a, size_b), printed = self.groups, self.sizes, self.vocabularies.printed
        new_a, new_b = (np.diff(of, prepend=-1) > 0 for of in (of_a, of_b))
        line = np.zeros(len(self.a) + len(self.b), np.uint64)
        line[np.arange(len(self.a)) + (np.cumsum(size_b) - size_b)[of_a]] = np.where(new_a, printed[ord(";")][self.a], printed[ord(",")][self.a])
        line[np.arange(len(self.b)) + np.cumsum(size_a)[of_b]] = np.where(new_b, printed[ord("|")][self.b], printed[ord(",")][self.b])
        edges = self.from_a + self.from_b
        return ["" if lo == hi else sha256(line[lo:hi].tobytes().translate(None, b"\0")[1:]).hexdigest() for lo, hi in zip(edges[:-1], edges[1:], strict=True)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair of ids (a * size of vocabulary b + b) and number of
        links of each distinct pair in each document, in this order."""
        (of_a, of_b), (size_a, size_b) = self.groups, self.sizes
        wide = len(self.vocabularies.width_b)
        pairs = len(self.vocabularies.width_a) * wide
        document = np.repeat(np.arange(len(self.texts)), np.diff(self.from_a)) * pairs
        first_b = np.cumsum(size_b) - size_b
        many = size_a * size_b > MANY
        # Every token of side a meets all tokens of side b in its group.
        times = np.where(many, 0, size_b)[of_a]
        a = np.repeat(np.arange(len(self.a)), times)
        b = np.arange(len(a)) + np.repeat(first_b[of_a] - (np.cumsum(times) - times), times)
        keys, counts = distinct(document[a] + self.a[a] * wide + self.b[b])
        if many.any():
            parts, sums = [keys], [counts]
            for g in np.flatnonzero(many):
                lo, hi = np.searchsorted(of_a, [g, g + 1])
                ids_a, n_a = distinct(self.a[lo:hi])
                ids_b, n_b = distinct(self.b[first_b[g] : first_b[g] + size_b[g]])
                parts.append((document[lo] + ids_a[:, None] * wide + ids_b).ravel())
                sums.append((n_a[:, None] * n_b).ravel())
            keys, counts = np.concatenate(parts), np.concatenate(sums)
            order = np.argsort(keys)
            first, _ = equal_runs(keys[order])
            keys, counts = keys[order][first], np.add.reduceat(counts[order], first)
        return keys // pairs, keys % pairs, counts


def _batches(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts of documents of about ``limit`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= limit:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _block(number: int, rows: list[tuple], pairs: np.ndarray, times: np.ndarray, sizes: list[int], wide: int) -> pa.RecordBatch:
    """The documents of a block, one row for each: its own values and which of
    the block's distinct pairs of ids it holds, how many times. The first row
    also lists these pairs, and in how many of the documents each is linked."""
    known, documents = distinct(pairs)
    names = [part.split()[0] for part in DOCUMENT.split(", ")]
    values = [pa.array(v, pa.string() if n == "groups_sha256" else pa.int64()) for n, v in zip(names, zip(*rows, strict=True), strict=True)]
    counted = [pa.array(x.astype(np.int32)) for x in (known // wide, known % wide, documents)]
    in_first = pa.array([0] + [len(known)] * len(rows), pa.int32())
    edges = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
    return pa.record_batch(
        [
            pa.array([number] * len(rows), pa.int64()),
            *values,
            pa.ListArray.from_arrays(in_first, pa.StructArray.from_arrays(counted, ["a", "b", "documents"])),
            pa.ListArray.from_arrays(edges, pa.array(np.searchsorted(known, pairs).astype(np.int32))),
            pa.ListArray.from_arrays(edges, pa.array(times)),
        ],
        names=["block", *names, "pairs", "held", "times"],
    )


def aligned_blocks(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Blocks of aligned documents (see ``_block``), written."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(ranks_file, model_file)
        wide = len(both.width_b)
        number = TaskContext.get().partitionId() << 33
        rows, pairs, times, sizes, size = [], [], [], [], 0
        for ids, texts in _batches(batches, AT_ONCE):
            some = Aligned(both, texts)
            document, pair, count = some.links()
            size_a, size_b = some.sizes
            values = [np.diff(some.from_a), np.diff(some.from_b), some.per_document(np.ones_like(size_a)), some.per_document(size_a * size_b)]
            rows += zip(ids, *(v.tolist() for v in values), some.digests(), strict=True)
            sizes += np.bincount(document, minlength=len(ids)).tolist()
            pairs.append(pair)
            times.append(count)
            size += sum(len(t or "") for t in texts)
            if size >= PER_BLOCK:
                yield _block(number, rows, np.concatenate(pairs), np.concatenate(times), sizes, wide)
                number += 1
                rows, pairs, times, sizes, size = [], [], [], [], 0
        if rows:
            yield _block(number, rows, np.concatenate(pairs), np.concatenate(times), sizes, wide)

    return written(docs.select("doc_id", "text").mapInArrow(align, BLOCK), "aligned")


def linked_ids(blocks: DataFrame) -> DataFrame:
    """How many ``documents`` link each pair of ids ``a`` and ``b``, and whether
    that is the ``best`` of the id ``a``, ties included. It is a map from one
    vocabulary to the other."""
    counted = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def align_documents(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Align the tokens of both vocabularies in every document.

    Returns one row per document: ``n_a``, ``n_b`` tokens, ``n_groups``, a digest
    of the groups, ``n_links``, and what the corpus says about these links:
    ``n_best``, how many go to the best partner of their id ``a``, and
    ``count_sum``, the documents that hold each link's pair, summed up.

    Null and empty texts have no tokens, nor have texts that the pieces cannot
    give back byte by byte; their numbers are 0 and their digest is empty.
    Repeated rows count as documents each. Other columns are ignored. Both files
    must be readable on all workers.
    """
    blocks = aligned_blocks(docs, ranks_file, model_file)
    answers = blocks.select(F.col("block").alias("asking"), F.inline("pairs")).drop("documents").join(linked_ids(blocks), ["a", "b"])

    def weigh(block: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([("a", "ascending"), ("b", "ascending")])
        held, times = (np.asarray(block.column(c).combine_chunks().flatten(), np.int64) for c in ("held", "times"))
        documents = block.select([part.split()[0] for part in DOCUMENT.split(", ")])
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(block.column("held")))]).astype(np.int64)
        for name, value in (("n_best", "best"), ("count_sum", "documents")):
            sums = np.concatenate([[0], np.cumsum(times * np.asarray(known.column(value), np.int64)[held])])
            documents = documents.append_column(name, pa.array(sums[edges[1:]] - sums[edges[:-1]]))
        return documents

    return blocks.drop("pairs").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(weigh, LINKS)


def token_groups(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """The groups themselves: for each document the ids of both sides that
    cover the same bytes, in order of the text."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(ranks_file, model_file)
        for ids, texts in _batches(batches, AT_ONCE):
            some = Aligned(both, texts)
            sides = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(tokens)) for tokens, size in zip((some.a, some.b), some.sizes, strict=True)]
            edges = np.concatenate([[0], np.cumsum(some.per_document(np.ones_like(some.sizes[0])))])
            groups = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.record_batch([pa.array(ids, pa.int64()), groups], names=["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, groups array<struct<a array<long>, b array<long>>>")
