"""Packing of tokenized documents into sequences of nearly equal length."""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.tokenizers import byte_tokenizer

PER_GROUP = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def cuts(size: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``size`` ids begin, and its end:
    every ``capacity`` ids, and every eighth of that in what remains."""
    full = size - size % capacity
    return [*range(0, full, capacity), *range(full, size, max(1, capacity // 8)), size]


def pieces(batches: Iterator[pa.RecordBatch], ranks_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenize each text, end it with id 0 and cut it."""
    tokenizer = byte_tokenizer(ranks_file)
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = tokenizer.encode(text.as_py() or "", special=True)
            data = np.append(ids, 0).astype("<u4")
            edges = cuts(len(data), capacity)
            for start, end in itertools.pairwise(edges):
                part = data[start:end]
                for column, value in zip(columns, (doc, start, len(part), zlib.crc32(part.tobytes()), len(data)), strict=True):
                    column.append(value)
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Spread items over ``windows`` with nearly equal sums.

    Karmarkar-Karp differencing: each item begins as a partition of its own,
    with all but one window empty. The two partitions with the widest spread
    are merged, the fullest windows of one onto the emptiest of the other,
    until one partition is left. Only windows that hold something are stored.
    """
    # A partition: spread, tie-break, sums in falling order, and items of each.
    heap = [(-int(size), i, [int(size)], [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, name, a, of_a = heapq.heappop(heap)
        _, _, b, of_b = heapq.heappop(heap)
        sums, items = a + [0] * (windows - len(a)), of_a + [[] for _ in range(windows - len(of_a))]
        overlap = len(a) + len(b) - windows
        if overlap <= 0:
            sums, items = a + b, of_a + of_b
        else:
            for j, (total, members) in enumerate(zip(b, of_b, strict=True)):
                sums[windows - 1 - j] += total
                items[windows - 1 - j] = items[windows - 1 - j] + members
        order = sorted(range(len(sums)), key=sums.__getitem__, reverse=True)
        sums, items = [sums[j] for j in order], [items[j] for j in order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (least - sums[0], name, sums, items))
    return heap[0][3] if heap else []


def pack_group(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``; one more is allowed each time that
    differencing leaves one too full."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        packed = difference(sizes, windows)
        over = sum(sizes[w].sum() > capacity for w in packed)
        if not over:
            return packed
        windows += max(1, over // 8)


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and a final 0. It is cut after every
    ``capacity`` ids; full pieces are sequences of their own. What remains is
    cut into eighths of a sequence, and these pieces of about a thousand
    documents are spread over as few sequences as Karmarkar-Karp differencing
    can fill evenly.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null text is empty and gives the final 0 alone. Repeated rows are packed
    each. Other columns are ignored. ``ranks_file`` is a tiktoken rank file
    that all workers can read (see ``ByteTokenizer``).
    """
    groups = docs.count() // PER_GROUP + 1
    cut = docs.select("doc_id", "text").mapInArrow(lambda batches: pieces(batches, ranks_file, capacity), PIECES)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])
        length = np.asarray(table.column("length").combine_chunks(), np.int64)
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        full = np.flatnonzero(length == capacity)
        rest = np.flatnonzero(length < capacity)
        sequence[full] = np.arange(len(full))
        for w, members in enumerate(pack_group(length[rest], capacity), start=len(full)):
            at = rest[np.sort(np.array(members, np.int64))]
            sequence[at] = w
            offset[at] = np.cumsum(length[at]) - length[at]
        sequence += table.column("group")[0].as_py() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return cut.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).groupBy("group").applyInArrow(pack, PACKED)
