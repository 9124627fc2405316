"""Questions that batches of documents ask about the whole corpus.

Deduplication needs to know which strings of a document also occur elsewhere.
Shuffling a row per string would move many times the corpus. Instead documents
are hashed into batches of about a thousand; a batch packs its distinct keys
into one binary value per bucket, a task compares all values of a bucket, and
the answers, positions in the value that was sent, go back to the batch. A key
that a third of all documents hold is sent once per batch, so no bucket grows
with the number of its copies.

A batch is computed again in each pass. The steps are deterministic and every
pass reads the same shuffled documents, so positions stay valid and a lost
executor only costs its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_BATCH = 1024
ASKED = "batch int, kind int, bucket int, keys binary, extra binary, owners binary"
ANSWERED = "batch int, kind int, bucket int, at binary, detail binary"
_NO_ID = np.iinfo(np.int64).max


def in_batches(docs: DataFrame, columns: Iterable[str] = ("doc_id", "text")) -> DataFrame:
    """``columns`` of ``docs`` with the number of each row's batch."""
    n = max(1, docs.count() // PER_BATCH)
    return docs.select(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(n)).cast("int").alias("batch"), *columns)


def bucket_count(df: DataFrame) -> int:
    """Twice the number of shuffle partitions, which is set by the size of the data."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ids(table: pa.Table, name: str = "doc_id") -> np.ndarray:
    """Ids as an array; a missing id ranks after all others."""
    column = table.column(name).combine_chunks()
    return np.asarray(column.fill_null(_NO_ID), np.int64)


def batch_of(table: pa.Table) -> int:
    return table.column("batch")[0].as_py()


def by_place(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then all second bytes and so on:
    the high bytes of small numbers are equal, which Spark then compresses."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_places(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class Route:
    """The bucket of each key, and where a key stands in its bucket's value."""

    def __init__(self, keys: np.ndarray, buckets: int):
        bucket = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.uint32)
        self.order = np.argsort(bucket.astype(np.uint16) if buckets <= 65536 else bucket, kind="stable")
        self.offset = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
        self.size = len(keys)

    def ask(self, batch: int, kind: int, keys: np.ndarray, extra: np.ndarray | None = None, owners: np.ndarray | None = None) -> pa.RecordBatch:
        planes = [None if p is None else p[self.order] for p in (keys, extra, owners)]
        packed = (np.ndarray.tobytes, np.ndarray.tobytes, by_place)
        rows: list[list] = [[], [], [], []]
        for b in np.flatnonzero(np.diff(self.offset)):
            lo, hi = self.offset[b], self.offset[b + 1]
            for out, value in zip(rows, (int(b), *(None if p is None else pack(p[lo:hi]) for pack, p in zip(packed, planes, strict=True))), strict=True):
                out.append(value)
        n = len(rows[0])
        return pa.table(
            [pa.array([batch] * n, pa.int32()), pa.array([kind] * n, pa.int32()), pa.array(rows[0], pa.int32()), *(pa.array(r, pa.binary()) for r in rows[1:])],
            names=["batch", "kind", "bucket", "keys", "extra", "owners"],
        )

    def answers(self, table: pa.Table, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each answer: the keys that it speaks of, and its detail."""
        kinds, buckets = table.column("kind").to_pylist(), table.column("bucket").to_pylist()
        for i, (k, b) in enumerate(zip(kinds, buckets, strict=True)):
            if k == kind:
                at = from_places(table.column("at")[i].as_py(), np.uint32)
                detail = table.column("detail")[i].as_py()
                yield self.order[self.offset[b] + at], np.frombuffer(detail or b"", np.uint8)

    def marked(self, table: pa.Table, kind: int) -> np.ndarray:
        """Which keys the answers of this kind name."""
        out = np.zeros(self.size, bool)
        for at, _ in self.answers(table, kind):
            out[at] = True
        return out


class Asked:
    """All values of one bucket, end to end."""

    def __init__(self, table: pa.Table, key_type: type = np.uint32):
        self.batch = table.column("batch").to_pylist()
        self.bucket = table.column("bucket")[0].as_py()
        keys = [np.frombuffer(k, key_type) for k in table.column("keys").to_pylist()]
        self.keys = np.concatenate(keys)
        self.sizes = np.array([len(k) for k in keys])
        self.start = np.cumsum(self.sizes) - self.sizes
        self.table = table

    def plane(self, name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(k, kind) for k in self.table.column(name).to_pylist()])

    def owners(self) -> np.ndarray:
        return np.concatenate([from_places(k, np.int64) for k in self.table.column("owners").to_pylist()])

    def answer(self, chosen: np.ndarray, kind: int, detail: np.ndarray | None = None) -> pa.Table:
        """Name the ``chosen`` entries (ascending) to the batches that sent
        them; ``detail`` holds one byte or one row of bytes for each."""
        cut = np.searchsorted(chosen, np.append(self.start, len(self.keys)))
        rows = [
            (b, kind, self.bucket, by_place((chosen[lo:hi] - s).astype(np.uint32)), None if detail is None else detail[lo:hi].tobytes())
            for b, s, lo, hi in zip(self.batch, self.start, cut[:-1], cut[1:], strict=True)
            if hi > lo
        ]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["batch", "kind", "bucket", "at", "detail"])


def shared_entries(keys: np.ndarray) -> np.ndarray:
    """Entries of a bucket whose 32-bit key another batch has sent as well."""
    packed = np.sort((keys.astype(np.uint64) << np.uint64(32)) | np.arange(len(keys), dtype=np.uint64))
    key = packed >> np.uint64(32)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    return np.sort((packed[same[1:] | same[:-1]] & np.uint64(0xFFFFFFFF)).astype(np.int64))


def answer_shared(table: pa.Table) -> pa.Table:
    asked = Asked(table)
    return asked.answer(shared_entries(asked.keys), table.column("kind")[0].as_py())


def ask(batched: DataFrame, step: Callable[[pa.Table], pa.Table], answer: Callable[[pa.Table], pa.Table], known: DataFrame | None = None) -> DataFrame:
    """Run ``step`` on each batch (with what is ``known`` to it so far) and
    ``answer`` on each bucket of what it asks."""
    asked = with_answers(batched, known, step, ASKED)
    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def with_answers(batched: DataFrame, known: DataFrame | None, step: Callable, schema: str | Column) -> DataFrame:
    if known is None:
        return batched.groupBy("batch").applyInArrow(step, schema)

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        return step(left, right)

    return batched.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(both, schema)


def ask_texts(batch: int, kind: int, route: Route, buf: np.ndarray, start: np.ndarray, width: np.ndarray, owners: np.ndarray) -> pa.Table:
    """Like ``Route.ask`` with whole stretches of ``buf`` as keys; ``extra``
    holds their widths."""
    start, width, owners = start[route.order], width[route.order], owners[route.order]
    cut = np.concatenate([[0], np.cumsum(width)])
    at = np.repeat(start - cut[:-1], width) + np.arange(cut[-1])
    data = buf[at]
    rows = [
        (int(b), data[cut[lo] : cut[hi]].tobytes(), width[lo:hi].astype(np.uint32).tobytes(), by_place(owners[lo:hi]))
        for b in np.flatnonzero(np.diff(route.offset))
        for lo, hi in [(route.offset[b], route.offset[b + 1])]
    ]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    n = len(rows)
    return pa.table(
        [pa.array([batch] * n, pa.int32()), pa.array([kind] * n, pa.int32()), pa.array(list(columns[0]), pa.int32()), *(pa.array(list(c), pa.binary()) for c in columns[1:])],
        names=["batch", "kind", "bucket", "keys", "extra", "owners"],
    )
