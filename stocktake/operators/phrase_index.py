"""A stored index that finds phrases without reading all texts again.

Every three neighbouring bytes of a text are a gram. The index holds, for each
gram, the rows whose text has it, sorted by gram, so a search reads a few
stretches of it. Only rows that have the rarest grams of a phrase can hold the
phrase; their texts, stored beside the index in slices, are read and searched.
So results are those of a full scan, and a rare phrase reads few slices.

Texts are added in segments. Adding one never rewrites others, and searches
read all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
MOST_SLICES = 4096
RAREST = 3
TEXTS = "id bigint, text string, row bigint, segment string, slice int"
POSTINGS = "gram int, rows array<bigint>, segment string"


def _grams(data: bytes) -> np.ndarray:
    """The distinct grams of a text, as numbers."""
    b = np.frombuffer(data, np.uint8).astype(np.int32)
    return np.unique(b[:-2] << 16 | b[1:-1] << 8 | b[2:])


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each gram of a batch the rows that have it. A line feed at both ends
    gives even a single character a gram."""
    for batch in batches:
        found = [_grams(b"\n" + (t.as_py() or "").encode() + b"\n") for t in batch.column("text")]
        gram = np.concatenate([np.zeros(0, np.int32), *found])
        row = np.repeat(np.asarray(batch.column("row"), np.int64), [len(g) for g in found])
        order = np.argsort(gram, kind="stable")
        gram, row = gram[order], row[order]
        first = np.flatnonzero(np.diff(gram, prepend=-1))
        rows = pa.ListArray.from_arrays(pa.array(np.append(first, len(gram)).astype(np.int32)), pa.array(row))
        yield pa.record_batch([pa.array(gram[first]), rows], names=["gram", "rows"])


def _has(gram: Column, phrase: bytes) -> Column:
    """Whether a gram holds a phrase of one or two bytes."""
    value, width = int.from_bytes(phrase), 8 * len(phrase)
    places = [F.shiftright(gram, shift).bitwiseAND((1 << width) - 1) == value for shift in range(0, 25 - width, 8)]
    return places[0] | places[1] | (places[2] if len(places) > 2 else F.lit(False))


class PhraseIndex:
    """The index in the folder ``path``, which all workers must see."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PhraseIndex:
        """Index further documents. Null texts hold nothing and are left out;
        repeated ids are searched each."""
        segment = uuid.uuid4().hex
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
        size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        slices = min(MOST_SLICES, size // SLICE_BYTES + 1)
        sliced = texts.withColumn("slice", F.pmod(F.xxhash64("id", "text"), F.lit(slices)).cast("int"))
        # The first digits of a row's number are those of its slice.
        number = F.shiftleft(F.col("slice").cast("long"), 48) + F.monotonically_increasing_id() % (1 << 48)
        folder = f"{self.path}/texts/segment={segment}"
        sliced.repartition("slice").withColumn("row", number).write.partitionBy("slice").parquet(folder)
        stored = self.spark.read.schema("text string, row bigint").parquet(folder)
        postings = stored.mapInArrow(_invert, "gram int, rows array<bigint>")
        postings.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(f"{self.path}/grams/segment={segment}")
        return self

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def candidates(self, phrase: str) -> DataFrame:
        """``segment`` and ``row`` of all texts that can hold the phrase."""
        data, postings = phrase.encode(), self._read("grams", POSTINGS)
        if not data:
            return self._read("texts", TEXTS).select("segment", "row")
        if len(data) < 3:
            return postings.filter(_has(F.col("gram"), data)).select("segment", F.explode("rows").alias("row")).distinct()
        grams = _grams(data).tolist()
        if len(grams) > RAREST:
            counts = postings.filter(F.col("gram").isin(grams)).groupBy("gram").agg(F.sum(F.size("rows")).alias("n"))
            found = dict(counts.collect())
            grams = sorted(grams, key=lambda g: (found.get(g, 0), g))[:RAREST]
        rows = postings.filter(F.col("gram").isin(grams)).select("segment", F.explode("rows").alias("row"))
        return rows.groupBy("segment", "row").agg(F.count("*").alias("n")).filter(F.col("n") == len(grams)).select("segment", "row")

    def texts(self, phrases: Sequence[str]) -> DataFrame:
        """``id`` and ``text`` of all texts that can hold one of ``phrases``, with
        the ``phrases`` to look for. Only slices with such texts are read; the
        driver learns the numbers of these slices, never those of rows."""
        asked = None
        for phrase in dict.fromkeys(phrases):
            rows = self.candidates(phrase).withColumn("phrase", F.lit(phrase))
            asked = rows if asked is None else asked.unionByName(rows)
        if asked is None:
            return self._read("texts", TEXTS).filter("false").select("id", "text", F.array(F.lit("")).alias("phrases"))
        asked = asked.groupBy("segment", "row").agg(F.collect_set("phrase").alias("phrases"))
        slices = [r[0] for r in asked.select(F.shiftright("row", 48).cast("int")).distinct().collect()]
        return self._read("texts", TEXTS).filter(F.col("slice").isin(slices)).join(asked, ["segment", "row"]).select("id", "text", "phrases")

    def lines(self, phrases: Sequence[str]) -> DataFrame:
        """One row per phrase and line that contains it: ``phrase``, ``doc_id``
        and ``line``, counted from 1. Lines end at a line feed, which no phrase
        may hold."""
        if any("\n" in p for p in phrases):
            raise ValueError("a phrase must not hold a line feed")
        lines = self.texts(phrases).select("id", "phrases", F.posexplode(F.split("text", "\n")).alias("at", "content"))
        hits = F.filter("phrases", lambda p: F.contains(F.col("content"), p))
        found = lines.select(F.explode(hits).alias("phrase"), F.col("id").alias("doc_id"), (F.col("at") + 1).cast("long").alias("line"))
        return found.distinct()

    def documents(self, phrase: str) -> DataFrame:
        """``doc_id`` of each document that contains the phrase, once."""
        return self.texts([phrase]).filter(F.contains(F.col("text"), F.lit(phrase))).select(F.col("id").alias("doc_id")).distinct()
