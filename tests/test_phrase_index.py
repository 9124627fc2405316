"""The phrase index against a scan of all lines."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stocktake.operators.phrase_index import PhraseIndex

# Texts made up for this test.
ROWS = [(1, "a rare word\nand\n\nrare again"), (2, "é😀x\n"), (3, ""), (4, None), (5, "x"), (1, "rare\trare"), (6, "ab" * 40_000 + "needle")]
PHRASES = ["rare", "é", "😀", "x", "ab", "bab", "", "needle", "missing phrase", " ", "a rare word and more", "éx"]


def plain_lines(rows, phrases):
    return {(p, doc, i) for doc, text in rows if text is not None for i, line in enumerate(text.split("\n"), 1) for p in phrases if p in line}


def test_lines_like_a_scan(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    index = PhraseIndex(spark, tempfile.mkdtemp() + "/index").add(docs.limit(3)).add(docs.subtract(docs.limit(3)))
    got = [tuple(r) for r in index.lines(PHRASES).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_lines(ROWS, PHRASES)
    assert index.lines([]).count() == 0
    with pytest.raises(ValueError):
        index.lines(["a\nb"])


def test_rare_phrases_read_few_texts(spark, odd_dir):
    folder = odd_dir.replace("odd", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rare = docs.select(F.regexp_extract("text", "[A-Z0-9]{16,}", 0).alias("word")).agg(F.max("word")).first()[0]
    index = PhraseIndex(spark, tempfile.mkdtemp() + "/index").add(docs)
    for phrase in (rare, "License"):
        want = docs.filter(F.contains("text", F.lit(phrase))).select("doc_id").distinct()
        assert index.documents(phrase).exceptAll(want).count() == 0 and want.exceptAll(index.documents(phrase)).count() == 0
    read = index.texts([rare])
    assert 0 < read.count() < docs.count() / 100
    slices = index.candidates(rare).select(F.shiftright("row", 48)).distinct().count()
    assert slices < spark.read.parquet(f"{index.path}/texts").select("slice").distinct().count() / 2
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "slice#" in plan.split("PartitionFilters: [")[1].split("]")[0]
