import random
from collections import Counter

import corpus_pipeline
from stocktake.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=60):
    """Made-up words; texts of different seeds share no shingles."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in rows], SCHEMA)


def test_good_documents_without_id_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    unnamed = docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", *[c for c in docs.columns if c != "doc_id"])
    kept = corpus_pipeline.keep_good(spark, docs.unionByName(unnamed), small_dir).select("doc_id", "text").collect()
    named = Counter(r.text for r in kept if r.doc_id is not None)
    assert named and named == Counter(r.text for r in kept if r.doc_id is None)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, _text(1))] * 5 + [(2, _text(1)), (None, _text(1)), (None, _text(2)), (None, _text(2)), (None, _text(3)), (4, _text(4)), (4, _text(5)), (6, None), (7, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, _text(1)), (None, _text(2)), (None, _text(3)), (4, _text(4)), (4, _text(5)), (6, None), (7, "")])


def test_mix_repeats_rows_with_null_and_repeated_ids(spark):
    rows = [(d, _text(i)) for i, d in enumerate([1, 1, 1, 1, None, None, None, 5])]
    kept = mixing.mixed_documents(_docs(spark, rows), share=2.0)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(rows * 2)


def test_mix_keeps_documents_without_words_once(spark):
    rows = [(1, _text(1)), (2, ""), (3, None), (None, " \n")]
    kept = mixing.mixed_documents(_docs(spark, rows), share=2.0)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([*rows, rows[0]])
