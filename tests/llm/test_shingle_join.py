import random

import pytest

from stocktake.llm.graph import components
from stocktake.llm.shingle_join import shingle_components
from tests.llm import plain


def _df(spark, rows):
    return spark.createDataFrame([(d, t, 5, "x") for d, t in rows], "doc_id long, text string, root int, digest string").repartition(4)


def made_up_rows():
    """Invented texts: chains of copies in which each changes a few words."""
    rng = random.Random(3)
    rows = []
    for _ in range(6):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 6, 60, 300]))]
        for _ in range(rng.choice([1, 4, 40])):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = f"n{rng.randrange(900)}"
    rows += [None, "", " \n", "One", "one", "one two", "ONE two", "É a b c d", "é a b c d"]
    rng.shuffle(rows)
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_invented_texts_match_plain_version(spark, monkeypatch, size, percent):
    monkeypatch.setattr("stocktake.llm.exchange.PER_BATCH", 40)
    monkeypatch.setattr("stocktake.llm.shingle_join.LEAF", 10)
    rows = made_up_rows()
    got = shingle_components(_df(spark, rows), size, percent).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain.components(rows, size, percent)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_plain_version(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    got = {tuple(r) for r in shingle_components(docs, 4, 85).collect()}
    assert got == plain.components([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_empty_table_and_shared_ids(spark):
    assert shingle_components(_df(spark, []).limit(0)).count() == 0
    got = shingle_components(_df(spark, [(4, "a b c d e f"), (4, "g h i j k l"), (2, "g h i j k l"), (None, "a b c d e f")]))
    assert sorted((r.doc_id or 99, r.component_id) for r in got.collect()) == [(2, 2), (4, 2), (4, 2), (99, None)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (600, 600)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 201)} | {(501, 500)}
