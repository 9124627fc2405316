import random

import pyarrow as pa
import pytest

from stocktake.llm import recompress, repeats
from stocktake.llm.suffixes import suffix_array
from tests.llm import plain


def made_up_rows(seed, n=120):
    """Invented texts from a small vocabulary that copy pieces of each other."""
    rng = random.Random(seed)
    vocabulary = ["alder", "birch", "cedar,", "élan", "fig", "a", "of", "tamarind", "日本", "x" * 30]
    texts = []
    for _ in range(n):
        parts = [rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 19, 20, 21, 60, 200]))]
        if texts and rng.random() < 0.6:
            other = rng.choice(texts).split(" ")
            a = rng.randrange(len(other))
            parts[len(parts) // 2 : len(parts) // 2] = other[a : a + rng.randrange(80)]
        texts.append(rng.choice([" ", " ", "\n"]).join(parts))
    texts += ["ab " * 300, "ab " * 41, "z" * 500, "z" * 49, "z" * 50, None, "", " \t\r\n", texts[5], texts[5], "long " + "tale " * 30000]
    return list(enumerate(texts, start=3))


@pytest.fixture(params=["invented", "table", "odd"])
def rows(request, spark, small_dir, odd_dir):
    if request.param == "invented":
        return made_up_rows(1)
    folder = small_dir if request.param == "table" else odd_dir
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text) for r in found][:: 3 if request.param == "odd" else 2]


def _df(spark, rows):
    return spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], "doc_id long, text string, batch string, bucket int").repartition(5)


def test_repeated_bytes_match_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr("stocktake.llm.exchange.PER_BATCH", 20)
    got = repeats.removal_digests(_df(spark, rows)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain.repeated_bytes(rows)


def test_repeated_windows_match_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr("stocktake.llm.exchange.PER_BATCH", 20)
    got = recompress.removal_digests(_df(spark, rows)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain.repeated_windows(rows)


@pytest.mark.parametrize("operator", [repeats.removal_digests, recompress.removal_digests])
def test_empty_table_and_shared_ids(spark, operator):
    assert operator(_df(spark, []).limit(0)).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    got = operator(_df(spark, [(7, text), (7, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id or 99, r.n_removed > 0) for r in got) == [(7, False), (7, False), (9, True), (99, True)]


@pytest.mark.parametrize("letters", [1, 2, 5, 30])
def test_suffix_array_orders_by_prefix(letters):
    import numpy as np

    text = np.random.default_rng(letters).integers(60, 60 + letters, 1500).astype(np.uint8)
    data = text.tobytes()
    order = suffix_array(text, 50)
    assert sorted(order) == list(range(1500))
    prefixes = [data[i : i + 50] for i in order]
    assert prefixes == sorted(prefixes)


def test_common_phrases_are_not_sent_as_text(spark):
    """Made-up texts that share a phrase shorter than a window and nothing else."""
    rng = random.Random(4)
    phrase = " as a matter of fact and of principle "
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60))
    rows = [(i, "".join(noise() + phrase[:26] for _ in range(5))) for i in range(40)]
    table = pa.table({"batch": [0] * 40, "doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    batch = repeats.Batch(table, 50)
    batch.copies(pa.table({"kind": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "at": pa.array([], pa.binary()), "detail": pa.array([], pa.binary())}))
    assert len(batch.found.first) > 500 and len(batch.chosen) == 0
    assert {r.n_removed for r in repeats.removal_digests(_df(spark, rows)).collect()} == {0}
