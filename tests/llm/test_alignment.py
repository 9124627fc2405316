"""Token alignment against a version that compares every token with every other."""

import hashlib
import os

import pytest

from stocktake.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
# Texts made up for this test.
TEXTS = ["Hello  world", "naïve café — 東京😀\n\n\tx=1", "", None, "a▁b", "<|endoftext|></s>", "Hello  world", "ſtraße " * 30, "\x00 \r\n", "1234567890" * 40, " " * 70 + "x"]


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_bpe = Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json"))
    byte_bpe.encode_special_tokens = True
    names = {i: t for t, i in byte_bpe.get_vocab().items()}
    # Byte-level vocabularies write bytes that are not printable as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = SentencePieceProcessor(model_file=FILES[1])
    out, links, held = [], [], {}
    for text in texts:
        want = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in names[i])) for i in byte_bpe.encode(want.decode(), add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != want for side in (a, b)):
            a = b = []
        ends = [[sum(len(t) for _, t in side[: i + 1]) for i in range(len(side))] for side in (a, b)]
        groups, lo = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), end in zip(side, e, strict=True) if lo < end <= cut] for side, e in zip((a, b), ends, strict=True)])
            lo = cut
        line = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        found = [(x, y) for xs, ys in groups for x in xs for y in ys]
        for pair in set(found):
            held[pair] = held.get(pair, 0) + 1
        links.append(found)
        out.append((len(a), len(b), len(groups), hashlib.sha256(line.encode()).hexdigest() if line else "", len(found)))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [(*row, sum(held[p] == best[p[0]] for p in found), sum(held[p] for p in found)) for row, found in zip(out, links, strict=True)]


@pytest.mark.parametrize("limits", [(1, 1, 0), (50, 100, 3), (1 << 20, 1 << 24, 1 << 12)])
def test_like_every_token_with_every_other(spark, limits, monkeypatch):
    for name, value in zip(("AT_ONCE", "PER_BLOCK", "MANY"), limits, strict=True):
        monkeypatch.setattr(alignment, name, value)
    both = alignment.Vocabularies(*FILES)
    some = alignment.Aligned(both, TEXTS)
    want = plain(TEXTS)
    assert some.digests() == [w[3] for w in want]
    document, _, times = some.links()
    assert [int(times[document == i].sum()) for i in range(len(TEXTS))] == [w[4] for w in want]


def test_counts_of_the_corpus(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(4)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum) for r in alignment.align_documents(docs, *FILES).collect()}
    assert got == dict(enumerate(plain(TEXTS)))


def test_real_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.text is None or len(r.text) < 4000][:150]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum) for r in alignment.align_documents(few, *FILES).collect())
    assert got == sorted((doc, *w) for (doc, _), w in zip(rows, plain([t for _, t in rows]), strict=True))


def test_groups_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.token_groups(docs, *FILES).collect()}
    assert got[2] == [] and len(got[1]) == 2
    assert alignment.align_documents(docs.filter("doc_id > 5"), *FILES).count() == 0


def test_a_million_spaces(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    row = alignment.align_documents(docs, *FILES).first()
    assert row.n_a > 0 and row.n_groups > 0


def test_stored_rows_do_not_grow_with_their_block(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    rows = alignment.aligned_blocks(docs, *FILES).collect()
    assert len(rows) == len(TEXTS) and len({r.block for r in rows}) == 1
    assert sum(len(r.pairs) > 0 for r in rows) == 1
