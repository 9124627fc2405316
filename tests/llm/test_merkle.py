"""The manifest against a tree built from plain lists, one leaf at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stocktake.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and the siblings of each with their side."""
    level, at, found = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, p in enumerate(at):
            if p ^ 1 < len(level):
                found[i].append((level[p ^ 1], p % 2))
        level, at = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)], [p // 2 for p in at]
    return level[0], found


def plain_manifest(rows):
    """rows: (doc_id, lang, digest, copy)."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    out = []
    for g, up in zip(names, above, strict=True):
        for (doc, _, leaf, _copy), own in zip(groups[g], trees[g][1], strict=True):
            out.append((doc, leaf, trees[g][0], root, sha("".join(s for s, _ in own + up))))
    return root, sorted(out, key=str)


def rows_of(sizes):
    return [(i * 3 % 7919, lang, sha(f"{lang} {i}"), sha(f"{lang} {i}") if i % 5 else sha("changed")) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1, "": 5, "é/x": 3}, {"a": 1024, "b": 1025, "c": 2600}])
def test_same_tree_as_built_level_by_level(spark, sizes):
    rows = rows_of(sizes)
    df = spark.createDataFrame(rows, "doc_id long, lang string, digest string, copy string")
    manifest = merkle.build(df)
    root, want = plain_manifest(rows)
    assert manifest.root == root
    got = merkle.proof_digests(merkle.prove(manifest, claimed="copy"), root).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == want
    changed = {r[2] for r in rows if r[2] != r[3]}
    assert all(r.verified == (r.leaf not in changed) and r.verified == (r.folded_root == root) for r in got)


def test_odd_rows(spark):
    # Repeated rows, a null id, null fields and a column that the tree has as well.
    docs = [(None, None, None, None, None, 1), (2, "s", "de", 3, "äöü", 2), (2, "s", "de", 3, "äöü", 2)]
    df = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string, at int")
    rows = df.withColumn("digest", merkle.row_digest())
    digests = [r.digest for r in rows.collect()]
    assert digests == [sha("-----"), *[sha("1:21:s2:de1:36:äöü")] * 2]
    proofs = merkle.prove(merkle.build(rows))
    assert sorted(r.row.at for r in proofs.collect()) == [1, 2, 2]
    assert proofs.select("folded").distinct().count() == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, digest string")
    manifest = merkle.build(df)
    assert manifest.root is None and merkle.prove(manifest).count() == 0


def test_root_does_not_depend_on_partitions(spark):
    df = spark.createDataFrame(rows_of({"a": 50, "b": 3}), "doc_id long, lang string, digest string, copy string")
    assert merkle.build(df.repartition(7)).root == merkle.build(df.orderBy(F.desc("doc_id")).coalesce(1)).root
