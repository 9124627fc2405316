"""Rare but valid or deliberately broken inputs; all of them are made up."""

import os

import pytest
from pyspark.sql import functions as F

from stocktake.functions.paths import has_segment
from stocktake.functions.text import strip_chars
from stocktake.operators.records import NO_DEFINITIONS, definitions_text
from stocktake.operators.repos import bump
from stocktake.sources.documents import json_kind, parse_json
from stocktake.sources.inventory import scan_inventory
from stocktake.sources.link_trees import flatten_link_trees
from stocktake.sources.watchlists import load_watchlists


def _one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


@pytest.mark.parametrize(
    ("text", "kind"),
    [('{"a":1}', "object"), ('{"a":1} junk', None), ("[1] [2]", None), ("[1]", "array"), ("3", "scalar"), ("", None), ('1},"x":{"a":1', None), (' {"a":1} \n', "object")],
)
def test_json_must_end_with_its_value(spark, text, kind):
    assert _one(spark, text, lambda t: json_kind(parse_json(t))) == kind


def test_only_the_named_characters_are_stripped(spark):
    assert _one(spark, " abc \u0085", strip_chars) == "abc \u0085"
    assert _one(spark, "/a/.git\n", lambda t: has_segment(t, [".git"])) is False
    assert _one(spark, "/a/.git", lambda t: has_segment(t, [".git"])) is True


@pytest.mark.parametrize(
    ("tag", "part", "after"),
    [("v1.9.3", "minor", "v1.10.0"), ("v01.2.099", "patch", "v1.2.100"), ("9" * 40 + ".0.0", "major", "v1" + "0" * 40 + ".0.0"), ("1.0.0", "minor", "v1.1.0"), ("1.2.19", "patch", "v1.2.20")],
)
def test_version_parts_of_any_width(spark, tag, part, after):
    assert _one(spark, tag, lambda t: bump(t, part)) == after


def test_definitions_need_an_array(spark):
    entry = '{"meanings":[{"partOfSpeech":"noun","definitions":[{"definition":"a tree"}]}]}'
    assert _one(spark, entry, definitions_text) == NO_DEFINITIONS
    assert _one(spark, f"[{entry}] junk", definitions_text) == NO_DEFINITIONS
    assert _one(spark, f'["note", {entry}]', definitions_text) == "noun. a tree"


def test_one_bad_document_leaves_the_others(spark):
    deep = "x = " + "[" * 5000 + "]" * 5000
    good = '[packages]\npackages = ["fd"]'
    rows = load_watchlists(spark.createDataFrame([(1, deep), (2, good)], "env_id long, watch_doc string")).collect()
    assert {(r.env_id, r.package, r.error is None) for r in rows} == {(1, None, False), (2, "fd", True)}
    link = '{"type":"url","name":"%s","url":"u"}'
    docs = spark.createDataFrame([(1, "o", link % r"a\ud83d"), (2, "o", link % "b")], "doc_id long, owner string, body string")
    assert {(r.doc_id, r.title) for r in flatten_link_trees(docs).collect()} == {(1, "a?"), (2, "b")}


def test_scan_reports_names_that_are_not_text(spark, tmp_path):
    open(os.fsencode(str(tmp_path)) + b"/bad\xff", "w").close()
    (tmp_path / "good").write_text("x")
    found = scan_inventory(spark, spark.createDataFrame([(str(tmp_path),)], "root string")).filter("kind = 'file'").collect()
    assert sorted(os.path.basename(r.path) for r in found) == ["bad\\udcff", "good"]


@pytest.mark.parametrize("budget", [1, 7, 20_000])
def test_scan_of_a_deep_chain_and_a_wide_folder(spark, tmp_path, budget):
    tree = tmp_path / "tree"
    depth = 12 if budget < 20_000 else 200
    bottom = tree.joinpath(*["d"] * depth)
    bottom.mkdir(parents=True)
    (bottom / "last").write_text("abc")
    for i in range(30):
        (tree / f"side{i}").mkdir()
        (tree / f"side{i}" / "empty").touch()
    out = str(tmp_path / "out")
    found = scan_inventory(spark, spark.createDataFrame([(str(tree),)], "root string"), out, budget).collect()
    want = {str(tree): ("dir", 0)} | {str(p): ("dir", 0) if p.is_dir() else ("file", p.stat().st_size) for p in tree.rglob("*")}
    assert len(found) == len(want) and {r.path: (r.kind, r.size) for r in found} == want
    if budget == 20_000:
        assert sorted(os.listdir(out)) == ["step_0", "step_1"]


def test_links_come_in_document_order(spark):
    """Rows worked out by hand: a link inside a link follows it, and only
    nodes of type ``url`` with both keys count."""
    body = """{"roots": {"bar": {"children": [
        {"type": "url", "name": "", "url": "a", "inner": {"type": "url", "name": "two", "url": "b"}},
        {"type": "URL", "name": "no", "url": "c"}, {"type": "url", "url": "d"},
        {"type": "folder", "children": [{"type": "url", "name": "three", "url": "e"}]}]}}}"""
    docs = spark.createDataFrame([(1, "o", body), (2, "o", "{"), (3, "o", None)], "doc_id long, owner string, body string")
    rows = flatten_link_trees(docs).collect()
    assert sorted((r.doc_id, r.pos, r.title, r.url) for r in rows) == [(1, 0, "", "a"), (1, 1, "two", "b"), (1, 2, "three", "e")]


def test_drift_of_a_small_environment(spark):
    """Statuses worked out by hand for one environment and a catalog of six rows."""
    from stocktake.operators.drift import version_drift, watch_entries

    lock = '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r1","lastModified":5,"url":"github:o/p/stable?x=1"}}}}}'
    watch = '[packages]\npackages = ["same", "old", "gone", "newer"]'
    captures = spark.createDataFrame([(1, lock, watch)], "env_id long, lock_doc string, watch_doc string").withColumns(
        {"captured_at": F.lit("2024-01-01").cast("timestamp"), "platform": F.lit("p")}
    )
    versions = [("r1", "same", "1.0"), ("stable", "same", "1.0"), ("r1", "old", "1.9"), ("stable", "old", "1.10"), ("r1", "newer", "2.0"), ("stable", "newer", "1.5")]
    catalog = spark.createDataFrame([(r, "p", n, v) for r, n, v in versions], "ref string, platform string, package string, version string")
    rows = version_drift(watch_entries(captures), catalog).collect()
    assert {(r.package, r.branch, r.status) for r in rows} == {("same", "stable", "equal"), ("old", "stable", "outdated"), ("gone", "stable", "unknown"), ("newer", "stable", "equal")}
