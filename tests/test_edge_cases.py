"""Hand-worked edge cases for the rules of each operator, on tiny tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocktake.functions.text import strip_markup
from stocktake.functions.timecalc import revision_age, whole_days_since, whole_hours_since
from stocktake.functions.versions import version_direction, version_status
from stocktake.operators import drift as D
from stocktake.operators import files as FI
from stocktake.operators import records as RC
from stocktake.operators import repos as R
from stocktake.operators.logs import clean_logs
from stocktake.operators.resolve import resolve_batched
from stocktake.schemas import FILE_LISTING
from stocktake.sources.link_trees import walk_links
from stocktake.sources.locks import lock_fields
from stocktake.sources.watchlists import load_watchlists

UTC = dt.timezone.utc

STATUS_CASES = [
    ("1.9", "1.10", "outdated"),
    ("1.2", "1.2.0", "equal"),
    ("01.2", "1.2", "equal"),
    ("2.0", "1.9", "equal"),
    ("2.0-rc1", "1.9", "equal"),
    ("1.0-rc1", "1.0", "outdated"),
    ("1.0", "1.0-rc1", "outdated"),
    ("1.2.", "1.2", "outdated"),
    ("v2.0", "v1.0", "outdated"),
    ("nightly", "nightly", "equal"),
    ("1.99999999999999999999", "1.2", "equal"),
    ("1.2", "1.99999999999999999999", "outdated"),
    ("1." + "9" * 60, "1." + "9" * 59 + "8", "equal"),
    ("not found", "not found", "unknown"),
    ("no lock", "1.0", "outdated"),
    ("no lock", "not found", "unknown"),
    ("03.7.", "3.7.", "equal"),
    ("0-unstable-2023-09-14", "0-unstable-2023-10-01", "outdated"),
]


def test_version_status(spark):
    df = spark.createDataFrame(STATUS_CASES, "cur string, lat string, want string")
    got = df.select("want", version_status(F.col("cur"), F.col("lat")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_version_direction(spark):
    rows = [("1.0", "1.1", "up"), ("2.0", "1.9", "down"), ("1.0", "1.0.0", "same"), ("v1", "2", None), (None, "1", None)]
    df = spark.createDataFrame(rows, "a string, b string, want string")
    assert [r.got for r in df.select(version_direction(F.col("a"), F.col("b")).alias("got")).collect()] == [r[2] for r in rows]


def test_revision_age(spark):
    as_of = 1706745600
    ages = [86399, 86400, 172800, -1]
    df = spark.createDataFrame([(as_of - a,) for a in ages] + [(0,), (None,)], "lm long")
    got = [r.a for r in df.select(revision_age(F.col("lm"), as_of).alias("a")).collect()]
    assert got == ["today", "1 day ago", "2 days ago", "-1 days ago", "N/A", "N/A"]


def test_whole_hours(spark):
    as_of = 1706745600
    ts = [dt.datetime.fromtimestamp(as_of - s, UTC) for s in (3599, 3600, -1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    assert [r.h for r in df.select(whole_hours_since(F.col("ts"), as_of).alias("h")).collect()] == [0, 1, -1]


def test_stale_environment_boundary(spark):
    as_of = 1706745600
    day = 86400
    ts = [dt.datetime.fromtimestamp(as_of - s, UTC) for s in (30 * day, 30 * day - 1, 31 * day + 5, -1)]
    ts.append(dt.datetime.fromtimestamp(as_of - 30 * day, UTC) + dt.timedelta(microseconds=1))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "env_id long, captured_at timestamp")
    assert [r.d for r in df.orderBy("env_id").select(whole_days_since(F.col("captured_at"), as_of).alias("d")).collect()] == [30, 29, 31, -1, 29]
    locks = df.select("env_id", "captured_at", F.lit("x86_64-linux").alias("platform"), F.lit("unstable").alias("branch"),
                      F.lit(None).cast("string").alias("locked_rev"))
    got = {r.env_id: r.age_days for r in D.stale_environments(locks, as_of, 30).collect()}
    assert got == {0: 30, 2: 31}


def test_branch_from_lock_url(spark):
    docs = [
        '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r","url":"github:o/r/stable?x=1"}}}}}',
        '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r","url":"github:o/r?ref=stable"}}}}}',
        '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r","url":"https://example.org/r"}}}}}',
        '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r"}}}}}',
        '{"locks":{"nodes":{"nixpkgs":{"locked":{"rev":"r","lastModified":5',
        None,
        '{"locks":{"nodes":{"nixpkgs_2":{"locked":{"rev":"r"}}}}}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string").select(lock_fields(F.col("doc")).alias("l"))
    got = [(r.l.branch, r.l.locked_rev) for r in df.collect()]
    assert got == [("stable", "r"), ("r", "r"), ("unknown", "r"), ("nixos-unstable", "r"), ("nixos-unstable", None),
                   ("nixos-unstable", None), ("nixos-unstable", None)]


def test_watchlist_errors(spark):
    docs = [
        (1, '[packages]\npackages = ["a", "b", "a"]'),
        (2, "[other]\npackages = []"),
        (3, '[packages]\npackages = "a"'),
        (4, "[packages]\npackages = []"),
        (5, "[packages]\n"),
        (6, '[packages]\npackages = ["a", 7]'),
        (7, '[packages]\npackages = [" "]'),
        (8, "[packages\npackages = ["),
        (9, 'packages = ["a"]'),
        (10, None),
    ]
    df = spark.createDataFrame(docs, "env_id long, watch_doc string")
    got = sorted(tuple(r) for r in load_watchlists(df).collect())
    assert got == [
        (1, 0, "a", None), (1, 1, "b", None), (1, 2, "a", None),
        (2, None, None, "missing packages section"), (3, None, None, "packages not a list"), (4, None, None, "empty list"),
        (5, None, None, "empty list"), (6, None, None, "non-string entry"), (7, None, None, "blank entry"),
        (8, None, None, "invalid toml"), (9, None, None, "missing packages section"),
    ]


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(sid, env, dt.datetime(2023, 1, sid, tzinfo=UTC), layout, text) for sid, env, layout, text in rows],
        "snapshot_id long, env_id long, taken_at timestamp, layout string, text string",
    )


def _listing(spark, rows):
    return spark.createDataFrame(
        [(p, r, k, s, x, dt.datetime(2023, 1, 1, tzinfo=UTC)) for p, r, k, s, x in rows],
        "path string, root string, kind string, size long, is_executable boolean, mtime timestamp",
    )


def test_rename_plan_order(spark):
    rows = [(f"/d/{n}", "/d", "file", 1, False) for n in ["b.png", "a.png", "c.jpeg", "a.jpg", "x.PNG", "y.txt"]]
    got = sorted((r.path, r.new_path, r.seq) for r in FI.rename_plan(_listing(spark, rows), "p").collect())
    assert got == [("/d/a.jpg", "/d/p_3.jpg", 3), ("/d/a.png", "/d/p_0.png", 0), ("/d/b.png", "/d/p_1.png", 1), ("/d/c.jpeg", "/d/p_2.jpeg", 2)]


def test_distinct_executables(spark):
    rows = [
        ("/a", "/a", "dir", 0, False), ("/a/bin", "/a", "dir", 0, False), ("/b/.local/bin", "/b", "dir", 0, False),
        ("/a/bin/x", "/a", "file", 1, True), ("/b/.local/bin/x", "/b", "symlink", 1, True),
        ("/a/bin/sub/y", "/a", "file", 1, True), ("/a/bin/z", "/a", "file", 1, False), ("/a/bin/n", "/a", "file", 1, None),
    ]
    assert [r.name for r in FI.distinct_executables(_listing(spark, rows)).collect()] == ["x"]


def test_exclusions_match_whole_segments(spark):
    rows = [("/r/.github/x", "/r", "file", 1, False), ("/r/.git/x", "/r", "file", 1, False), ("/r/a/node_modules", "/r", "dir", 0, False)]
    assert [r.path for r in FI.exclude_paths(_listing(spark, rows)).collect()] == ["/r/.github/x"]


def test_large_file_boundary(spark):
    rows = [("/r/a", "/r", "file", 50_000_000, False), ("/r/b", "/r", "file", 50_000_001, False), ("/r/c", "/r", "file", None, False)]
    assert [r.path for r in FI.large_files(_listing(spark, rows)).collect()] == ["/r/b"]


def _checks(spark, rows):
    return spark.createDataFrame(
        [(r, dt.datetime(2023, 1, 1, h, tzinfo=UTC), c, e, o) for r, h, c, e, o in rows],
        "repo string, checked_at timestamp, command string, exit_code int, output string",
    )


def test_classify_syncs(spark):
    rows = [("/r", 1, "pull", 1, "Already up to date."), ("/r", 2, "pull", 0, "Already up-to-date."),
            ("/r", 3, "pull", 0, "Already up to date."), ("/r", 4, "pull", None, "x"), ("/r", 5, "status", 0, "")]
    got = [r.outcome for r in R.classify_syncs(_checks(spark, rows)).orderBy("checked_at").collect()]
    assert got == ["error", "updated", "up to date", "error"]


def test_change_status_labels(spark):
    rows = [("/a", 1, "status", 0, ""), ("/b", 1, "status", 0, " M x\n"), ("/b", 0, "status", 0, " M x\n?? y\n"), ("/c", 2, "status", 128, "fatal")]
    got = sorted((r.repo or "", r.changes, r.label) for r in R.change_status(_checks(spark, rows)).collect())
    assert got == [("", 1, "dirty"), ("/a", 0, "clean"), ("/b", 1, "1 changes"), ("/c", 0, "clean")]


def test_commit_gate_precedence(spark):
    checks = _checks(spark, [("/r1", 1, "status", 0, ""), ("/r2", 1, "status", 0, " M a"), ("/r3", 1, "status", 0, ""), ("/gone", 1, "status", 128, "")])
    listing = _listing(spark, [
        ("/r1", "/r1", "dir", 0, False), ("/r2", "/r2", "dir", 0, False), ("/r3", "/r3", "dir", 0, False),
        ("/r3/big.bin", "/r3", "file", 60_000_000, False), ("/r1/.git/pack", "/r1", "file", 60_000_000, False),
    ])
    got = sorted((r.repo, r.status) for r in R.commit_gate(checks, listing).collect())
    assert got == [("/gone", "not found"), ("/r1", "no changes"), ("/r2", "ready"), ("/r3", "skipped (large files)")]


def _log(spark, rows):
    return spark.createDataFrame(
        [("/r", f"c{i}", dt.datetime(2023, 1, 1, h, tzinfo=UTC), "a", refs, s) for i, (h, refs, s) in enumerate(rows)],
        "repo string, commit_id string, authored_at timestamp, author string, refs array<string>, subject string",
    )


@pytest.mark.parametrize(
    "tag,kind,want",
    [("v1.2.3", "major", "v2.0.0"), ("1.2.3-rc1", "patch", "v1.2.4"), ("v1.2", "minor", "v0.1.0"), (None, "patch", "v0.0.1"), ("v1.2.3", "other", "v0.1.0")],
)
def test_next_version(spark, tag, kind, want):
    refs = [f"tag: {tag}"] if tag else []
    got = R.next_versions(_log(spark, [(1, refs, "x")]), kind).collect()[0]
    assert got.next_version == want


def test_release_assignment(spark):
    log = _log(spark, [(1, [], "feat(ui): a"), (2, ["tag: v1.0.0"], "fix!: b"), (3, [], "docs: c"), (3, ["tag: v1.1.0"], "Merge x"), (5, [], "chore")])
    got = sorted(tuple(r) for r in R.release_notes(log).collect())
    assert got == [("/r", "unreleased", "other", 1), ("/r", "v1.0.0", "feat", 1), ("/r", "v1.0.0", "fix", 1),
                   ("/r", "v1.1.0", "docs", 1), ("/r", "v1.1.0", "other", 1)]


def test_changelog_sections(spark):
    log = _log(spark, [(1, [], "feat(ui):  éa b "), (1, [], "fix!: b\nmore"), (2, ["tag: v1.0.0"], "Merge x"), (3, [], "chore:"), (3, [], "ci(): run"), (4, [], "feat: new")])
    got = {r.release: r.section.replace("\n\n", "\n") for r in R.changelog_sections(log).collect()}
    assert got == {
        "v1.0.0": "## [1.0.0] - 2023-01-01\n### 🚀 Features\n- _(ui)_ éa b\n### 🐛 Bug Fixes\n- B more\n### 💼 Other\n- Merge x",
        "unreleased": "## [unreleased]\n### 🚀 Features\n- New\n### ⚙️ Miscellaneous Tasks\n- Run",
    }


def _events(spark, rows):
    return spark.createDataFrame(
        [(o, s, dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=s), a, c) for o, s, a, c in rows],
        "owner string, seq long, ts timestamp, action string, content string",
    )


def test_clean_logs_rules(spark):
    rows = [(dt.datetime(2023, 1, 2, 3, 4, 5, 678900, tzinfo=UTC), "h", "ERROR", "a[0] failed"),
            (dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC), "h", "weird", "a[b[c]d]e"),
            (dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC), "h", None, None),
            (dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC), "h", " info", "open [ bracket")]
    df = spark.createDataFrame(rows, "ts timestamp, host string, level string, message string")
    got = [(r.category, r.valid, r.line) for r in clean_logs(df).collect()]
    assert got == [("error", True, "2023-01-02 03:04:05,678 - INFO - ✗ a failed"),
                   ("weird", False, "2023-01-02 03:04:05,000 - INFO - ℹ ad]e"),
                   (None, False, "2023-01-02 03:04:05,000 - INFO - ℹ "),
                   (" info", False, "2023-01-02 03:04:05,000 - INFO - ℹ open [ bracket")]


def test_strip_markup_spans_lines(spark):
    df = spark.createDataFrame([("x[multi\nline]y",)], "m string")
    assert df.select(strip_markup(F.col("m"))).first()[0] == "xy"


def test_hit_rate_rounds_half_even(spark):
    df = spark.createDataFrame(
        [(1, "p", "b", "1", "1", "equal", i == 0, False, "today") for i in range(4)],
        "env_id long, package string, branch string, current string, latest string, status string, current_cached boolean, latest_cached boolean, revision_age string",
    )
    r = D.drift_summary(df).first()
    assert (r.hits, r.misses, r.hit_rate_pct) == (1, 7, 12)


def test_link_walk():
    doc = '{"z":{"children":[{"type":"url","name":"p","url":"u1","kids":[{"type":"url","name":"c","url":"u2"}]}]},' \
          '"a":[{"type":"url","url":"no-name"},{"type":"url","name":"","url":"last"},{"type":"URL","name":"x","url":"y"}]}'
    assert walk_links(doc) == [("p", "u1"), ("c", "u2"), ("", "last")]
    assert walk_links("{broken") is None


def test_definitions(spark):
    body = '[{"meanings":[{"partOfSpeech":"noun","definitions":[{"definition":"a"},{"definition":""},{"definition":"b"}]}]},' \
           '{"meanings":[{"definitions":[{"definition":"c"},{"definition":"d"}]}]}]'
    df = spark.createDataFrame([(body,), ('{"title":"No Definitions"}',), ("[{",)], "b string")
    got = [r[0] for r in df.select(RC.definitions_text(F.col("b"), 3)).collect()]
    assert got == ["noun. a\nnoun. b\n. c", "No definitions found.", "No definitions found."]
    with pytest.raises(ValueError):
        RC.definitions_text(F.col("b"), 0)


def test_drop_fields_keeps_nested(spark):
    import json

    df = spark.createDataFrame([(1, "ipinfo", '{"loc":1,"n":{"loc":2}}'), (2, "ipinfo", "[1]"), (3, "ipinfo", "{bad")], "doc_id long, kind string, body string")
    got = {r.doc_id: (json.loads(r.doc) if r.doc else None) for r in RC.drop_json_fields(df).collect()}
    assert got == {1: {"n": {"loc": 2}}, 2: None, 3: None}


def test_cache_ttl_boundary(spark):
    as_of = 1706745600
    keys = spark.createDataFrame([("b", "p", "k1"), ("b", "p", "k2")], "ref string, platform string, package string")
    cache = spark.createDataFrame([("b", "p", "k1", "1", as_of - 3599), ("b", "p", "k2", "1", as_of - 3600)],
                                  "ref string, platform string, package string, version string, fetched_at long")
    cat = spark.createDataFrame([("b", "p", "k2", "2")], "ref string, platform string, package string, version string")
    got = sorted((r.package, r.version, r.from_cache) for r in D.resolve_keys(keys, cache, cat, as_of, 3600).collect())
    assert got == [("k1", "1", True), ("k2", "2", False)]


def test_only_misses_reach_the_resolver(spark):
    key = "ref string, platform string, package string"
    keys = spark.createDataFrame([("b", "p", k) for k in ("fresh", "stale", "new", "unknown")], key)
    cache = spark.createDataFrame([("b", "p", "fresh", "1", 90), ("b", "p", "stale", "1", 10)], f"{key}, version string, fetched_at long")

    def lookup(asked):
        assert ("b", "p", "fresh") not in asked
        return {k: "2" for k in asked if k[2] != "unknown"}

    def resolver(misses):
        return resolve_batched(misses, D.KEY, lookup, lambda k: "asked alone", value_col="version")

    got = D.resolve_misses(keys, cache, resolver, as_of=100, ttl=50).collect()
    assert sorted((r.package, r.version, r.from_cache, r.fetched_at) for r in got) == [
        ("fresh", "1", True, 90), ("new", "2", False, 100), ("stale", "2", False, 100)]


def test_health_check_without_cache(spark, small_dir):
    import os
    import tempfile

    from stocktake.plans import drift

    out = tempfile.mkdtemp(prefix="health-") + "/run"
    rows = drift.run_env_health_check(spark, small_dir, out_dir=out, use_cache=False)
    plain = drift.run_version_drift(spark, small_dir)
    assert rows.filter("current_cached or latest_cached").count() == 0 and not os.path.exists(f"{out}/version_cache")
    assert rows.select(plain.columns).exceptAll(plain).count() == 0 and plain.exceptAll(rows.select(plain.columns)).count() == 0
    outdated = drift.run_version_drift(spark, small_dir, updates_only=True)
    assert outdated.exceptAll(plain.filter("status = 'outdated'")).count() == 0 and outdated.count() == plain.filter("status = 'outdated'").count()


def test_failed_batches_are_asked_key_by_key(spark):
    def many(keys):
        raise RuntimeError("service refuses batches")

    def one(key):
        if key == ("bad",):
            raise RuntimeError("no such key")
        return key[0].upper()

    got = resolve_batched(spark.createDataFrame([("a",), ("b",), ("bad",)], "k string"), ["k"], many, one)
    assert sorted(map(tuple, got.collect()), key=str) == [("a", "A", "single"), ("b", "B", "single"), ("bad", None, "failed")]


def test_files_named_like_the_repository_folder(spark):
    rows = [("/r/p/.git", 5), ("/r/p/.git/x", 7), ("/r/p/a", 60), ("/r/p/s/b", 1), ("/r//c", None), ("/r/p/s/.git", 70)]
    listing = spark.createDataFrame([(p, "/r", "file", s, False, None) for p, s in rows], FILE_LISTING)
    repos = spark.createDataFrame([("/r/p",), ("/r/p/s",), ("/r/none",)], "repo string")
    assert sorted(map(tuple, FI.files_by_repo(listing, repos, 50).collect())) == [("/r/p", 5, 143, 82, 1), ("/r/p/s", 2, 71, 70, 0)]
    assert sorted(map(tuple, FI.directory_sizes(listing).collect())) == [
        ("/r", "/r", 0, 6, 143), ("/r", "/r/", 1, 1, 0), ("/r", "/r/p", 1, 5, 143), ("/r", "/r/p/.git", 2, 1, 7), ("/r", "/r/p/s", 2, 2, 71)]
