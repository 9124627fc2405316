"""Update reports and cache clean-up on small tables worked out by hand."""

import pytest

from stocktake.operators import updates
from stocktake.operators.files import cache_cleanup

DAY = 86400
LOCKS = "branch string, locked_rev string, last_modified long"
CATALOG = "ref string, platform string, package string, version string"


def test_outdated_since(spark):
    # Revisions of branch b: r1 (day 10), r2 (20, shown twice), r3 (30), r4 (40); r0 has no date.
    locks = [("b", "r1", 10), ("b", "r2", 25), ("b", "r2", 20), ("b", "r3", 30), ("b", "r4", 40), ("b", "r0", 0), ("c", "r5", 15)]
    versions = {"r1": "1.0", "r2": "1.0", "r3": "1.2", "r4": "1.3", "r0": "1.9", "r5": "9"}
    drift = [
        (1, "b", "p", "tool", "1.0", "1.3", "outdated", "r1", 10 * DAY),
        (1, "b", "p", "tool", "1.0", "1.3", "outdated", "r1", 10 * DAY),  # listed twice
        (2, "b", "p", "tool", "1.2", "1.3", "outdated", "r3", 30 * DAY),
        (3, "b", "p", "tool", "1.3", "1.4", "outdated", "r4", 40 * DAY),  # nothing newer is known
        (4, "b", "p", "tool", "1.0", "1.3", "outdated", "r0", 0),  # own revision without a date
        (5, "b", "p", "tool", "no lock", "1.3", "outdated", None, None),
        (6, "b", "p", "tool", "1.3", "1.3", "equal", "r4", 40 * DAY),
    ]
    schema = "env_id long, branch string, platform string, package string, current string, latest string, status string, locked_rev string, last_modified long"
    got = updates.outdated_since(
        spark.createDataFrame(drift, schema),
        spark.createDataFrame([(b, r, d * DAY) for b, r, d in locks], LOCKS),
        spark.createDataFrame([(r, "p", "tool", v) for r, v in versions.items()], CATALOG),
        as_of=50 * DAY + 5,
    )
    rows = {r.env_id: (r.waiting_since and int(r.waiting_since.timestamp()) // DAY, r.days_waiting) for r in got.collect()}
    assert got.count() == 4 and rows == {1: (30, 20), 2: (40, 10), 3: (None, None), 4: (None, None)}


def test_lock_update_effects(spark):
    updates_rows = [(1, 5, "a", "b"), (2, 5, "b", "a"), (3, 5, "a", "unknown"), (4, 5, None, "b")]
    entries = [(e, 5, "p", package) for e in (1, 2, 3, 4) for package in ("up", "up", "same", "new", "absent")]
    catalog = [("a", "p", "up", "1.9"), ("b", "p", "up", "1.10"), ("a", "p", "same", "1"), ("b", "p", "same", "1"), ("b", "p", "new", "x")]
    got = updates.lock_update_effects(
        spark.createDataFrame(updates_rows, "env_id long, captured_at long, old_rev string, new_rev string"),
        spark.createDataFrame(entries, "env_id long, captured_at long, platform string, package string"),
        spark.createDataFrame(catalog, CATALOG),
    )
    rows = {(r.env_id, r.package): (r.old_version, r.new_version, r.change, r.direction) for r in got.collect()}
    assert got.count() == len(rows) and rows == {
        (1, "up"): ("1.9", "1.10", "upgraded", "up"), (1, "new"): (None, "x", "installed", None),
        (2, "up"): ("1.10", "1.9", "upgraded", "down"), (2, "new"): ("x", None, "removed", None),
    }


def test_library_upgrade_plan(spark):
    installed = [
        (1, "a", "1.2-rc1"), (2, "a", "1.2.0"), (3, "a", "1.2.0"), (4, "a", "1.1.99999999999999999999999"), (5, "a", "v9"),
        (1, "b", "0"), (2, "b", "0.0.1"), (1, "c", "x"), (1, "d", "10.0"), (2, "d", "9.9"), (3, "d", "10"),
    ]
    plan = updates.library_upgrade_plan(spark.createDataFrame(installed, "env_id long, package string, version string"))
    assert {tuple(r) for r in plan.collect()} == {(4, "a", "1.1.99999999999999999999999", "1.2.0"), (1, "b", "0", "0.0.1"), (2, "d", "9.9", "10")}


@pytest.mark.parametrize("copies", [1, 2])
def test_cache_cleanup(spark, copies):
    home = "/home/u"
    files = [f"{home}/.cache/a", f"{home}/.cache/x/b", f"{home}/.cache/x/c", f"{home}/.cache/new", f"{home}/p/.cache/d", f"{home}/e"]
    listing = [(p, home, "file") for p in files] + [(f"{home}/.cache/x", home, "dir"), ("/srv/git/t/r/.cache/f", "/srv/git/t/r", "file")]
    # a is alone; b and c are two of three names, the third is e; f is no home's.
    inodes = [(files[0], 1, 1, 8), (files[1], 2, 3, 10), (files[2], 2, 3, 99), (files[5], 2, 3, 10), (files[4], 3, 1, 5)]
    got = cache_cleanup(spark.createDataFrame(listing * copies, "path string, root string, kind string"), spark.createDataFrame(inodes, "path string, inode long, links int, blocks long"))
    assert [tuple(r) for r in got.collect()] == [(home, 4, 1, 8 * 512, 10 * 512)]
