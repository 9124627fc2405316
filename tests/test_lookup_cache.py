"""The partitioned lookup cache; the rows of the small tests are made up."""

import os

import pytest

from stocktake.plans import drift
from stocktake.plans.lookup_cache import LookupCache

ROW = "ref string, platform string, package string, version string, fetched_at long"
KEYS = "ref string, platform string, package string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_rows_as_a_cache_written_anew(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stored = {tuple(r) for r in drift.run_update_lookup_cache(spark, tables, parts=8).collect()}
    whole = drift.run_refresh_version_cache(spark, tables).filter("version IS NOT NULL")
    assert stored and stored == {tuple(r) for r in whole.collect()}


def test_only_partitions_with_misses_are_written(spark, tmp_path):
    rows = [("r", "p", f"k{i}", "1", 100) for i in range(40)] + [("r", "p", "old", "1", 10)]
    path = str(tmp_path / "cache")
    LookupCache.create(spark.createDataFrame(rows, ROW), path, parts=8)
    cache = LookupCache.open(spark, path)
    asked = []

    def find(missing):
        asked.append({r.package for r in missing.collect()})
        return missing.selectExpr("*", "CASE WHEN package <> 'unknown' THEN '2' END AS version")

    keys = spark.createDataFrame([("r", "p", "k1"), ("r", "p", "k2"), (None, "p", "k")], KEYS)
    assert cache.refresh(keys, find, as_of=110, ttl=50) == 0 and cache.current()[0] == 0
    before = cache.current()[1]
    more = spark.createDataFrame([("r", "p", "k1"), ("r", "p", "old"), ("r", "p", "unknown")], KEYS)
    assert cache.refresh(more, find, as_of=110, ttl=50) == 1
    assert asked == [set(), {"old", "unknown"}]
    version, after = cache.current()
    assert version == 1 and sum(before[p] != after[p] for p in range(8)) == 1
    assert {tuple(r) for r in cache.read(110, 50).collect()} == {*rows[:-1], ("r", "p", "old", "2", 110)}


def test_a_cache_may_begin_empty(spark, tmp_path):
    cache = LookupCache.create(spark.createDataFrame([], ROW), str(tmp_path / "cache"), parts=4)
    assert cache.read().count() == 0
    keys = spark.createDataFrame([("r", "p", "a")], KEYS)
    assert cache.refresh(keys, lambda missing: missing.selectExpr("*", "'1' AS version"), as_of=5, ttl=9) == 1
    assert [tuple(r) for r in cache.read(5, 9).collect()] == [("r", "p", "a", "1", 5)]
