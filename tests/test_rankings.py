"""Rankings and unions against rows worked out by hand; all input is made up."""

import datetime as dt

from stocktake.operators.drift import drift_trend, package_outdated_rank
from stocktake.operators.links import owner_link_union


def test_packages_outdated_in_most_environments(spark):
    rows = [(1, "fd", "outdated"), (1, "fd", "outdated"), (2, "fd", "equal"), (3, "fd", "outdated"), (1, "jq", "outdated"), (1, "ab", "outdated"), (2, "ok", "equal"), (2, "un", "unknown")]
    drift = spark.createDataFrame(rows, "env_id long, package string, status string")
    got = [tuple(r) for r in package_outdated_rank(drift, 2).orderBy("rank").collect()]
    assert got == [(1, "fd", 2, 3), (2, "ab", 1, 1)]


def test_drift_by_month_of_capture(spark):
    def at(month, day):
        return dt.datetime(2024, month, day, 12)

    rows = [(1, at(1, 1), "equal"), (1, at(1, 31), "equal"), (2, at(1, 5), "equal"), (1, at(1, 1), "outdated"), (1, at(2, 1), "equal")]
    got = drift_trend(spark.createDataFrame(rows, "env_id long, captured_at timestamp, status string")).collect()
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {(r.month, r.status, r.rows, r.envs) for r in got} == {(january, "equal", 3, 2), (january, "outdated", 1, 1), (february, "equal", 1, 1)}


def test_links_of_both_stores(spark):
    links = "owner string, url string"
    relational = spark.createDataFrame([("a", "u"), ("a", "u"), ("b", "u"), ("a", None)], links)
    trees = spark.createDataFrame([("a", "u"), ("a", "v")], links)
    assert {tuple(r) for r in owner_link_union(relational, trees).collect()} == {("a", "u", 2), ("b", "u", 1), ("a", "v", 1)}
