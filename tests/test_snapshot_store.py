"""The snapshot store against comparisons made from the whole table."""

import datetime as dt
import os

import pytest
from stocktake.plans.snapshot_store import SnapshotStore


def test_a_late_capture_changes_the_next_comparison(spark, tmp_path):
    """Captures made up for this test; changes worked out by hand."""

    def capture(snapshot, day, text):
        return (snapshot, 7, dt.datetime(2024, 1, day), "pins", text)

    schema = "snapshot_id long, env_id long, taken_at timestamp, layout string, text string"
    store = SnapshotStore(spark, "late_captures", str(tmp_path / "store"), buckets=4)
    first = spark.createDataFrame([capture(1, 1, "a==1\nb==1"), capture(3, 3, "a==3"), capture(4, 4, None)], schema)
    store.add(first)
    store.add(first)
    assert {(r.snapshot_id, r.package, r.change) for r in store.changes(first).collect()} == {(3, "a", "upgraded"), (3, "b", "removed")}
    late = spark.createDataFrame([capture(2, 2, "a==2\nc==1")], schema)
    store.add(late)
    got = {(r.snapshot_id, r.prev_snapshot_id, r.package, r.old_version, r.new_version) for r in store.changes(late).collect()}
    assert got == {(2, 1, "a", "1", "2"), (2, 1, "b", "1", None), (2, 1, "c", None, "1"), (3, 2, "a", "2", "3"), (3, 2, "c", "1", None)}
