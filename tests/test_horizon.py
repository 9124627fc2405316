"""The history with a horizon in bounded state: same entries however the events
arrive, and state that does not grow with the stream."""

import datetime as dt
import random
import tempfile

from stocktake.sources.tables import stream_table
from stocktake.streaming import jobs
from stocktake.streaming.horizon import bounded_history, merged

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "owner string, seq long, ts timestamp, action string, content string"


def _run(spark, batches, **limits):
    """Feed ``batches`` of (number, hours, text) one after the other, restarting the
    stream each time; return the entries and the number of texts in state."""
    work = tempfile.mkdtemp(prefix="bounded-")
    for batch in batches:
        rows = [("u", n, START + dt.timedelta(hours=hours), "copy", text) for n, hours, text in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/clip_events.parquet")
        got = jobs.run_bounded_history(spark, work, out_dir=f"{work}/out", **limits)
    state = spark.read.format("statestore").load(f"{work}/out/_checkpoint")
    return sorted((r.text, r.seq) for r in got.collect()), state.count()


def test_entries_by_hand(spark):
    # Made-up copies. "a" pauses for 7 hours before its fourth copy; 6 hours are no pause.
    copies = [(0, 0, "a"), (1, 6, "a"), (2, 10, "a"), (3, 17, "a"), (4, 18, "b"), (5, 19, " a ")]
    want = [("a", 0), ("a", 3), ("b", 4)]
    assert _run(spark, [copies])[0] == want
    late = [copies[0], copies[2], copies[1], copies[4], copies[3], copies[5]]
    assert _run(spark, [late[:3], late[3:]])[0] == want


def test_long_replay_keeps_little_state(spark):
    # 400 days of made-up copies, one new text a day and one copied all the time, up to 5 hours late.
    draw = random.Random(1)
    hours = sorted(range(0, 9600, 3), key=lambda h: h + draw.uniform(0, 5))
    copies = [(i, h, "daily" if h % 24 else f"text {h}") for i, h in enumerate(hours)]
    entries, kept = _run(spark, [copies[:1600], copies[1600:]])
    assert len(entries) == 401 and kept <= 3


def test_merging_spans():
    assert merged([[10, 12, 2, 0], [0, 4, 1, 1], [5, 5, 0, 0]], 3) == [[0, 5, 1, 1], [10, 12, 2, 0]]


def test_same_entries_as_the_history_without_bound(spark, small_dir):
    bounded = jobs.run_bounded_history(spark, small_dir)
    whole = jobs.run_dedup_history_horizon(spark, small_dir)
    assert bounded.exceptAll(whole).count() == 0 and whole.exceptAll(bounded).count() == 0


def test_spans_are_joined_without_python_per_text(spark, small_dir):
    events = stream_table(spark, small_dir, "clip_events")
    plan = bounded_history(events)._jdf.queryExecution().analyzed().toString()
    assert "PandasWithState" not in plan and "session_window" in plan


def test_batches_and_pauses_follow_the_rule(spark):
    # Made-up copies of three texts in steps of half an hour, up to 5 hours late.
    draw = random.Random(2)
    copies = [(i, draw.randrange(400) / 2, draw.choice("abc")) for i in range(60)]
    copies.sort(key=lambda c: c[1] + draw.uniform(0, 5))
    want = []
    for text in "abc":
        spans = merged([[int(h * 2), int(h * 2), n, 0] for n, h, t in copies if t == text], 12)
        want += [(text, s[2]) for s in spans]
    assert _run(spark, [copies[:25], copies[25:40], copies[40:]])[0] == sorted(want)
