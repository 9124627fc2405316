"""Streaming jobs across several batches and a restart from the checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stocktake.operators.logs import clean_logs
from stocktake.operators.repos import classify_syncs
from stocktake.plans.keyed import KeyedTable
from stocktake.schemas import ENV_CONFIGS
from stocktake.sources.tables import read_table
from stocktake.streaming import jobs


def _split_table(src_dir: str, name: str, parts: int) -> str:
    """Copy one table into a fresh folder as ``parts`` files, so a stream sees
    several batches; returns the folder holding ``<name>.parquet/``."""
    out = tempfile.mkdtemp(prefix="stream-input-")
    t = pq.read_table(f"{src_dir}/{name}.parquet")
    os.makedirs(f"{out}/{name}.parquet")
    step = max(1, t.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{out}/{name}.parquet/part-{i:03d}.parquet")
    return out


def _restarted(spark, run, tables, name, parts=4):
    """Run a job on the first half of the files, then again with all files
    against the same output and checkpoint."""
    full = _split_table(tables, name, parts)
    half = tempfile.mkdtemp(prefix="stream-half-")
    os.makedirs(f"{half}/{name}.parquet")
    files = sorted(os.listdir(f"{full}/{name}.parquet"))
    for f in files[: parts // 2]:
        os.link(f"{full}/{name}.parquet/{f}", f"{half}/{name}.parquet/{f}")
    out = tempfile.mkdtemp(prefix="stream-out-")
    run(spark, half, out_dir=out)
    for f in files[parts // 2:]:
        os.link(f"{full}/{name}.parquet/{f}", f"{half}/{name}.parquet/{f}")
    return run(spark, half, out_dir=out)


def test_clean_logs_stream_exactly_once(spark, small_dir):
    got = _restarted(spark, jobs.run_clean_logs_stream, small_dir, "log_messages")
    want = clean_logs(read_table(spark, small_dir, "log_messages"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sync_stream_exactly_once(spark, small_dir):
    got = _restarted(spark, jobs.run_sync_stream_classify, small_dir, "repo_checks")
    want = classify_syncs(read_table(spark, small_dir, "repo_checks"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_env_state_late_capture_does_not_win(spark, small_dir):
    got = _restarted(spark, jobs.run_upsert_env_state, small_dir, "env_configs", parts=5)
    configs = read_table(spark, small_dir, "env_configs")
    want = configs.groupBy("env_id").agg(F.max(F.struct("captured_at", "lock_doc", "watch_doc", "platform")).alias("c")).select(
        "env_id", "c.captured_at", "c.platform", "c.lock_doc", "c.watch_doc")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_repo_state_replayed_merge_is_stable(spark, small_dir):
    out = tempfile.mkdtemp(prefix="repo-state-")
    first = jobs.run_latest_repo_state(spark, small_dir, out_dir=out).collect()
    again = jobs.run_latest_repo_state(spark, small_dir, out_dir=out).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_horizon_history_is_the_same_for_any_arrival_order(spark):
    # Made-up copies: hours after the first of January, in order of time.
    copies = [("u", 0, "a"), ("u", 5, "a"), ("u", 10, "a"), ("u", 17, "a"), ("u", 1, "late"), ("v", 6, "a"), ("u", None, "a"), ("u", 500, "b")]
    start = dt.datetime(2024, 1, 1)
    rows = [(o, i, None if h is None else start + dt.timedelta(hours=h), "copy", t) for i, (o, h, t) in enumerate(copies)]
    want = {("u", "a", 0), ("u", "a", 3), ("u", "late", 4), ("v", "a", 5), ("u", "a", 6), ("u", "b", 7)}
    for batches in ([rows], [[r] for r in reversed(rows)], [rows[5:], rows[2:5], rows[:2]]):
        work = tempfile.mkdtemp(prefix="horizon-")
        for batch in batches:
            spark.createDataFrame(batch, "owner string, seq long, ts timestamp, action string, content string").write.mode("append").parquet(
                f"{work}/clip_events.parquet"
            )
            got = jobs.run_dedup_history_horizon(spark, work, out_dir=f"{work}/out")
        found = [(r.owner, r.text, r.seq) for r in got.collect()]
        assert len(found) == len(want) and set(found) == want


def test_compacted_table_has_the_same_rows(spark):
    work = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, f"{work}/t", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    for v in (2, 3, 1):
        table.merge(spark.createDataFrame([("a", v), ("b", -v)], "k string, v int"))
    small = table.compact(f"{work}/small")
    assert spark.read.parquet(small.path).count() == 2
    assert sorted(map(tuple, small.read().collect())) == sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", -1)]


def test_new_checkpoint_on_an_old_table_keeps_all_rows(spark):
    work = tempfile.mkdtemp(prefix="state-")
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    for env in (1, 2):
        rows = spark.createDataFrame([(env, at, "p", None, None)], ENV_CONFIGS)
        rows.write.parquet(f"{work}/in{env}/env_configs.parquet")
    jobs.run_upsert_env_state(spark, f"{work}/in1", f"{work}/out1").collect()
    shutil.copytree(f"{work}/out1/table", f"{work}/out2/table")
    got = jobs.run_upsert_env_state(spark, f"{work}/in2", f"{work}/out2")
    assert sorted(r.env_id for r in got.collect()) == [1, 2]


def test_commit_ingest_rerun_is_stable(spark, small_dir):
    from stocktake.plans.repos import ingest_commits

    path = tempfile.mkdtemp(prefix="commits-") + "/t"
    log = read_table(spark, small_dir, "commit_log")
    once = ingest_commits(spark, log, path)
    twice = ingest_commits(spark, log, path)
    assert once.count() == twice.count() == log.select("repo", "commit_id").distinct().count()
    assert twice.exceptAll(once).count() == 0
