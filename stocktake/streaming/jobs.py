"""Streaming jobs over the capture tables, each restartable from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.logs import clean_logs
from stocktake.operators.repos import OUTCOME_RANK, classify_syncs, pull_outcome
from stocktake.functions.text import nonempty_line_count
from stocktake.plans.keyed import KeyedTable
from stocktake.schemas import TABLES
from stocktake.session import fresh_dir, use_utc
from stocktake.sources.tables import stream_table
from stocktake.streaming.history import copy_spans, dedup_history_stream, history_of, merge_spans
from stocktake.streaming.horizon import LISTED, bounded_history, open_spans
from stocktake.streaming.runner import drain, start_append, start_batches


def run_dedup_history_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``clip_events`` into an append-only history table; return it."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "history_stream")
    q = start_append(dedup_history_stream(stream_table(spark, tables_dir, "clip_events")), f"{out}/table", f"{out}/_checkpoint")
    drain(q)
    return spark.read.parquet(f"{out}/table")


def _upserted(
    spark: SparkSession, tables_dir: str, name: str, out: str, rows: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream table ``name`` through ``rows`` into a keyed table under ``out``;
    return its current rows."""
    table = KeyedTable(spark, f"{out}/table", combine)
    table.create(rows(spark.createDataFrame([], TABLES[name])))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(rows(batch))

    drain(start_batches(stream_table(spark, tables_dir, name), merge, f"{out}/_checkpoint"))
    return table.read()


def run_dedup_history_horizon(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, horizon: str = "6 hours"
) -> DataFrame:
    """Stream ``clip_events`` into a history in which a text appears again once
    it was not copied for ``horizon``. Late events count like others."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "history_horizon")
    return history_of(_upserted(spark, tables_dir, "clip_events", out, lambda events: copy_spans(events, horizon), merge_spans))


def run_bounded_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, horizon: str = "6 hours", delay: str = "6 hours"
) -> DataFrame:
    """Like ``run_dedup_history_horizon`` for events that are at most ``delay``
    late: the stream only keeps state about recent texts, and appends each entry
    once. Entries that later events could still change come from that state."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "history_bounded")
    drain(start_append(bounded_history(stream_table(spark, tables_dir, "clip_events"), horizon, delay), f"{out}/table", f"{out}/_checkpoint"))
    return spark.read.schema(LISTED).parquet(f"{out}/table").unionByName(open_spans(spark, f"{out}/_checkpoint"))


def run_clean_logs_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ``log_messages`` as a stream: every line to ``lines``, and the
    lines of unknown categories also to the side output ``invalid``."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "clean_logs_stream")
    cleaned = clean_logs(stream_table(spark, tables_dir, "log_messages"))
    main = start_append(cleaned, f"{out}/lines", f"{out}/_checkpoint_lines")
    side = start_append(cleaned.filter(~F.col("valid")), f"{out}/invalid", f"{out}/_checkpoint_invalid")
    drain(main, side)
    return spark.read.parquet(f"{out}/lines")


def run_sync_stream_classify(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label pull results of ``repo_checks`` as a stream into an append table."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "sync_stream")
    drain(start_append(classify_syncs(stream_table(spark, tables_dir, "repo_checks")), f"{out}/table", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/table")


def _repo_state_rows(checks: DataFrame) -> DataFrame:
    """One candidate row per check: the status part or the pull part, the
    other left null (both for a failed status check), each with an ordering struct for the merge."""
    outcome = pull_outcome(F.col("exit_code"), F.col("output"))
    rank = F.create_map(*[x for k, v in OUTCOME_RANK.items() for x in (F.lit(k), F.lit(v))])[outcome]
    status = (F.col("command") == "status") & (F.col("exit_code") == 0)
    pull = F.col("command") == "pull"
    return checks.select(
        "repo",
        F.when(status, F.struct(F.col("checked_at").alias("at"), nonempty_line_count(F.col("output")).alias("changes"))).alias("s"),
        F.when(pull, F.struct(F.col("checked_at").alias("at"), rank.alias("r"), outcome.alias("outcome"))).alias("p"),
    )


def _merge_repo_state(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("repo").agg(F.max("s").alias("s"), F.max("p").alias("p"))
    return agg.select("repo", "s", "p")


def repo_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "repo",
        F.col("s.at").alias("status_at"),
        F.col("s.changes").cast("long").alias("changes"),
        F.col("p.at").alias("pull_at"),
        F.col("p.outcome").alias("pull_outcome"),
    )


def run_latest_repo_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert each micro-batch of ``repo_checks`` into a table keyed by repo
    holding the newest successful status and the newest pull outcome."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "repo_state")
    return repo_state_view(_upserted(spark, tables_dir, "repo_checks", out, _repo_state_rows, _merge_repo_state))


ENV_STATE_COLUMNS = ["env_id", "captured_at", "platform", "lock_doc", "watch_doc"]


def _merge_env_state(rows: DataFrame) -> DataFrame:
    """Newest capture per env; equal times ordered by (lock_doc, watch_doc,
    platform), nulls lowest. The rule is idempotent, so a late or replayed
    capture never replaces a newer one."""
    best = F.max(F.struct("captured_at", "lock_doc", "watch_doc", "platform")).alias("c")
    return rows.groupBy("env_id").agg(best).select("env_id", "c.captured_at", "c.platform", "c.lock_doc", "c.watch_doc")


def run_upsert_env_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ``env_configs`` read as a stream into a current-state table keyed by env_id."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "env_state")
    return _upserted(spark, tables_dir, "env_configs", out, lambda captures: captures.select(*ENV_STATE_COLUMNS), _merge_env_state).select(*ENV_STATE_COLUMNS)
