"""Repository jobs over ``repo_checks``, ``commit_log`` and ``file_listing``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import repos as R
from stocktake.plans.keyed import KeyedTable
from stocktake.session import fresh_dir, use_utc
from stocktake.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def run_change_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.change_status(_t(spark, tables_dir, "repo_checks"))


def run_commit_gate(spark: SparkSession, tables_dir: str, limit_bytes: int | None = R.LARGE_BYTES) -> DataFrame:
    return R.commit_gate(_t(spark, tables_dir, "repo_checks"), _t(spark, tables_dir, "file_listing"), limit_bytes)


def run_classify_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_syncs(_t(spark, tables_dir, "repo_checks"))


def run_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.staleness(_t(spark, tables_dir, "commit_log"))


def run_recent_commits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.recent_commits(_t(spark, tables_dir, "commit_log"), k)


def run_next_versions(spark: SparkSession, tables_dir: str, release_type: str = "minor") -> DataFrame:
    return R.next_versions(_t(spark, tables_dir, "commit_log"), release_type)


def run_release_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.release_notes(_t(spark, tables_dir, "commit_log")).select("repo", "release", "change_type", "commits")


def run_repo_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repo_health(
        _t(spark, tables_dir, "repo_checks"), _t(spark, tables_dir, "commit_log"), _t(spark, tables_dir, "file_listing")
    )


def run_commit_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.commit_activity_daily(_t(spark, tables_dir, "commit_log")).select("repo", "day", "commits", "authors")


def run_approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_authors(_t(spark, tables_dir, "commit_log"))


def ingest_commits(spark: SparkSession, extract: DataFrame, table_path: str) -> DataFrame:
    """Upsert a commit-log extract into the keyed commit table at
    ``table_path``; re-running with the same extract changes nothing."""
    table = KeyedTable(spark, table_path, R.merge_commits)
    table.merge(extract.select("repo", "commit_id", "authored_at", "author", "refs", "subject"))
    return table.read()


def run_ingest_commit_log(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    return ingest_commits(spark, _t(spark, tables_dir, "commit_log"), table_path or fresh_dir(spark, "commits"))


def run_failing_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories that cannot be pulled now, and since when."""
    return R.failing_syncs(_t(spark, tables_dir, "repo_checks"))


def run_release_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the changelog sections as a table (``sections``) and one text
    document per repository, newest release first (``changelogs``); return the
    sections."""
    out = out_dir or fresh_dir(spark, "changelogs")
    R.changelog_sections(_t(spark, tables_dir, "commit_log")).write.mode("errorifexists").parquet(f"{out}/sections")
    sections = spark.read.parquet(f"{out}/sections")
    # A folder name may hold 255 bytes only: a readable start and a digest.
    name = F.concat_ws("-", F.left(F.regexp_replace("repo", "[^A-Za-z0-9.]+", "_"), F.lit(100)), F.left(F.sha2("repo", 256), F.lit(16)))
    ordered = sections.withColumn("changelog", name).repartition("changelog")
    ordered = ordered.sortWithinPartitions("changelog", F.desc_nulls_first("released_at"), F.desc("release"))
    ordered.select("changelog", F.concat("section", F.lit("\n")).alias("value")).write.partitionBy("changelog").text(f"{out}/changelogs")
    return sections
