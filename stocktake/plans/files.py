"""File inventory jobs over the ``file_listing`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import files as FI
from stocktake.session import fresh_dir, use_utc
from stocktake.sources.tables import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "file_listing")


def run_exclude_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.exclude_paths(_listing(spark, tables_dir))


def run_large_files(spark: SparkSession, tables_dir: str, limit_bytes: int = FI.LARGE_BYTES) -> DataFrame:
    return FI.large_files(_listing(spark, tables_dir), limit_bytes)


def run_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.empty_files(_listing(spark, tables_dir))


def run_find_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.find_repos(_listing(spark, tables_dir))


def run_usage_by_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.usage_by_child(_listing(spark, tables_dir)).select("root", "child", "files", "bytes")


def run_directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.directory_sizes(_listing(spark, tables_dir)).select("root", "dir", "depth", "files", "bytes")


def run_approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.size_quantiles(_listing(spark, tables_dir))


def run_largest_files_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return FI.largest_files(_listing(spark, tables_dir), k)


def run_rename_plan(spark: SparkSession, tables_dir: str, prefix: str = "img") -> DataFrame:
    return FI.rename_plan(_listing(spark, tables_dir), prefix)


def run_pick_random(spark: SparkSession, tables_dir: str, seed: str = "wall") -> DataFrame:
    return FI.pick_random(_listing(spark, tables_dir), seed)


def run_distinct_executables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.distinct_executables(_listing(spark, tables_dir))


def run_executable_shadowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.executable_shadowing(_listing(spark, tables_dir)).select("root", "name", "dirs")


def configured_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories named by the check results."""
    return read_table(spark, tables_dir, "repo_checks").select("repo").distinct()


def run_files_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.files_by_repo(_listing(spark, tables_dir), configured_repos(spark, tables_dir)).select(
        "repo", "files", "bytes", "git_bytes", "large"
    )


def run_load_file_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the listing; write clean rows to ``inventory`` and bad rows
    with their reason to ``quarantine``; return every distinct row with its
    reason (null when clean)."""
    out = out_dir or fresh_dir(spark, "file_listing")
    checked = FI.validate_listing(_listing(spark, tables_dir))
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out}/inventory")
    checked.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked


def run_storage_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge shared storage to users by the blocks their files take."""
    return FI.storage_by_user(read_table(use_utc(spark), tables_dir, "file_inodes"))


def run_cache_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk space that each home gets back when its cache is deleted."""
    return FI.cache_cleanup(_listing(spark, tables_dir), read_table(spark, tables_dir, "file_inodes"))
