"""Drift jobs: environments' locked package sets against their branch heads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import drift as D
from stocktake.operators import updates as U
from stocktake.plans.lookup_cache import LookupCache
from stocktake.session import fresh_dir, use_utc
from stocktake.sources.locks import extract_locks
from stocktake.sources.tables import read_table
from stocktake.sources.watchlists import load_watchlists


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return D.latest_captures(read_table(spark, tables_dir, "env_configs"))


def run_extract_locks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch, locked revision and modification time of each environment's
    newest lock document."""
    latest = _latest(spark, tables_dir).select("env_id", "platform", "lock_doc")
    return extract_locks(latest).select("env_id", "platform", "branch", "locked_rev", "last_modified")


def run_load_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package rows of each environment's newest watchlist, or its first error."""
    return load_watchlists(_latest(spark, tables_dir).select("env_id", "watch_doc"))


def run_version_drift(spark: SparkSession, tables_dir: str, updates_only: bool = False) -> DataFrame:
    """Uncached drift: each watched package at the locked revision against the
    branch head, for every environment's newest capture."""
    entries = D.watch_entries(_latest(spark, tables_dir))
    return D.version_drift(entries, read_table(spark, tables_dir, "pkg_catalog"), updates_only)


def cached_drift_rows(spark: SparkSession, tables_dir: str, as_of: int = D.AS_OF, ttl: int = D.TTL) -> DataFrame:
    """Drift rows using the lookup cache (not persisted)."""
    entries = D.watch_entries(_latest(spark, tables_dir))
    cache = read_table(spark, tables_dir, "version_cache")
    return D.cached_drift(entries, read_table(spark, tables_dir, "pkg_catalog"), cache, as_of, ttl)


def run_refresh_version_cache(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: int = D.AS_OF,
    ttl: int = D.TTL,
    resolver: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write the next lookup cache to a new folder (never over the one read)
    and return it as read back. Keys that the cache lacks are looked up by
    ``resolver`` (see ``resolve_misses``), or in the catalog without one."""
    keys = D.needed_keys(D.watch_entries(_latest(spark, tables_dir)))
    cache = read_table(spark, tables_dir, "version_cache")
    if resolver:
        resolved = D.resolve_misses(keys, cache, resolver, as_of, ttl)
    else:
        resolved = D.resolve_keys(keys, cache, read_table(spark, tables_dir, "pkg_catalog"), as_of, ttl)
    out = out_dir or fresh_dir(spark, "version_cache")
    D.next_cache(cache, resolved, as_of, ttl).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_update_lookup_cache(spark: SparkSession, tables_dir: str, path: str | None = None, parts: int = 64) -> DataFrame:
    """Store the lookup cache by partitions, look up what the newest watchlists
    need and the cache lacks, writing only the partitions that change, and
    return the fresh rows. For caches too large to be written anew each time;
    later refreshes go through ``LookupCache.open``."""
    keys = D.needed_keys(D.watch_entries(_latest(spark, tables_dir)))
    catalog = read_table(spark, tables_dir, "pkg_catalog").select(*D.KEY, "version")
    cache = LookupCache.create(read_table(spark, tables_dir, "version_cache"), path or fresh_dir(spark, "lookup_cache"), parts)
    cache.refresh(keys, lambda missing: missing.join(catalog, D.KEY))
    return cache.read()


def run_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.drift_summary(cached_drift_rows(spark, tables_dir)).select(
        "env_id", "branch", "revision_age", "packages", "outdated", "hits", "misses", "hit_rate_pct"
    )


def write_reports(reports: DataFrame, out_dir: str) -> None:
    """One JSON line per environment: {"env_id": ..., "report": {...}}."""
    line = F.concat(F.lit('{"env_id":'), F.col("env_id").cast("string"), F.lit(',"report":'), F.col("report"), F.lit("}"))
    reports.select(line.alias("value")).write.mode("errorifexists").text(out_dir)


def run_drift_report_json(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, updates_only: bool = False
) -> DataFrame:
    """Build and write one JSON report per environment; return the reports."""
    reports = D.drift_report(cached_drift_rows(spark, tables_dir), updates_only)
    out = out_dir or fresh_dir(spark, "drift_reports")
    write_reports(reports, out)
    parsed = spark.read.text(out).select(F.from_json("value", "env_id bigint, report string").alias("r"))
    return parsed.select("r.env_id", "r.report")


def run_drift_updates_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like ``run_drift_report_json``, with outdated packages only."""
    return run_drift_report_json(spark, tables_dir, out_dir, updates_only=True)


def run_env_health_check(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: int = D.AS_OF, ttl: int = D.TTL, use_cache: bool = True
) -> DataFrame:
    """The whole drift job. Writes, under ``out_dir``:

    - ``captures``: each environment's newest capture with its parsed watchlist;
    - ``invalid_watchlists``: environments whose newest watchlist is invalid, with the error;
    - ``entries``: one row per valid watchlist entry, with the lock fields;
    - ``version_cache``: the next lookup cache (with ``use_cache``; else the
      cache is neither read nor written);
    - ``drift``: one row per watch entry with current, latest, status and cache flags;
    - ``summary``: per-environment counts and hit rate;
    - ``reports``: one JSON report per environment.

    Each newest capture's watchlist is parsed once, into ``captures``, and
    both the invalid watchlists and the entries are read from there. The
    drift table is written once and re-read for the summary and reports,
    which cuts the lineage instead of recomputing the joins.
    """
    out = out_dir or fresh_dir(spark, "env_health_check")
    D.parse_watchlists(_latest(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out}/captures")
    parsed = spark.read.parquet(f"{out}/captures")
    parsed.filter(F.col("w.error").isNotNull()).select("env_id", F.col("w.error").alias("error")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/invalid_watchlists")
    D.entries_of(parsed).write.mode("errorifexists").parquet(f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")
    cache = read_table(spark, tables_dir, "version_cache")
    catalog = read_table(spark, tables_dir, "pkg_catalog")
    if use_cache:
        resolved = D.resolve_keys(D.needed_keys(entries), cache, catalog, as_of, ttl)
        D.next_cache(cache, resolved, as_of, ttl).write.mode("errorifexists").parquet(f"{out}/version_cache")
    else:
        cache = cache.limit(0)
    D.cached_drift(entries, catalog, cache, as_of, ttl).write.mode("errorifexists").parquet(f"{out}/drift")
    drift = spark.read.parquet(f"{out}/drift")
    D.drift_summary(drift).write.mode("errorifexists").parquet(f"{out}/summary")
    write_reports(D.drift_report(drift), f"{out}/reports")
    return drift


def run_branch_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.branch_adoption(run_extract_locks(spark, tables_dir)).select(
        "branch", "platform", "envs", "no_lock", "median_age_days"
    )


def run_package_outdated_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.package_outdated_rank(run_version_drift(spark, tables_dir))


def run_drift_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncached drift for every capture, counted per month of capture and status."""
    use_utc(spark)
    captures = D.distinct_captures(read_table(spark, tables_dir, "env_configs"))
    entries = D.watch_entries(captures)
    out = D.compare_entries(entries, read_table(spark, tables_dir, "pkg_catalog").select(*D.KEY, "version"))
    return D.drift_trend(out.select("env_id", "captured_at", "status")).select("month", "status", "rows", "envs")


def run_lock_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    captures = D.distinct_captures(read_table(spark, tables_dir, "env_configs"))
    return D.lock_updates(D.capture_locks(captures))


def run_stale_environments(
    spark: SparkSession, tables_dir: str, as_of: int = D.AS_OF, max_age_days: int = 30
) -> DataFrame:
    """Environments not captured for ``max_age_days`` days or more, with the
    branch and revision they were last seen on."""
    return D.stale_environments(D.capture_locks(_latest(spark, tables_dir)), as_of, max_age_days)


def run_lookup_cache_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.cache_health(read_table(spark, tables_dir, "version_cache"), read_table(spark, tables_dir, "pkg_catalog"))


def run_catalog_revision_diff(
    spark: SparkSession, tables_dir: str, ref_a: str = "stable-23.11", ref_b: str = "unstable"
) -> DataFrame:
    return D.catalog_diff(read_table(spark, tables_dir, "pkg_catalog"), ref_a, ref_b)


def run_resolve_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key that the newest watchlists need, with its catalog version or null."""
    keys = D.needed_keys(D.watch_entries(_latest(spark, tables_dir)))
    return keys.join(read_table(spark, tables_dir, "pkg_catalog").select(*D.KEY, "version"), D.KEY, "left")


def run_outdated_since(spark: SparkSession, tables_dir: str, as_of: int = D.AS_OF) -> DataFrame:
    """Since when each environment's outdated packages have had an update."""
    catalog = read_table(spark, tables_dir, "pkg_catalog")
    drift = D.compare_entries(D.watch_entries(_latest(spark, tables_dir)), catalog.select(*D.KEY, "version"))
    locks = extract_locks(read_table(spark, tables_dir, "env_configs").select("lock_doc").distinct())
    return U.outdated_since(drift, locks, catalog, as_of)


def run_lock_update_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of watched packages before and after each lock update."""
    use_utc(spark)
    captures = D.distinct_captures(read_table(spark, tables_dir, "env_configs"))
    updates = D.lock_updates(D.capture_locks(captures))
    entries = D.watch_entries(captures.join(updates, ["env_id", "captured_at"], "left_semi"))
    return U.lock_update_effects(updates, entries, read_table(spark, tables_dir, "pkg_catalog"))
