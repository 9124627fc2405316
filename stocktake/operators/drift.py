"""Version drift: is each watched package at an environment's locked revision
as new as the head of the branch it follows?

Inputs are the captured environment configurations (lock document plus
watchlist document), a version catalog keyed by (ref, platform, package), and
optionally a cache of earlier catalog lookups with their fetch times.

Plan shape: the needed lookups are reduced to distinct keys first, so a
package watched by many environments is resolved once. Entry rows then join
the resolved keys twice, once for the locked revision and once for the branch
head; both joins shuffle the lookup side on the same key, which Spark reuses.
Sizes are never assumed: adaptive execution broadcasts a side only when its
measured size is under the threshold, and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.timecalc import DAY, floor_div, revision_age, whole_days_since
from stocktake.functions.versions import NO_LOCK, NOT_FOUND, with_version_status
from stocktake.operators.ordered import group_previous
from stocktake.sources.locks import with_lock_fields
from stocktake.sources.watchlists import watch_fields

AS_OF = 1706745600  # 2024-02-01T00:00:00Z, the reference time of the reports
TTL = 3600  # seconds a cached lookup stays fresh
KEY = ["ref", "platform", "package"]
DRIFT_COLUMNS = ["env_id", "package", "branch", "current", "latest", "status"]


def latest_captures(configs: DataFrame) -> DataFrame:
    """One row per environment: its newest capture. Captures at the same time
    are ordered by (lock_doc, watch_doc, platform), nulls lowest, so the
    choice never depends on input order."""
    best = F.max(F.struct("captured_at", "lock_doc", "watch_doc", "platform")).alias("c")
    return configs.groupBy("env_id").agg(best).select("env_id", "c.captured_at", "c.platform", "c.lock_doc", "c.watch_doc")


def distinct_captures(configs: DataFrame) -> DataFrame:
    """Every capture once; repeated rows are copies."""
    return configs.select("env_id", "captured_at", "platform", "lock_doc", "watch_doc").distinct()


def capture_locks(captures: DataFrame) -> DataFrame:
    """Captures with their lock fields: branch, locked_rev, last_modified."""
    return with_lock_fields(captures.select("env_id", "captured_at", "platform", "lock_doc"))


def parse_watchlists(captures: DataFrame) -> DataFrame:
    """Captures with their watchlist parsed into ``w`` = struct(packages,
    error); the raw watchlist is dropped."""
    return captures.select("env_id", "captured_at", "platform", "lock_doc", watch_fields(F.col("watch_doc")).alias("w"))


def entries_of(parsed: DataFrame) -> DataFrame:
    """One row per valid watchlist entry of parsed captures, with the
    capture's lock fields. Invalid or null watchlists give no rows."""
    valid = parsed.filter(F.col("w.error").isNull() & F.col("w.packages").isNotNull())
    # The lock document is parsed once per capture, before its packages become rows.
    located = with_lock_fields(valid)
    return located.select(*[c for c in located.columns if c != "w"], F.posexplode("w.packages").alias("pos", "package"))


def watch_entries(captures: DataFrame) -> DataFrame:
    """One row per valid watchlist entry of each capture, with the capture's
    lock fields. Invalid or null watchlists give no rows."""
    return entries_of(parse_watchlists(captures))


def _lookup(entries: DataFrame, table: DataFrame, ref_col: str, out: str) -> DataFrame:
    """Left-join ``table`` (KEY + version) on (ref_col, platform, package),
    adding its version as ``out``."""
    side = table.select(F.col("ref").alias(ref_col), "platform", "package", F.col("version").alias(out))
    return entries.join(side, [ref_col, "platform", "package"], "left")


def compare_entries(entries: DataFrame, catalog: DataFrame, fresh: DataFrame | None = None) -> DataFrame:
    """Attach current and latest versions to watch entries and classify them.

    ``catalog`` and the optional ``fresh`` cache rows have KEY and
    ``version``; a fresh cache row wins over the catalog and sets the
    ``*_cached`` flag. ``current`` is ``no lock`` without a locked revision; a
    missing version is ``not found``. The two lookups of the current key run
    back to back, so they share one shuffle of the entries, as do the two of
    the latest key.
    """
    e = entries
    for ref_col, p in (("locked_rev", "cur"), ("branch", "lat")):
        if fresh is not None:
            e = _lookup(e, fresh, ref_col, f"{p}_fresh")
        e = _lookup(e, catalog, ref_col, f"{p}_cat")

    def pick(p: str) -> Column:
        return F.coalesce(F.col(f"{p}_fresh"), F.col(f"{p}_cat")) if fresh is not None else F.col(f"{p}_cat")

    current = F.when(F.col("locked_rev").isNull(), F.lit(NO_LOCK)).otherwise(F.coalesce(pick("cur"), F.lit(NOT_FOUND)))
    out = e.withColumn("current", current).withColumn("latest", F.coalesce(pick("lat"), F.lit(NOT_FOUND)))
    out = with_version_status(out, "current", "latest")
    if fresh is not None:
        out = out.withColumn("current_cached", F.col("locked_rev").isNotNull() & F.col("cur_fresh").isNotNull())
        out = out.withColumn("latest_cached", F.col("lat_fresh").isNotNull())
    return out


def version_drift(entries: DataFrame, catalog: DataFrame, updates_only: bool = False) -> DataFrame:
    """Status of each watch entry, or of the outdated ones only, against the
    catalog, without a cache."""
    out = compare_entries(entries, catalog.select(*KEY, "version")).select(*DRIFT_COLUMNS)
    return out.filter(F.col("status") == "outdated") if updates_only else out


def needed_keys(entries: DataFrame) -> DataFrame:
    """Distinct lookup keys of the entries: the locked revision (when there is
    one) and the branch head. Keys with a null part are skipped."""
    cur = entries.select(F.col("locked_rev").alias("ref"), "platform", "package")
    lat = entries.select(F.col("branch").alias("ref"), "platform", "package")
    keys = cur.unionByName(lat)
    return keys.filter(F.col("ref").isNotNull() & F.col("platform").isNotNull() & F.col("package").isNotNull()).distinct()


def is_fresh(fetched_at: Column, as_of: int, ttl: int) -> Column:
    """A lookup is fresh while its age is strictly below the TTL (rows fetched
    after ``as_of`` have a negative age and count as fresh)."""
    return (F.lit(as_of) - fetched_at) < F.lit(ttl)


def resolve_keys(keys: DataFrame, cache: DataFrame, catalog: DataFrame, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
    """Resolve distinct keys: a fresh cache row wins (``from_cache`` true),
    else the catalog, else the key is dropped (it will read ``not found``)."""
    fresh = cache.filter(is_fresh(F.col("fetched_at"), as_of, ttl)).select(
        *KEY, F.col("version").alias("cached_version"), F.col("fetched_at").alias("cached_at")
    )
    cat = catalog.select(*KEY, F.col("version").alias("catalog_version"))
    k = keys.join(fresh, KEY, "left").join(cat, KEY, "left")
    k = k.filter(F.col("cached_version").isNotNull() | F.col("catalog_version").isNotNull())
    return k.select(
        *KEY,
        F.coalesce("cached_version", "catalog_version").alias("version"),
        F.col("cached_version").isNotNull().alias("from_cache"),
        F.coalesce("cached_at", F.lit(as_of).cast("long")).alias("fetched_at"),
    )


def resolve_misses(
    keys: DataFrame, cache: DataFrame, resolver: Callable[[DataFrame], DataFrame], as_of: int = AS_OF, ttl: int = TTL
) -> DataFrame:
    """Like ``resolve_keys``, with versions from a service instead of a catalog.

    ``resolver`` takes the distinct keys without a fresh cache row and returns
    them with a ``version``, as ``resolve_batched`` does. Keys whose version is
    null are dropped. Write the result before reading it twice, or the service
    is asked twice."""
    fresh = cache.filter(is_fresh(F.col("fetched_at"), as_of, ttl)).select(*KEY, "version", "fetched_at")
    hits = keys.join(fresh, KEY).withColumn("from_cache", F.lit(True))
    found = resolver(keys.join(fresh.filter("version is not null"), KEY, "left_anti")).filter("version is not null")
    found = found.select(*KEY, "version", F.lit(False).alias("from_cache"), F.lit(as_of).cast("long").alias("fetched_at"))
    return hits.filter("version is not null").unionByName(found)


def next_cache(cache: DataFrame, resolved: DataFrame, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
    """The cache to write after a run: every fresh row unchanged (needed or
    not) plus the keys resolved from the catalog, stamped ``as_of``. Stale
    rows nobody needed are dropped; ``not found`` is never cached."""
    fresh = cache.filter(is_fresh(F.col("fetched_at"), as_of, ttl)).select(*KEY, "version", "fetched_at")
    new = resolved.filter(~F.col("from_cache")).select(*KEY, "version", F.lit(as_of).cast("long").alias("fetched_at"))
    return fresh.unionByName(new)


def fresh_rows(cache: DataFrame, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
    return cache.filter(is_fresh(F.col("fetched_at"), as_of, ttl)).select(*KEY, "version")


def cached_drift(entries: DataFrame, catalog: DataFrame, cache: DataFrame, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
    """Drift rows using the lookup cache, with cache flags and the revision age."""
    out = compare_entries(entries, catalog.select(*KEY, "version"), fresh_rows(cache, as_of, ttl))
    return out.select(
        *DRIFT_COLUMNS, "current_cached", "latest_cached", revision_age(F.col("last_modified"), as_of).alias("revision_age")
    )


def drift_summary(drift: DataFrame) -> DataFrame:
    """Per environment: packages, outdated count, cache hits and misses (each
    row is two lookups) and the hit rate in whole percent, rounded half to
    even."""
    hits = F.sum(F.col("current_cached").cast("long") + F.col("latest_cached").cast("long"))
    agg = drift.groupBy("env_id").agg(
        F.max("branch").alias("branch"),
        F.max("revision_age").alias("revision_age"),
        F.count(F.lit(1)).alias("packages"),
        F.count_if(F.col("status") == "outdated").alias("outdated"),
        hits.alias("hits"),
    )
    agg = agg.withColumn("misses", 2 * F.col("packages") - F.col("hits"))
    rate = F.bround(F.try_divide(F.col("hits") * 100, F.col("hits") + F.col("misses")), 0)
    return agg.withColumn("hit_rate_pct", F.coalesce(rate, F.lit(0)).cast("long"))


def drift_report(drift: DataFrame, updates_only: bool = False) -> DataFrame:
    """One JSON report per environment: {"revision_age", "packages": [...]},
    outdated rows first, then by package, current and latest.

    A report holds the rows of one watchlist, so its size is bounded by a
    single input document.
    """
    item = F.struct(
        (F.col("status") != "outdated").alias("_later"),
        "package",
        "current",
        "latest",
        "branch",
        "status",
        "current_cached",
        "latest_cached",
    )
    rows = drift.groupBy("env_id").agg(F.max("revision_age").alias("revision_age"), F.collect_list(item).alias("items"))
    items = F.array_sort("items")
    if updates_only:
        items = F.filter(items, lambda x: x["status"] == "outdated")
    packages = F.transform(
        items,
        lambda x: F.struct(
            x["package"].alias("package"),
            x["branch"].alias("branch"),
            x["current"].alias("current"),
            x["latest"].alias("latest"),
            x["status"].alias("status"),
            x["current_cached"].alias("current_cached"),
            x["latest_cached"].alias("latest_cached"),
        ),
    )
    report = F.to_json(F.struct(F.col("revision_age"), packages.alias("packages")))
    return rows.select("env_id", report.alias("report"))


def branch_adoption(locks: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """Per (branch, platform): environments locked to it, how many have no
    locked revision, and the lower median revision age in days."""
    valid = F.col("last_modified").isNotNull() & (F.col("last_modified") != 0)
    age = F.when(valid, floor_div(F.lit(as_of) - F.col("last_modified"), DAY))
    return (
        locks.withColumn("_age", age)
        .groupBy("branch", "platform")
        .agg(
            F.count(F.lit(1)).alias("envs"),
            F.count_if(F.col("locked_rev").isNull()).alias("no_lock"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _age)").cast("long").alias("median_age_days"),
        )
    )


def package_outdated_rank(drift: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` packages outdated in the most environments, ties by package.

    Aggregates to one row per (package, env) first, then per package, so a
    package watched everywhere is combined map-side before any shuffle.
    """
    per_env = drift.groupBy("package", "env_id").agg(F.max((F.col("status") == "outdated").cast("int")).alias("o"))
    per_pkg = per_env.groupBy("package").agg(
        F.sum("o").cast("long").alias("envs_outdated"), F.count(F.lit(1)).alias("envs_watching")
    )
    top = per_pkg.filter(F.col("envs_outdated") > 0).orderBy(F.desc("envs_outdated"), F.asc("package")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("envs_outdated"), F.asc("package")))
    return top.select(rank.alias("rank"), "package", "envs_outdated", "envs_watching")


def drift_trend(drift_with_time: DataFrame) -> DataFrame:
    """Status counts per calendar month (UTC) of capture: rows and distinct
    environments."""
    per_env = drift_with_time.groupBy(
        F.trunc(F.to_date("captured_at"), "month").alias("month"), "status", "env_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_env.groupBy("month", "status").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("envs"))


def stale_environments(locks: DataFrame, as_of: int = AS_OF, max_age_days: int = 30) -> DataFrame:
    """Environments whose newest capture is at least ``max_age_days`` whole
    days old at ``as_of``: their reports describe a package set that may have
    moved on since. ``locks`` holds one row per environment (its newest
    capture with the lock fields)."""
    age = whole_days_since(F.col("captured_at"), as_of)
    return locks.select("env_id", "captured_at", age.alias("age_days"), "platform", "branch", "locked_rev").filter(
        F.col("age_days") >= max_age_days
    )


def lock_updates(locks: DataFrame) -> DataFrame:
    """Each change of locked revision between consecutive captures of an
    environment, with the days of updates it brought in (negative for a move
    back; null when a timestamp is missing or zero)."""
    prev = group_previous(locks, ["env_id"], ["captured_at"], ["captured_at", "locked_rev", "last_modified"])
    changed = F.col("prev_captured_at").isNotNull() & ~F.col("prev_locked_rev").eqNullSafe(F.col("locked_rev"))

    def known(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    days = F.when(known("prev_last_modified") & known("last_modified"), floor_div(F.col("last_modified") - F.col("prev_last_modified"), DAY))
    return prev.filter(changed).select(
        "env_id",
        "captured_at",
        F.col("prev_locked_rev").alias("old_rev"),
        F.col("locked_rev").alias("new_rev"),
        F.col("branch").alias("new_branch"),
        days.alias("days_gained"),
    )


def cache_health(cache: DataFrame, catalog: DataFrame, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
    """Per (ref kind, platform): cached keys, fresh ones, cached versions that
    differ from the catalog, and keys the catalog no longer has."""
    kind = F.when(F.col("ref").rlike("^[0-9a-f]{40}$"), F.lit("revision")).otherwise(F.lit("branch"))
    cat = catalog.select(*KEY, F.col("version").alias("catalog_version"))
    j = cache.join(cat, KEY, "left")
    return j.groupBy(kind.alias("ref_kind"), "platform").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(is_fresh(F.col("fetched_at"), as_of, ttl)).alias("fresh"),
        F.count_if(F.col("catalog_version").isNotNull() & (F.col("catalog_version") != F.col("version"))).alias("differs"),
        F.count_if(F.col("catalog_version").isNull()).alias("orphans"),
    )


def catalog_diff(catalog: DataFrame, ref_a: str, ref_b: str) -> DataFrame:
    """Packages added, removed or changed from ``ref_a`` to ``ref_b`` on each
    platform, with the drift status of old against new."""
    a = catalog.filter(F.col("ref") == ref_a).select("platform", "package", F.col("version").alias("old_version"))
    b = catalog.filter(F.col("ref") == ref_b).select("platform", "package", F.col("version").alias("new_version"))
    j = a.join(b, ["platform", "package"], "full_outer")
    change = (
        F.when(F.col("old_version").isNull(), F.lit("installed"))
        .when(F.col("new_version").isNull(), F.lit("removed"))
        .otherwise(F.lit("upgraded"))
    )
    j = with_version_status(j.filter(~F.col("old_version").eqNullSafe(F.col("new_version"))), "old_version", "new_version", "_status")
    status = F.when(F.col("old_version").isNotNull() & F.col("new_version").isNotNull(), F.col("_status"))
    return j.select("platform", "package", "old_version", "new_version", change.alias("change"), status.alias("status"))
