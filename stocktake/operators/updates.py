"""Reports about updates: how long they have been waiting, what a lock update
changed, and which installed libraries lag behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.timecalc import DAY, floor_div
from stocktake.functions.versions import has_leading_digit, significant_parts, with_version_direction, with_version_status
from stocktake.operators.drift import AS_OF, KEY


def outdated_since(drift: DataFrame, locks: DataFrame, catalog: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """Since when each outdated package of an environment has had an update
    waiting on its branch.

    ``drift`` holds compared watch entries with their lock fields, ``locks`` the
    lock fields of all captures. Any revision that a capture shows for a branch
    is known, with its smallest date. The update waits since the first known
    revision after the environment's own whose version makes the installed one
    outdated; null if there is none or the own revision has no date.

    Versions are compared once for each pair that occurs on a branch, not once
    for each environment.
    """
    dated = F.col("last_modified").isNotNull() & (F.col("last_modified") != 0)
    known = locks.filter(dated & F.col("locked_rev").isNotNull()).groupBy("branch", F.col("locked_rev").alias("ref")).agg(F.min("last_modified").alias("date"))
    place = ["branch", "platform", "package"]
    offered = known.join(catalog.select(*KEY, "version"), "ref").groupBy(*place, "version").agg(F.collect_set("date").alias("dates"))
    own = F.when(dated, F.col("last_modified")).alias("own")
    behind = drift.filter((F.col("status") == "outdated") & F.col("locked_rev").isNotNull()).select("env_id", *place, "current", "latest", own).distinct()
    pairs = with_version_status(behind.select(*place, "current").distinct().join(offered, place), "current", "version")
    better = pairs.filter(F.col("status") == "outdated").groupBy(*place, "current").agg(F.flatten(F.collect_list("dates")).alias("dates"))
    since = F.array_min(F.filter("dates", lambda date: date > F.col("own")))
    waiting = behind.join(better, [*place, "current"], "left").withColumn("since", since)
    return waiting.select("env_id", "package", "branch", "current", "latest", F.timestamp_seconds("since").alias("waiting_since"), floor_div(F.lit(as_of) - F.col("since"), DAY).alias("days_waiting"))


def lock_update_effects(updates: DataFrame, entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Which watched packages each lock update changed, from which version to
    which. ``updates`` are changes of the locked revision, ``entries`` the watch
    entries of all captures. Updates from or to a revision that the catalog does
    not know on that platform cannot be judged and give no rows."""
    watched = entries.select("env_id", "captured_at", "platform", "package").distinct()
    rows = updates.filter("old_rev IS NOT NULL AND new_rev IS NOT NULL").select("env_id", "captured_at", "old_rev", "new_rev").join(watched, ["env_id", "captured_at"])
    revisions = catalog.select("ref", "platform").distinct()
    for side in ("old", "new"):
        rows = rows.join(revisions.withColumnRenamed("ref", f"{side}_rev"), [f"{side}_rev", "platform"], "left_semi")
        versions = catalog.select(F.col("ref").alias(f"{side}_rev"), "platform", "package", F.col("version").alias(f"{side}_version"))
        rows = rows.join(versions, [f"{side}_rev", "platform", "package"], "left")
    change = F.when(F.col("old_version").isNull(), "installed").when(F.col("new_version").isNull(), "removed").otherwise("upgraded")
    changed = with_version_direction(rows.filter(~F.col("old_version").eqNullSafe(F.col("new_version"))), "old_version", "new_version")
    return changed.select("env_id", "captured_at", "package", "old_rev", "new_rev", "old_version", "new_version", change.alias("change"), "direction")


def library_upgrade_plan(installed: DataFrame) -> DataFrame:
    """Installed libraries (env_id, package, version) whose leading numbers are
    lower than the newest that any environment runs, with that version. Of
    several spellings of the newest the commonest counts, then the smallest.
    Versions without a leading digit take no part."""
    numbered = installed.filter(has_leading_digit(F.col("version"))).withColumn("numbers", significant_parts(F.col("version")))
    spelled = numbered.groupBy("package", "numbers", "version").agg(F.count_distinct("env_id").alias("envs"))
    usual = spelled.groupBy("package", "numbers").agg(F.min(F.struct((-F.col("envs")).alias("order"), "version"))["version"].alias("version"))
    newest = usual.groupBy("package").agg(F.max(F.struct("numbers", "version")).alias("top"))
    behind = numbered.join(newest, "package").filter(F.col("numbers") < F.col("top.numbers"))
    return behind.select("env_id", "package", F.col("version").alias("current"), F.col("top.version").alias("latest"))
