"""Parsed package snapshots, stored so that new captures are compared with
older ones where these lie.

The packages are a table in buckets by environment and package. All versions of
a package in one environment share a bucket, so a comparison reads the buckets
as they are and shuffles nothing that was stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.ordered import group_previous
from stocktake.operators.snapshots import diff_pairs, snapshots
from stocktake.session import fresh_dir
from stocktake.sources.manifests import parse_manifests

SNAPSHOTS = "snapshot_id long, env_id long, taken_at timestamp"


class SnapshotStore:
    """Packages lie under ``<path>/packages``, registered as table ``name``, and
    the list of snapshots under ``<path>/snapshots``. ``buckets`` must stay the
    same for one path; choose it so that a bucket fits a task."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        columns = "env_id LONG, package STRING, snapshot_id LONG, taken_at TIMESTAMP, version STRING"
        folder = f"{path}/packages".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (env_id, package) INTO {buckets} BUCKETS LOCATION '{folder}'")
        spark.createDataFrame([], SNAPSHOTS).write.mode("ignore").parquet(f"{path}/snapshots")

    def snapshots(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOTS).parquet(f"{self.path}/snapshots").distinct()

    def add(self, manifests: DataFrame) -> None:
        """Store captures. Those without text or environment are left out, and
        known ones are skipped. If a run fails, add its captures again: packages
        are written before their snapshots are listed, and a row that is stored
        twice changes no comparison."""
        new = manifests.filter("env_id IS NOT NULL").join(self.snapshots().select("snapshot_id"), "snapshot_id", "left_anti")
        packages = parse_manifests(new).select("env_id", "package", "snapshot_id", "taken_at", "version")
        packages.repartition(self.buckets, "env_id", "package").write.insertInto(self.name)
        snapshots(new).write.mode("append").parquet(f"{self.path}/snapshots")

    def changes(self, captures: DataFrame) -> DataFrame:
        """What changed in stored ``captures`` (``snapshot_id``) since the
        snapshot before each, as ``diff_pairs`` tells it. The snapshot after each
        is compared as well, since a capture that came late changes its result.

        Only files that reach back to the oldest snapshot compared are read. The
        list of pairs is broadcast if it is small; else Spark shuffles the
        packages too."""
        ids = captures.select("snapshot_id").distinct()
        previous = group_previous(self.snapshots(), ["env_id"], ["taken_at", "snapshot_id"], ["snapshot_id", "taken_at"]).filter("prev_snapshot_id IS NOT NULL")
        after = previous.join(ids.withColumnRenamed("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id", "left_semi")
        pairs = fresh_dir(self.spark, "pairs")
        previous.join(ids, "snapshot_id", "left_semi").unionByName(after).distinct().write.parquet(pairs)
        compared = self.spark.read.parquet(pairs)
        oldest = compared.agg(F.min(F.unix_micros("prev_taken_at"))).first()[0]
        packages = self.spark.table(self.name)
        if oldest is not None:
            packages = packages.filter((F.col("taken_at") >= F.timestamp_micros(F.lit(oldest))) | F.col("taken_at").isNull())
        return diff_pairs(packages, compared, by_env=True)
