"""A stored cache of version lookups that is refreshed partition by partition.

Keys are dealt to partitions by their hash. A refresh looks up the keys that
have no fresh row and writes only the partitions that these fall into, to new
folders. A table of at most one row per partition then names the folders that
make up the new version of the cache. Readers of an older version are not
disturbed, and a refresh that fails leaves the newest version as it was.

    <path>/rows/run=<id>/part=<n>   rows of one partition
    <path>/versions/v=<n>           part, run: where each partition lies
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.drift import AS_OF, KEY, TTL, is_fresh

ROW = "ref string, platform string, package string, version string, fetched_at long"


class LookupCache:
    """``parts`` is fixed when the cache is created; choose it so that one
    partition fits a task. Two refreshes at once cannot both become the next
    version: the later one fails."""

    def __init__(self, spark: SparkSession, path: str, parts: int):
        self.spark = spark
        self.path = path
        self.parts = parts

    @classmethod
    def create(cls, rows: DataFrame, path: str, parts: int = 64) -> LookupCache:
        """Start a cache with ``rows`` (one per key; they may be none)."""
        cache = cls(rows.sparkSession, path, parts)
        cache._publish(0, {}, cache._write(rows))
        return cache

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LookupCache:
        parts = spark.read.parquet(f"{path}/versions/v=0").count()
        return cls(spark, path, parts)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*KEY), F.lit(self.parts)).cast("int")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema("part int, run string, v long").parquet(f"{self.path}/versions")

    def current(self) -> tuple[int, dict[int, str | None]]:
        """The newest version and the run that wrote each of its partitions;
        null for partitions that never had a row."""
        newest = self._versions().agg(F.max("v")).first()[0]
        return newest, {r.part: r.run for r in self._versions().filter(F.col("v") == newest).collect()}

    def _read(self, runs: dict[int, str | None]) -> DataFrame:
        folders = [f"{self.path}/rows/run={run}/part={part}" for part, run in runs.items() if run]
        if not folders:
            return self.spark.createDataFrame([], ROW)
        return self.spark.read.schema(ROW).parquet(*folders)

    def _fresh(self, runs: dict[int, str | None], as_of: int, ttl: int) -> DataFrame:
        return self._read(runs).filter(is_fresh(F.col("fetched_at"), as_of, ttl) & F.col("version").isNotNull())

    def read(self, as_of: int = AS_OF, ttl: int = TTL) -> DataFrame:
        """The rows of the newest version that are fresh at ``as_of``."""
        return self._fresh(self.current()[1], as_of, ttl)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write ``rows`` by partition; say where each partition went."""
        run = f"r-{uuid.uuid4().hex}"
        dealt = rows.select(*KEY, "version", "fetched_at", self._part().alias("part"))
        folder = f"{self.path}/rows/run={run}"
        dealt.repartition(self.parts, "part").write.partitionBy("part").mode("errorifexists").parquet(folder)
        written = self.spark.read.schema(f"{ROW}, part int").parquet(folder).select("part").distinct().collect()
        return {r.part: run for r in written}

    def _publish(self, version: int, before: dict[int, str | None], changed: dict[int, str | None]) -> None:
        runs = {part: changed.get(part, before.get(part)) for part in range(self.parts)}
        table = self.spark.createDataFrame(list(runs.items()), "part int, run string")
        table.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/versions/v={version}")

    def refresh(self, keys: DataFrame, find: Callable[[DataFrame], DataFrame], as_of: int = AS_OF, ttl: int = TTL) -> int:
        """Look up the distinct ``keys`` that have no fresh row, and store what
        is found. Returns the number of partitions written.

        ``find`` takes those keys and returns them with a ``version``; null
        versions are not stored, and of several the greatest is. Keys with a
        null part are skipped. A partition that is written loses its stale
        rows; the others keep theirs, which no lookup uses.
        """
        newest, runs = self.current()
        fresh = self._fresh(runs, as_of, ttl)
        missing = keys.select(*KEY).dropna().join(fresh, KEY, "left_anti")
        found = find(missing).groupBy(*KEY).agg(F.max("version").alias("version")).filter("version IS NOT NULL")
        # Written first, so that a slow service is asked once per key.
        new = self._write(found.withColumn("fetched_at", F.lit(as_of).cast("long")))
        if not new:
            return 0
        kept = self._fresh({part: runs[part] for part in new}, as_of, ttl)
        self._publish(newest + 1, runs, self._write(kept.unionByName(self._read(new))))
        return len(new)
