"""A keyed table that grows by appends.

A merge reduces its rows to one per key and appends only those. Readers reduce
the whole table by the same rule, so they see one row per key. The rule must
not depend on the order or the number of times that rows arrive: a streaming
batch that is replayed after a failure then changes nothing, whichever
checkpoint the job started from.

``compact`` writes the reduced table to a new folder, for tables whose keys
were appended many times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path
        self.combine = combine

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows`` (they may be none) unless it exists."""
        self.combine(rows).write.mode("ignore").parquet(self.path)

    def merge(self, rows: DataFrame) -> None:
        self.combine(rows).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.combine(self.spark.read.parquet(self.path))

    def compact(self, new_path: str) -> KeyedTable:
        self.read().write.mode("errorifexists").parquet(new_path)
        return KeyedTable(self.spark, new_path, self.combine)
