"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in the session's shared working folder: later
    steps read it instead of repeating what led to it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a new table with ``_row``, a number of each row. Ids may be
    null or repeated; these numbers are not, so decisions about single rows can
    be joined back by them. They are written, because reading the source again
    could number its rows in another way."""
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def _lowest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a, or a itself if smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least.select("a", F.least("a", "low").alias("low")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, for all
    nodes of ``edges`` (a, b: long, in any direction) but the roots.

    Each round links the larger neighbours of every node to its smallest one
    (large star), then all smaller neighbours likewise (small star), until
    every node is linked to its root alone. The rounds grow with the logarithm
    of the longest path; each writes its edges.
    """
    now = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        now = written(small, "edges")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
