"""Distributed listing of directory trees on shared storage.

Each task walks the tree below its directories until it has listed a given
number of entries, and hands back the directories that it has not reached. These
are dealt out again over all tasks in the next Spark job. So a deep chain of
directories needs few jobs, and a wide tree soon spreads over the cluster. The
entries of a job are written out before the next starts, which bounds the
lineage and lets a lost executor cost one job at most. Hidden names, names
starting with ``_`` and empty files are all listed; symbolic links are reported
and never followed. A directory that cannot be read is reported with kind
``error`` in place of ``dir``.

The storage must be mounted at the same path on every executor.
"""

from __future__ import annotations

import os
import stat
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from stocktake.session import fresh_dir

ENTRY = StructType(
    [
        StructField("root", StringType(), True),
        StructField("path", StringType(), True),
        StructField("kind", StringType(), True),
        StructField("size", LongType(), True),
        StructField("is_executable", BooleanType(), True),
        StructField("unread", BooleanType(), True),  # a directory that is still to be listed
    ]
)
_ARROW = pa.schema(
    [("root", pa.string()), ("path", pa.string()), ("kind", pa.string()), ("size", pa.int64()), ("is_executable", pa.bool_()), ("unread", pa.bool_())]
)


def _readable(path: str) -> str:
    """``path`` with bytes that are not valid UTF-8 written as ``\\udcXX``
    escapes. A directory of such a name cannot be listed by it and is reported as an error."""
    return path.encode("utf-8", "backslashreplace").decode()


def _describe(root: str, entry: os.DirEntry) -> tuple:
    path = _readable(entry.path)
    if entry.is_symlink():
        return (root, path, "symlink", 0, None)
    if entry.is_dir(follow_symlinks=False):
        return (root, path, "dir", 0, None)
    st = entry.stat(follow_symlinks=False)
    return (root, path, "file", st.st_size, bool(st.st_mode & (stat.S_IXUSR | stat.S_IXGRP | stat.S_IXOTH)))


def _list_one(root: str, path: str) -> Iterator[tuple]:
    try:
        with os.scandir(path) as it:
            for entry in it:
                try:
                    yield _describe(root, entry)
                except FileNotFoundError:
                    continue  # gone since the directory was read
                except OSError:
                    yield (root, _readable(entry.path), "error", None, None)
    except OSError:
        yield (root, path, "error", None, None)


def _walk(root: str, path: str, budget: int) -> Iterator[tuple]:
    """Entries below ``path``, level by level. Once ``budget`` entries are
    listed no further directory is opened, and those left are marked."""
    waiting, listed = deque(), 0
    while True:
        for entry in _list_one(root, path):
            listed += 1
            if entry[2] == "dir" and listed < budget:
                waiting.append(entry)
            else:
                yield (*entry, entry[2] == "dir")
        if not waiting or listed >= budget:
            break
        opened = waiting.popleft()
        yield (*opened, False)
        path = opened[1]
    yield from ((*entry, True) for entry in waiting)


def _list_trees(batches: Iterator[pa.RecordBatch], budget: int, chunk: int = 4096) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: walk the tree below each (root, path)."""

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, r)) for r in rows], schema=_ARROW)

    for batch in batches:
        d = batch.to_pydict()
        out: list[tuple] = []
        for root, path in zip(d["root"], d["path"]):
            for entry in _walk(root, path, budget):
                out.append(entry)
                if len(out) >= chunk:
                    yield made(out)
                    out = []
        if out:
            yield made(out)


def scan_inventory(spark: SparkSession, roots: DataFrame, out_dir: str | None = None, budget: int = 20_000) -> DataFrame:
    """Every entry under each ``root`` (column of ``roots``), the root included:
    (root, path, kind, size, is_executable). Sizes are bytes for files and 0
    for directories. Below each directory dealt to it, a task opens others until
    it has listed ``budget`` entries."""
    out = out_dir or fresh_dir(spark, "scan")
    frontier = roots.select(F.col("root").alias("root"), F.col("root").alias("path")).distinct()
    top = frontier.select(
        "root", "path", F.lit("dir").alias("kind"), F.lit(0).cast("long").alias("size"), F.lit(None).cast("boolean").alias("is_executable")
    )
    top.write.mode("errorifexists").parquet(f"{out}/step_0")
    steps = 0
    while True:
        listed = frontier.repartition(spark.sparkContext.defaultParallelism).mapInArrow(lambda batches: _list_trees(batches, budget), ENTRY)
        steps += 1
        listed.write.mode("errorifexists").parquet(f"{out}/step_{steps}")
        frontier = spark.read.parquet(f"{out}/step_{steps}").filter("unread").select("root", "path")
        if frontier.isEmpty():
            break
    levels = spark.read.schema(ENTRY).parquet(*[f"{out}/step_{i}" for i in range(steps + 1)])
    errors = levels.filter(F.col("kind") == "error").select("path")
    dirs = levels.filter(F.col("kind") == "dir").join(errors, "path", "left_anti")
    return dirs.unionByName(levels.filter(F.col("kind") != "dir")).select("root", "path", "kind", "size", "is_executable")
