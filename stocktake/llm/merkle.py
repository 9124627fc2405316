"""A signed-off state of a dataset: a tree of digests with one root, and proof
for each document that it belongs under that root.

Documents are leaves, in order of their id, of one binary tree per group (a
language, say); the groups' roots are leaves of a last tree. Levels are built
ten at a time: 1,024 neighbouring nodes fill one block, a block is worked out
in one task, and its top is a node of the next tier. Each stored node names its
parent and holds the neighbours that its way up to there needs. A recursive
query then climbs from every leaf to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from stocktake.llm.graph import written
from stocktake.operators.ordered import group_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10
BLOCK = 1 << LEVELS
# What stands before and after a node when it is joined with its neighbour, level by level.
WAY = "array<struct<before: string, after: string>>"
_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

# Every row of the climb stands below one node; the next row of the same leaf
# has taken the way up to the node's parent.
CLIMB = """
WITH RECURSIVE climb (row, node, folded, siblings, subroot) AS (
  SELECT row, parent,
         aggregate(way, claimed, (below, side) -> sha2(concat(side.before, below, side.after), 256)),
         siblings, CAST(NULL AS STRING)
  FROM {leaves}
  UNION ALL
  SELECT c.row, n.parent,
         aggregate(n.way, c.folded, (below, side) -> sha2(concat(side.before, below, side.after), 256)),
         concat(c.siblings, n.siblings), coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {nodes} n ON n.node = c.node
)
SELECT row, subroot, siblings, folded FROM climb WHERE node IS NULL
"""


@dataclass
class Manifest:
    """``root``; ``leaves``, the given rows with their place in the tree; and
    ``nodes``, what stands above the leaves. ``root`` is null without rows."""

    root: str | None
    leaves: DataFrame
    nodes: DataFrame


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[str | Column] = FIELDS) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its
    text; ``-`` for null. So no two different rows give the same input."""

    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def ways_up(digests: list[str], alone: bool) -> tuple[list[list[dict[str, str]]], str]:
    """The way of each node of a block to the block's top, and that top. Two
    neighbours become one node; a last one without neighbour is digested by
    itself. A block that is ``alone`` in its tree ends at the first single
    node, others after ``LEVELS`` levels."""
    levels = [digests]
    while len(levels[-1]) > 1 or (not alone and len(levels) <= LEVELS):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    ways = []
    for i in range(len(digests)):
        way = []
        for depth, level in enumerate(levels[:-1]):
            at = i >> depth
            way.append({"before": level[at - 1] if at % 2 else "", "after": level[at + 1] if at % 2 == 0 and at + 1 < len(level) else ""})
        ways.append(way)
    return ways, levels[-1][0]


def _tier(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, digest, ...) with their ``way`` to the top of their
    block, written; the first node of each block also holds that ``top``."""
    schema = StructType(nodes.schema.fields).add("way", DataType.fromDDL(WAY)).add("top", StringType())

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        alone = block.column("at")[0].as_py() == 0 and len(block) < BLOCK
        ways, top = ways_up(block.column("digest").to_pylist(), alone)
        block = block.drop_columns(["block"]).append_column("way", pa.array(ways, _WAY))
        return block.append_column("top", pa.array([top] + [None] * (len(block) - 1), pa.string()))

    blocks = nodes.withColumn("block", F.shiftright("at", LEVELS))
    return written(blocks.groupBy("tree", "block").applyInArrow(climb, schema), "nodes")


def _parent(tier: int) -> Column:
    return F.concat_ws("/", F.lit(tier), F.shiftright("at", LEVELS).cast("string"), "tree")


def build(rows: DataFrame, group: str = "lang", order: Sequence[str] = ("doc_id",), digest: str = "digest") -> Manifest:
    """The tree over ``rows``, each with its ``digest`` (see ``row_digest``).

    Groups are ordered by name, null first; leaves within a group by ``order``,
    null first, and by digest where that ties, so repeated rows are leaves each
    and the root does not depend on how rows are stored. All other columns are
    kept in ``leaves``.
    """
    kept = F.struct(*rows.columns).alias("row")
    named = rows.select(kept, F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(digest).alias("digest"), F.struct(*order).alias("place"))
    placed = group_row_number(named, ["tree"], ["place", "digest"], name="at", kind="long")
    leaves = _tier(placed.withColumn("at", F.col("at") - 1).drop("place")).withColumn("parent", _parent(1))

    stored, tier, below = [], 1, leaves
    while True:
        tops = below.filter("top IS NOT NULL").select(_parent(tier).alias("node"), "tree", F.shiftright("at", LEVELS).alias("at"), F.col("top").alias("digest"))
        highest = tops.agg(F.max("at")).first()[0]
        if not highest:
            break
        below, tier = _tier(tops), tier + 1
        stored.append(below.select("node", _parent(tier).alias("parent"), "way", F.lit(None).cast("string").alias("subroot")))

    # The groups' roots, in order of their names, are the leaves of the last tree.
    roots = tops.withColumn("all", F.lit(1)).drop("at")
    roots = group_row_number(roots, ["all"], ["tree"], name="at", kind="long")
    below = _tier(roots.select("node", F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), "digest"))
    subroot = F.col("digest")
    while True:
        tier += 1
        tops = below.filter("top IS NOT NULL").select(F.concat(F.lit("top/"), _parent(tier)).alias("node"), "tree", F.shiftright("at", LEVELS).alias("at"), F.col("top").alias("digest"))
        found = tops.agg(F.max("at"), F.max_by("digest", "at")).first()
        parent = F.concat(F.lit("top/"), _parent(tier)) if found[0] else F.lit(None).cast("string")
        stored.append(below.select("node", parent.alias("parent"), "way", subroot.alias("subroot")))
        if not found[0]:
            break
        below, subroot = _tier(tops), F.lit(None).cast("string")
    nodes = stored[0]
    for more in stored[1:]:
        nodes = nodes.unionByName(more)
    return Manifest(found[1], leaves, nodes)


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """A climb returns a few rows per leaf; Spark ends recursive queries after
    a million rows unless told otherwise."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def prove(manifest: Manifest, claimed: str = "digest") -> DataFrame:
    """The rows of ``manifest`` with ``subroot`` (of their group), ``siblings``
    (the digests next to their way up, from the leaf to the root, as bytes) and
    ``folded``: the root that follows from the column ``claimed`` and these
    siblings. It equals the manifest's root only if the claimed digest is the
    one that the manifest was built from.

    The rows keep their columns in the struct ``row``. An empty manifest gives
    no rows.
    """
    spark = manifest.leaves.sparkSession
    siblings = F.unhex(F.array_join(F.transform("way", lambda side: F.concat(side["before"], side["after"])), ""))
    leaves = manifest.leaves.select("row", "parent", "way", siblings.alias("siblings"), F.col("row")[claimed].alias("claimed"))
    with _any_number_of_rows(spark):
        return written(spark.sql(CLIMB, leaves=leaves, nodes=manifest.nodes.withColumn("siblings", siblings)), "climbed")


def proof_digests(proofs: DataFrame, root: str | None) -> DataFrame:
    """One row per leaf of ``prove``, with a digest of the siblings instead of
    their list, and whether the claimed digest leads to ``root``."""
    known = F.lit(root).cast("string")
    return proofs.select(
        "row.doc_id", F.col("row.digest").alias("leaf"), "subroot", known.alias("root"),
        F.sha2(F.translate(F.hex("siblings"), "ABCDEF", "abcdef"), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == known).alias("verified"),
    )
