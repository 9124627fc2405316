"""Properties: balanced ordered helpers equal plain windows, results do not
depend on partitioning, approximate aggregates stay within their bounds."""

import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktake.operators.ordered import group_next_value, group_previous, group_row_number
from stocktake.plans import files
from stocktake.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed(spark):
    """One hot group holding most rows, several small ones, null keys, ties on
    the order column broken by id."""
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        rows.append((g, i, rnd.randint(0, 50), f"v{i}" if rnd.random() < 0.2 else None))
    return spark.createDataFrame(rows, "g string, id long, t long, v string")


def test_row_number_matches_window(spark, skewed):
    want = skewed.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("t"), "id")))
    got = group_row_number(skewed, ["g"], [F.col("t").desc(), F.col("id").asc()], "rn")
    assert got.select("g", "id", "rn").exceptAll(want.select("g", "id", "rn")).count() == 0
    assert got.count() == want.count()


def test_previous_matches_lag(spark, skewed):
    w = Window.partitionBy("g").orderBy("t", "id")
    want = skewed.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_id", F.lag("id").over(w))
    got = group_previous(skewed, ["g"], ["t", "id"], ["v", "id"])
    cols = ["g", "id", "prev_v", "prev_id"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_next_value_matches_frame(spark, skewed):
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(0, Window.unboundedFollowing)
    want = skewed.withColumn("nv", F.first("v", ignorenulls=True).over(w))
    got = group_next_value(skewed, ["g"], ["t", "id"], "v", "nv")
    assert got.select("g", "id", "nv").exceptAll(want.select("g", "id", "nv")).count() == 0


def test_size_quantiles_within_rank_bound(spark, small_dir):
    got = {r.root: r for r in files.run_approx_size_quantiles(spark, small_dir).collect()}
    listing = read_table(spark, small_dir, "file_listing").filter("kind = 'file' AND size IS NOT NULL").select("path", "root", "size").distinct()
    sizes = {}
    for r in listing.collect():
        sizes.setdefault(r.root, []).append(r.size)
    for root, s in sizes.items():
        s.sort()
        n = len(s)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n - 1e-9)
            v = getattr(got[root], col)
            lo = sum(x < v for x in s) + 1
            hi = sum(x <= v for x in s)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n
        assert got[root].files == n


def test_sketch_estimate_within_bound_on_large_groups(spark):
    """Groups from a few values up to 400k distinct ones (past the sketch's
    exact coupon mode), with repeats and nulls."""
    from stocktake.functions.sketches import approx_distinct

    ids = spark.range(0, 1_200_000, numPartitions=8)
    g = F.when(F.col("id") % 3 != 0, F.lit("hot")).when(F.col("id") % 9 == 0, F.lit("tiny")).otherwise(F.lit("mid"))
    v = (F.when(F.col("id") % 9 == 0, F.col("id") % 7)
         .when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise(F.floor(F.col("id") / 2))).cast("string")
    df = ids.select(g.alias("g"), v.alias("v"))
    got = df.groupBy("g").agg(approx_distinct(F.col("v")).alias("est"), F.countDistinct("v").alias("exact")).collect()
    assert {r.g for r in got} == {"hot", "mid", "tiny"}
    for r in got:
        assert abs(r.est - r.exact) <= max(1 if r.exact < 20 else 0, 0.05 * r.exact), r


def test_row_number_after_a_shuffle_with_many_slices(spark):
    """Input that comes out of a shuffle (so rows arrive in no fixed order)
    with one group holding most rows, cut into many slices: every rank still
    equals the plain window's."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "24")
        base = spark.range(0, 120_000, numPartitions=12).select(
            F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
            (F.col("id") * 7919 % 100_003).alias("t"),
            "id",
        )
        shuffled = base.groupBy("g", "t", "id").count().drop("count")
        want = shuffled.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("t"), "id")))
        got = group_row_number(shuffled, ["g"], [F.col("t").desc(), F.col("id").asc()], "rn")
        assert got.select("g", "id", "rn").exceptAll(want.select("g", "id", "rn")).count() == 0
        assert got.count() == want.count() == 120_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
