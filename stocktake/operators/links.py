"""Bookmark analytics over relational stores and tree documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.ordered import group_row_number


def titled_links(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Bookmarks (type 1) with a non-empty title joined to their place's URL
    on (owner, fk = id); a title of spaces is kept, dangling ones dropped."""
    e = entries.filter((F.col("type") == 1) & F.col("title").isNotNull() & (F.col("title") != ""))
    e = e.select("owner", F.col("id").alias("entry_id"), F.col("fk").alias("place_id"), "title", "date_added")
    p = places.select("owner", F.col("id").alias("place_id"), "url")
    return e.join(p, ["owner", "place_id"])


def resolve_links(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Titled bookmarks with their URL and a ``title - url`` label, ranked per
    owner newest first (ties by entry id)."""
    j = titled_links(entries, places)
    ranked = group_row_number(j, ["owner"], [F.col("date_added").desc(), F.col("entry_id").asc()], "rank")
    label = F.concat(F.col("title"), F.lit(" - "), F.col("url"))
    return ranked.select("owner", "entry_id", "rank", "title", "url", label.alias("label"))


def owner_link_union(relational: DataFrame, trees: DataFrame) -> DataFrame:
    """Distinct (owner, url) over both store formats; ``sources`` is how many of
    the two formats hold it."""
    a = relational.select("owner", "url", F.lit(1).alias("_rel"), F.lit(0).alias("_tree"))
    b = trees.select("owner", "url", F.lit(0).alias("_rel"), F.lit(1).alias("_tree"))
    agg = a.unionByName(b).filter(F.col("url").isNotNull()).groupBy("owner", "url").agg(
        F.max("_rel").alias("_rel"), F.max("_tree").alias("_tree")
    )
    return agg.select("owner", "url", (F.col("_rel") + F.col("_tree")).cast("int").alias("sources"))


def link_hosts(links: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most bookmarked hosts per owner (web URLs only), ties by host."""
    web = links.filter(F.col("url").startswith("http://") | F.col("url").startswith("https://"))
    host = F.lower(F.regexp_extract("url", r"^https?://([^/?#]*)", 1))
    counts = web.groupBy("owner", host.alias("host")).agg(F.count(F.lit(1)).alias("links"))
    w = Window.partitionBy("owner").orderBy(F.desc("links"), F.asc("host"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("owner", "rank", "host", "links")
