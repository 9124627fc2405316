"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.graph import numbered

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024  # slices of a source's shuffled order; each is summed on its own


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, get the ``weights`` in turn and divide
    ``share`` times all words. None gets over ``repeats`` times its size: what
    is too much is divided again by weight. So a target is the smaller of that
    limit and ``weight * level``. If the sources that fill up first are taken
    as full one by one, the level is the highest that results.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * F.lit(float(repeats))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumns({"_place": place, "_limit": limit})
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int")))
        .withColumns(
            {
                "_left": F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(full), F.lit(0.0)),
                "_open": F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0)),
            }
        )
        .withColumn("_level", F.max(F.col("_left") / F.col("_open")).over(everything))
        .select("source", "source_size", F.greatest(F.lit(0.0), F.least("_limit", F.col("_weight") * F.col("_level"))).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17, also: Sequence[str] = ()) -> DataFrame:
    """Decide how many words of each document go into a mix of sources.

    The documents of a source queue in an order shuffled by a hash of their
    id, up to ``repeats`` times over. The virtual finish time of a document is
    the number of its source's words up to its end, divided by the source's
    target. The mix is the queue of all sources in order of that time, cut
    where the total budget is spent, which is time 1 for every source; the
    document at the cut is taken in part.

    Returns per document, ordered by ``finish``: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words that the
    mix takes, repeats counted) and ``finish`` (of its first copy; null if the
    source has no words). A null text has no words, and null is a source of
    its own; rows with equal ids and sizes are interchangeable. Of the other
    columns, those named in ``also`` are returned too. The order within a source is summed in slices, so that one
    source may hold most of the rows.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(
        "doc_id",
        F.concat(F.lit("="), F.col("source")).alias("source"),
        word_count(F.col("text")).alias("size"),
        order.alias("_order"),
        *also,
    ).withColumns({"_key": F.coalesce("source", F.lit("")), "_slot": F.shiftrightunsigned("_order", 54).cast("int")})
    slots = sized.groupBy("_key", "_slot").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, repeats)
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("_key", "_slot", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))
    plan = starts.join(targets.withColumn("_key", F.coalesce("source", F.lit(""))).drop("source"), "_key")
    ahead = Window.partitionBy("_key", "_slot").orderBy("_order", "doc_id", "size", *also).rowsBetween(Window.unboundedPreceding, -1)
    queued = (
        sized.withColumn("_ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .join(plan, ["_key", "_slot"])
        .withColumn("_ahead", F.col("_ahead") + F.col("_start"))
    )
    budget = F.floor("target")
    taken = sum(
        (F.least(F.col("size"), F.greatest(F.lit(0), budget - F.col("source_size") * k - F.col("_ahead"))) for k in range(repeats)),
        F.lit(0),
    )
    return queued.select(
        "doc_id",
        F.expr("substring(source, 2)").alias("source"),
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
        F.when(F.col("target") > 0, (F.col("_ahead") + F.col("size")) / F.col("target")).alias("finish"),
        *also,
    ).orderBy("finish", "doc_id")


def mixed_documents(docs: DataFrame, **how: object) -> DataFrame:
    """The documents of the mix with all their columns: each row as many times
    as ``mix_sources`` takes it, to the nearest whole document. Documents
    without words use up nothing of a target and stay once. Ids may be null or
    repeated."""
    rows = numbered(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    taken = mix_sources(rows, **how, also=["_row"]).select("_row", times.alias("_times")).filter("_times > 0")
    return rows.join(taken, "_row").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)
