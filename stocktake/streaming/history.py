"""Clipboard history as a stream: append an entry only for new texts.

The exact history keeps state per (owner, SHA-256 of the stripped text): a fixed
32-byte digest per text rather than texts of any length. It grows with the
number of distinct texts, as the history itself does.

The history with a horizon lists a text again once it was not copied for that
long. It keeps no streaming state: each batch is reduced to spans, from the
first copy of a text to a horizon after its last, and overlapping spans of all
batches are merged when the history is read. So events may arrive in any order
and any split into batches, and none is too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.text import strip_chars


def _copies(events: DataFrame) -> DataFrame:
    c = events.filter(F.col("action") == "copy").select(
        "owner", "seq", F.col("ts").cast("timestamp").alias("ts"), strip_chars(F.col("content")).alias("text")
    )
    c = c.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    return c.withColumn("_h", F.sha2(F.col("text"), 256))


def dedup_history_stream(events: DataFrame) -> DataFrame:
    """(owner, text, seq) for the first arrival of each (owner, text)."""
    return _copies(events).dropDuplicates(["owner", "_h"]).select("owner", "text", "seq")


def _no_time() -> Column:
    """Copies without a time belong to one span before all others."""
    return F.lit("0001-01-01").cast("timestamp")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Join overlapping spans of the same owner and text into one, with the
    text and number of its first copy."""
    length = F.concat(F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until")).cast("string"), F.lit(" microseconds"))
    merged = spans.groupBy("owner", "_h", F.session_window("since", length).alias("span")).agg(
        F.min(F.struct("since", "seq", "text")).alias("first")
    )
    return merged.select("owner", "_h", F.col("span.start").alias("since"), F.col("span.end").alias("until"), "first.seq", "first.text")


def copy_spans(events: DataFrame, horizon: str = "6 hours") -> DataFrame:
    """Spans from a copy to ``horizon`` after the last one near it. Copies in
    the same time slot of that length always share a span, so they are combined
    before the shuffle, and a text copied all the time leaves one row a slot."""
    copies = _copies(events).withColumn("ts", F.coalesce("ts", _no_time()))
    slots = copies.groupBy("owner", "_h", F.window("ts", horizon)).agg(F.min(F.struct("ts", "seq", "text")).alias("first"), F.max("ts").alias("last"))
    until = F.col("last") + F.expr(f"interval {horizon}")
    return slots.select("owner", "_h", F.col("first.ts").alias("since"), until.alias("until"), "first.seq", "first.text")


def history_of(spans: DataFrame) -> DataFrame:
    """(owner, text, seq, ts) of the first copy in each merged span."""
    return spans.select("owner", "text", "seq", F.nullif(F.col("since"), _no_time()).alias("ts"))
