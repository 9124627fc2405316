"""Clipboard history with a horizon, kept in bounded streaming state.

A text is listed again once it was not copied for longer than the horizon. The
times in which an owner copied a text, with no longer pause between, are a
session window; its first copy is the entry. Events may come late by ``delay``;
then the watermark has passed, a window that is over can no longer change, and
its entry is appended and its state dropped. So the state holds the texts of the
last ``delay`` and ``horizon`` only, however long the stream runs. Entries of
windows that are still open are read from that state.

The result does not depend on how events are split into batches or in which
order they come, as long as none is later than ``delay``. Copies without a time
count for nothing. Later copies are dropped, or, if they are less than a horizon
later than that, they may be listed once more; Spark reports how many rows the
watermark dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.text import strip_chars

LISTED = "owner string, text string, seq long, ts timestamp"


def merged(spans: list[list[int]], horizon: int) -> list[list[int]]:
    """Join spans with no more than ``horizon`` between them: the rule of the
    session windows for one text. A span is the time of its first and last copy,
    the number of the first, and 1 once it is listed."""
    out: list[list[int]] = []
    for since, until, seq, listed in sorted(spans):
        if out and since - out[-1][1] <= horizon:
            out[-1][1] = max(out[-1][1], until)
            out[-1][3] |= listed
        else:
            out.append([since, until, seq, listed])
    return out


def _microseconds(interval: str) -> int:
    return int(pd.Timedelta(interval).value // 1000)


def bounded_history(events: DataFrame, horizon: str = "6 hours", delay: str = "6 hours") -> DataFrame:
    """(owner, text, seq, ts) of the first copy in each span, for a stream of
    clipboard ``events``."""
    copies = events.filter("action = 'copy' AND ts IS NOT NULL").select("owner", "seq", F.col("ts").cast("timestamp").alias("ts"), strip_chars(F.col("content")).alias("text"))
    # Watermarks are whole milliseconds; one more keeps a window for a copy that is late by all of ``delay``.
    copies = copies.filter("text != ''").withWatermark("ts", f"{_microseconds(delay) // 1000 + 1} milliseconds")
    span = F.session_window("ts", f"{_microseconds(horizon)} microseconds")
    first = F.min(F.struct("ts", "seq", "text")).alias("first")
    return copies.groupBy("owner", F.sha2("text", 256).alias("text_id"), span).agg(first).select("owner", "first.text", "first.seq", "first.ts")


def open_spans(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a stopped stream would list next: first copies in windows that the
    watermark has not passed, read from the state in its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.owner", "value.min.text", "value.min.seq", "value.min.ts")
