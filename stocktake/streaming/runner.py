"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet folder (exactly once per batch)."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(out_path)


def start_batches(df: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
