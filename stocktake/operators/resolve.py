"""Enrichment through a caller-supplied resolver, in batches with fallback.

``batch_fn(keys) -> {key: value}`` resolves many keys in one call (for
example one request to a package service); ``one_fn(key) -> value`` resolves
a single key. Keys are de-duplicated and spread over tasks; each task calls
``batch_fn`` once per ``batch_size`` keys. When a batch call raises, its keys
are retried one by one; a key missing from a successful batch, or whose
single call fails, gets a null value. Spark may run a task twice, so both
functions must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _resolve_partition(batches, key_cols, batch_fn, one_fn, batch_size, schema):
    pending: list[tuple] = []

    def flush(keys):
        try:
            found = batch_fn(keys)
            rows = [(*k, found.get(k), "batch") for k in keys]
        except Exception:
            rows = []
            for k in keys:
                try:
                    rows.append((*k, one_fn(k), "single"))
                except Exception:
                    rows.append((*k, None, "failed"))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    for batch in batches:
        d = batch.to_pydict()
        pending.extend(zip(*[d[c] for c in key_cols]))
        while len(pending) >= batch_size:
            head, pending = pending[:batch_size], pending[batch_size:]
            yield flush(head)
    if pending:
        yield flush(pending)


def resolve_batched(
    keys: DataFrame,
    key_cols: Sequence[str],
    batch_fn: Callable[[list[tuple]], dict],
    one_fn: Callable[[tuple], str | None],
    batch_size: int = 500,
    value_col: str = "value",
    partitions: int | None = None,
) -> DataFrame:
    """``keys`` (distinct on ``key_cols``) with ``value_col`` and ``resolved_by``
    (``batch``, ``single`` or ``failed``)."""
    k = keys.select(*key_cols).distinct()
    k = k.repartition(partitions, *key_cols) if partitions else k.repartition(*key_cols)
    out_schema = StructType(
        [keys.schema[c] for c in key_cols] + [StructField(value_col, StringType(), True), StructField("resolved_by", StringType(), True)]
    )
    arrow = pa.schema([(f.name, pa.string() if isinstance(f.dataType, StringType) else pa.int64()) for f in out_schema.fields])
    cols = list(key_cols)
    return k.mapInArrow(lambda it: _resolve_partition(it, cols, batch_fn, one_fn, batch_size, arrow), out_schema)
