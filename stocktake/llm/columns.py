"""Column expressions that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row. Written plainly,
    an expression inside the lambda of an array function runs again for every
    element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def by_hash(docs: DataFrame, rows: int) -> DataFrame:
    """The documents with the ``rows`` smallest hashes of their id: the same
    sample in every run. Ids alone are sorted, and at most ``rows`` of them
    are sent to the tasks that read the texts."""
    ids = docs.filter("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")
