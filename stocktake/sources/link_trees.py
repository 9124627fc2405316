"""Bookmark tree documents: link nodes at any depth.

A link node is an object whose ``type`` is exactly ``url`` and that has both
``name`` and ``url`` keys (an empty name is kept). Every value is walked in
document order (pre-order; object keys as written), including the inside of
link nodes, so a nested link follows its parent. Spark has no ordered JSON
walk of unbounded depth, so each document is walked by a small Python helper
inside an Arrow-batched function; the rows are exploded in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stocktake.functions.deep_json import dumps, loads

LINK_TYPE = ArrayType(StructType([StructField("title", StringType(), True), StructField("url", StringType(), True)]))


def _text(value) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else dumps(value)
    # Half of a surrogate pair, as from a lone \\ud83d escape, is not a character.
    return text.encode("utf-8", "replace").decode()


def walk_links(body: str | None) -> list[tuple[str | None, str | None]] | None:
    """(name, url) of every link node in document order; None when the body is
    not JSON."""
    if body is None:
        return None
    try:
        doc = loads(body)
    except ValueError:
        return None
    found = []
    stack = [doc]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            if node.get("type") == "url" and "name" in node and "url" in node:
                found.append((_text(node["name"]), _text(node["url"])))
            stack.extend(reversed(list(node.values())))
        elif isinstance(node, list):
            stack.extend(reversed(node))
    return found


@F.pandas_udf(LINK_TYPE)
def _links(bodies: pd.Series) -> pd.Series:
    return pd.Series([None if (w := walk_links(b)) is None else [{"title": t, "url": u} for t, u in w] for b in bodies])


def flatten_link_trees(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """(doc_id, owner, pos, title, url) for every link node; ``pos`` counts from
    0 per document in walk order. Unparseable documents give no rows."""
    walked = docs.select(id_col, "owner", _links(F.col(body_col)).alias("links"))
    return walked.select(id_col, "owner", F.posexplode("links").alias("pos", "l")).select(
        id_col, "owner", "pos", "l.title", "l.url"
    )
