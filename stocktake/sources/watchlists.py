"""TOML watchlists: the packages each environment wants tracked.

A document must have a ``[packages]`` table whose ``packages`` key is a
non-empty list of non-blank strings. The first problem found is reported as
data, so one bad document never fails a job: ``invalid toml``, ``missing
packages section``, ``packages not a list``, ``empty list`` (also when the key
is absent), then ``non-string entry`` or ``blank entry`` for the first bad
entry. TOML needs a real parser, so this is the one step that runs Python, as
an Arrow-batched function applied per document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

WATCH_TYPE = StructType(
    [StructField("packages", ArrayType(StringType()), True), StructField("error", StringType(), True)]
)


def _check(doc: str | None) -> tuple[list[str] | None, str | None]:
    import tomllib

    if doc is None:
        return None, None
    try:
        config = tomllib.loads(doc)
    except (ValueError, RecursionError):
        return None, "invalid toml"
    section = config.get("packages")
    if not isinstance(section, dict):
        return None, "missing packages section"
    packages = section.get("packages", [])
    if not isinstance(packages, list):
        return None, "packages not a list"
    if not packages:
        return None, "empty list"
    for entry in packages:
        if not isinstance(entry, str):
            return None, "non-string entry"
        if entry.strip() == "":
            return None, "blank entry"
    return packages, None


def _parse_batch(docs: pd.Series) -> pd.DataFrame:
    checked = [_check(d) for d in docs]
    return pd.DataFrame({"packages": [p for p, _ in checked], "error": [e for _, e in checked]})


# Flagged non-deterministic only so the optimizer never copies the call into a
# filter and a projection above it: each document is parsed once.
_parse_watch = F.pandas_udf(_parse_batch, WATCH_TYPE).asNondeterministic()


def watch_fields(doc: Column) -> Column:
    """struct(packages, error) of a watchlist document; both null when the
    document is null."""
    return _parse_watch(doc)


def load_watchlists(docs: DataFrame, key: str = "env_id", doc_col: str = "watch_doc") -> DataFrame:
    """One row per list entry (``pos`` from 0, duplicates kept) of each valid
    document, and one row with ``error`` set (``pos`` and ``package`` null)
    for each invalid one. Null documents give no rows."""
    parsed = docs.filter(F.col(doc_col).isNotNull()).select(key, watch_fields(F.col(doc_col)).alias("w"))
    return parsed.select(key, F.posexplode_outer("w.packages").alias("pos", "package"), F.col("w.error").alias("error"))
