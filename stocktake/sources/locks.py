"""Lock metadata documents: which package-set revision an environment pins.

The pinned set is node ``locks.nodes.<node>.locked`` of the lock JSON, with
``rev``, ``lastModified`` (epoch seconds) and an optional source ``url``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.sources.documents import json_get, parse_json

DEFAULT_BRANCH = "nixos-unstable"


def branch_from_url(url: Column) -> Column:
    """Branch named by a source URL.

    A URL holding both ``github:`` and ``/`` gives its last ``/`` segment, cut
    before the first ``?`` or ``#``; any other non-empty URL gives
    ``unknown``; a missing or empty URL gives the default branch.
    """
    last = F.substring_index(url, "/", -1)
    return (
        F.when(url.isNull() | (url == ""), F.lit(DEFAULT_BRANCH))
        .when(url.contains("github:") & url.contains("/"), F.regexp_extract(last, r"^[^?#]*", 0))
        .otherwise(F.lit("unknown"))
    )


def lock_fields(doc: Column, node: str = "nixpkgs") -> Column:
    """struct(branch, locked_rev, last_modified) of a lock document; an absent
    node, a null or malformed document gives null fields and the default
    branch."""
    v = parse_json(doc)
    base = f"$.locks.nodes.{node}.locked"
    return F.struct(
        branch_from_url(json_get(v, f"{base}.url", "string")).alias("branch"),
        json_get(v, f"{base}.rev", "string").alias("locked_rev"),
        json_get(v, f"{base}.lastModified", "bigint").alias("last_modified"),
    )


def lock_fields_of(v: Column, node: str = "nixpkgs") -> Column:
    """Like ``lock_fields`` for a document already parsed to a VARIANT."""
    base = f"$.locks.nodes.{node}.locked"
    return F.struct(
        branch_from_url(json_get(v, f"{base}.url", "string")).alias("branch"),
        json_get(v, f"{base}.rev", "string").alias("locked_rev"),
        json_get(v, f"{base}.lastModified", "bigint").alias("last_modified"),
    )


def with_lock_fields(docs: DataFrame, doc_col: str = "lock_doc", node: str = "nixpkgs") -> DataFrame:
    """Replace ``doc_col`` with ``branch``, ``locked_rev`` and ``last_modified``,
    parsing each document once."""
    keep = [c for c in docs.columns if c != doc_col]
    parsed = docs.select(*keep, parse_json(F.col(doc_col)).alias("_v"))
    return parsed.select(*keep, lock_fields_of(F.col("_v"), node).alias("_lock")).select(*keep, "_lock.*")


def extract_locks(docs: DataFrame, doc_col: str = "lock_doc", node: str = "nixpkgs") -> DataFrame:
    """Replace ``doc_col`` with ``branch``, ``locked_rev`` and ``last_modified``."""
    return with_lock_fields(docs, doc_col, node)
