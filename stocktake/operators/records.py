"""Fetched JSON documents: dictionary answers, address lookups, validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.sources.documents import json_get, json_kind, parse_json

NO_DEFINITIONS = "No definitions found."
DROPPED_FIELDS = ("loc", "postal", "readme")
_ENTRY = "struct<meanings:array<struct<partOfSpeech:string,definitions:array<struct<definition:string>>>>>"


def latest_per_request(docs: DataFrame, kind: str) -> DataFrame:
    """Newest document of ``kind`` per request string, ties by doc_id."""
    d = docs.filter(F.col("kind") == kind)
    best = F.max(F.struct("fetched_at", "doc_id", "body")).alias("d")
    return d.groupBy("request").agg(best).select("request", "d.doc_id", "d.fetched_at", "d.body")


def definitions_text(body, n: int = 3):
    """The first ``n`` non-empty definitions of a dictionary answer as lines
    ``<part of speech>. <definition>``, walking entries, meanings and
    definitions in order; ``No definitions found.`` when there are none."""
    if n < 1:
        raise ValueError("n must be at least 1")
    # Entries are read one by one, so one of another kind does not hide the rest.
    entries = F.transform(json_get(parse_json(body), "$", "array<variant>"), lambda e: F.from_json(F.to_json(e), _ENTRY))
    empty = F.array().cast("array<struct<pos:string,d:string>>")
    pairs = F.flatten(
        F.transform(
            F.coalesce(entries, F.array().cast(f"array<{_ENTRY}>")),
            lambda e: F.flatten(
                F.coalesce(
                    F.transform(
                        e["meanings"],
                        lambda m: F.coalesce(
                            F.transform(
                                m["definitions"],
                                lambda d: F.struct(F.coalesce(m["partOfSpeech"], F.lit("")).alias("pos"), d["definition"].alias("d")),
                            ),
                            empty,
                        ),
                    ),
                    F.array().cast("array<array<struct<pos:string,d:string>>>"),
                )
            ),
        )
    )
    kept = F.slice(F.filter(pairs, lambda p: p["d"].isNotNull() & (p["d"] != "")), 1, n)
    lines = F.array_join(F.transform(kept, lambda p: F.concat(p["pos"], F.lit(". "), p["d"])), "\n")
    return F.when(F.size(kept) > 0, lines).otherwise(F.lit(NO_DEFINITIONS))


def first_definitions(docs: DataFrame, n: int = 3) -> DataFrame:
    latest = latest_per_request(docs, "dictionary")
    return latest.select(F.col("request").alias("word"), definitions_text(F.col("body"), n).alias("definitions"))


def drop_json_fields(docs: DataFrame, fields: Sequence[str] = DROPPED_FIELDS, kind: str | None = "ipinfo") -> DataFrame:
    """Documents without the named top-level keys (nested keys stay); null when
    the body is not a JSON object."""
    d = docs if kind is None else docs.filter(F.col("kind") == kind)
    obj = json_get(parse_json(F.col("body")), "$", "map<string,variant>")
    kept = F.map_filter(obj, lambda k, v: ~k.isin(*fields))
    return d.select("doc_id", F.to_json(kept).alias("doc"))


SHAPES = {"bookmarks": ("object",), "ipinfo": ("object",), "dictionary": ("array", "titled object")}


def validate_docs(docs: DataFrame) -> DataFrame:
    """Per document: ``missing body``, ``invalid json``, ``wrong shape`` or
    null. Bookmarks and address lookups must be objects; dictionary answers
    an array or an error object with a ``title`` key."""
    return docs.select("doc_id", "kind", doc_problem().alias("reason"))


def quarantined_docs(docs: DataFrame) -> DataFrame:
    """The invalid documents, every column kept, with their ``reason``."""
    return docs.select("*", doc_problem().alias("reason")).filter(F.col("reason").isNotNull())


def doc_problem() -> Column:
    """The problem of a document row (columns ``kind`` and ``body``), or null."""
    v = parse_json(F.col("body"))
    kind = json_kind(v)
    titled = F.coalesce(F.map_contains_key(json_get(v, "$", "map<string,variant>"), "title"), F.lit(False))
    shape_ok = (
        F.when(F.col("kind").isin("bookmarks", "ipinfo"), kind == "object")
        .when(F.col("kind") == "dictionary", (kind == "array") | ((kind == "object") & titled))
        .otherwise(F.lit(True))
    )
    return (
        F.when(F.col("body").isNull(), F.lit("missing body"))
        .when(v.isNull(), F.lit("invalid json"))
        .when(~shape_ok, F.lit("wrong shape"))
    )
