"""Parsing of the JSON documents stored as text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(doc: Column) -> Column:
    """The document as a VARIANT; null when it is null or not valid JSON.

    The parser stops at the end of the first value and accepts any text after
    it. So the document is parsed as one field of an object with a second
    field behind it, which is only found if nothing else follows the value."""
    whole = F.try_parse_json(F.concat(F.lit('{"doc":'), doc, F.lit(',"end":1}')))
    keys = F.map_keys(F.try_variant_get(whole, "$", "map<string,variant>"))
    complete = (F.size(keys) == 2) & F.array_contains(keys, "doc") & F.array_contains(keys, "end")
    return F.when(complete, F.try_variant_get(whole, "$.doc", "variant"))


def json_get(v: Column, path: str, dtype: str) -> Column:
    """Field at a JSON path of a VARIANT, cast to ``dtype``; null when absent
    or not convertible."""
    return F.try_variant_get(v, path, dtype)


def json_kind(v: Column) -> Column:
    """'object', 'array', 'scalar' or null (not valid JSON)."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )
