"""Version strings as comparable Column values.

A version is read as its leading run of dot-separated ASCII integers plus the
rest (the suffix): ``1.2.0-rc1`` is ``[1, 2, 0]`` and ``-rc1``; ``1.2.`` is
``[1, 2]`` and ``.``. Each integer is kept as its digits without leading zeros
together with their count, so numbers of any width compare exactly: a longer
digit string is larger, equal lengths compare as text. Shorter lists are padded
with zeros before comparing.

This is deliberately not SemVer: a version ahead of the one it is compared
with counts as ``equal``, and differing suffixes on equal numbers count as
``outdated`` in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND = "not found"
NO_LOCK = "no lock"

_SPLIT = r"(?s)^([0-9]+(?:\.[0-9]+)*)(.*)$"


def has_leading_digit(v: Column) -> Column:
    return F.coalesce(v.rlike("^[0-9]"), F.lit(False))


def numeric_parts(v: Column) -> Column:
    """Array of struct(width, digits) for the leading integers of ``v``."""
    lead = F.regexp_extract(v, _SPLIT, 1)
    return F.transform(
        F.split(lead, r"\."),
        lambda p: F.struct(
            F.length(F.regexp_replace(p, "^0+", "")).alias("w"), F.regexp_replace(p, "^0+", "").alias("d")
        ),
    )


def significant_parts(v: Column) -> Column:
    """``numeric_parts`` without zeros at the end, so that plain comparison of
    two arrays orders versions of any length."""
    parts = numeric_parts(v)
    used = F.array_max(F.transform(parts, lambda x, i: F.when(x["d"] != "", i + 1).otherwise(0)))
    return F.slice(parts, F.lit(1), used)


def suffix(v: Column) -> Column:
    return F.regexp_extract(v, _SPLIT, 2)


def _padded(a: Column, b: Column) -> tuple[Column, Column]:
    zero = F.struct(F.lit(0).alias("w"), F.lit("").alias("d"))
    n = F.greatest(F.size(a), F.size(b))
    return tuple(F.concat(x, F.array_repeat(zero, n - F.size(x))) for x in (a, b))


def version_status(current: Column, latest: Column) -> Column:
    """``unknown``, ``equal`` or ``outdated`` for a current and a latest version.

    The first rule that applies wins: a ``not found`` side is unknown;
    identical strings are equal; a side without a leading digit is outdated;
    lower numbers are outdated and higher ones equal; on equal numbers the
    suffixes must match to be equal.
    """
    a, b = _padded(numeric_parts(current), numeric_parts(latest))
    return (
        F.when((current == NOT_FOUND) | (latest == NOT_FOUND), F.lit("unknown"))
        .when(current == latest, F.lit("equal"))
        .when(~has_leading_digit(current) | ~has_leading_digit(latest), F.lit("outdated"))
        .when(a < b, F.lit("outdated"))
        .when(a > b, F.lit("equal"))
        .when(suffix(current) == suffix(latest), F.lit("equal"))
        .otherwise(F.lit("outdated"))
    )


def version_direction(old: Column, new: Column) -> Column:
    """``up``, ``down`` or ``same`` by the padded leading integers; null when a
    side is null or has no leading digit."""
    a, b = _padded(numeric_parts(old), numeric_parts(new))
    return (
        F.when(old.isNull() | new.isNull(), F.lit(None).cast("string"))
        .when(~has_leading_digit(old) | ~has_leading_digit(new), F.lit(None).cast("string"))
        .when(a < b, F.lit("up"))
        .when(a > b, F.lit("down"))
        .otherwise(F.lit("same"))
    )


def with_version_order(df, a: str, b: str, prefix: str = "_v"):
    """Add the padded numeric parts of columns ``a`` and ``b`` once, as
    ``{prefix}a``/``{prefix}b``, plus their suffixes, so the comparisons that
    follow reuse them instead of re-running the regular expressions."""
    df = df.withColumn(f"{prefix}pa", numeric_parts(F.col(a))).withColumn(f"{prefix}pb", numeric_parts(F.col(b)))
    pa, pb = _padded(F.col(f"{prefix}pa"), F.col(f"{prefix}pb"))
    return (
        df.withColumn(f"{prefix}a", pa)
        .withColumn(f"{prefix}b", pb)
        .withColumn(f"{prefix}sa", suffix(F.col(a)))
        .withColumn(f"{prefix}sb", suffix(F.col(b)))
        .drop(f"{prefix}pa", f"{prefix}pb")
    )


def with_version_status(df, current: str, latest: str, out: str = "status"):
    """``df`` with ``out`` = ``version_status(current, latest)``, computing the
    numeric parts once per row."""
    c, l = F.col(current), F.col(latest)
    d = with_version_order(df, current, latest)
    status = (
        F.when((c == NOT_FOUND) | (l == NOT_FOUND), F.lit("unknown"))
        .when(c == l, F.lit("equal"))
        .when(~has_leading_digit(c) | ~has_leading_digit(l), F.lit("outdated"))
        .when(F.col("_va") < F.col("_vb"), F.lit("outdated"))
        .when(F.col("_va") > F.col("_vb"), F.lit("equal"))
        .when(F.col("_vsa") == F.col("_vsb"), F.lit("equal"))
        .otherwise(F.lit("outdated"))
    )
    return d.withColumn(out, status).drop("_va", "_vb", "_vsa", "_vsb")


def with_version_direction(df, old: str, new: str, out: str = "direction"):
    """``df`` with ``out`` = ``version_direction(old, new)``, computing the
    numeric parts once per row."""
    o, n = F.col(old), F.col(new)
    d = with_version_order(df, old, new)
    direction = (
        F.when(o.isNull() | n.isNull(), F.lit(None).cast("string"))
        .when(~has_leading_digit(o) | ~has_leading_digit(n), F.lit(None).cast("string"))
        .when(F.col("_va") < F.col("_vb"), F.lit("up"))
        .when(F.col("_va") > F.col("_vb"), F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return d.withColumn(out, direction).drop("_va", "_vb", "_vsa", "_vsb")
