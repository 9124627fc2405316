"""Path expressions over '/'-separated absolute paths."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Everything before the last '/'; '' for a top-level entry."""
    return F.regexp_replace(path, "/[^/]*$", "")


def segment_pattern(names: Iterable[str]) -> str:
    """Regex matching a whole path segment equal to one of ``names``."""
    alts = "|".join(re.escape(n) for n in names)
    return rf"(^|/)({alts})(/|\z)"


def has_segment(path: Column, names: Iterable[str]) -> Column:
    """True when any '/'-separated segment equals one of ``names`` exactly."""
    return path.rlike(segment_pattern(names))


def is_under(path: Column, root: Column) -> Column:
    """``path`` lies strictly below ``root``."""
    return path.startswith(F.concat(root, F.lit("/")))


def relative_to(path: Column, root: Column) -> Column:
    """The part of ``path`` after ``root + '/'``."""
    return F.substring(path, F.length(root) + 2, F.length(path))


def ancestors(path: Column) -> Column:
    """All proper ancestor directories of an absolute path, shortest first:
    '/a/b/c' gives ['/a', '/a/b']."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(
        n >= 3,
        F.transform(F.sequence(F.lit(2), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))
