"""Text clean-up expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


_ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}


def strip_chars(col: Column, chars: str = " \t\r\n") -> Column:
    """Remove leading and trailing characters from ``chars`` (``trim`` only
    removes spaces)."""
    cls = "[" + "".join(_ESCAPES.get(c, re.escape(c)) for c in chars) + "]"
    return F.regexp_replace(col, rf"^{cls}+|{cls}+\z", "")


def strip_markup(col: Column) -> Column:
    """Drop every ``[`` up to the next ``]``, markup or not; an unclosed ``[`` stays."""
    return F.regexp_replace(col, r"\[[^\]]*\]", "")


def one_line_preview(col: Column, width: int = 50) -> Column:
    """The first ``width`` characters with newlines shown as ``<NEWLINE>``, and
    ``...`` when the text is longer."""
    head = F.replace(F.substring(col, 1, width), F.lit("\n"), F.lit("<NEWLINE>"))
    return F.concat(head, F.when(F.length(col) > width, F.lit("...")).otherwise(F.lit("")))


def nonempty_line_count(col: Column) -> Column:
    """Number of non-empty lines; null text has none."""
    return F.coalesce(F.size(F.filter(F.split(col, "\n"), lambda x: x != "")).cast("long"), F.lit(0).cast("long"))
