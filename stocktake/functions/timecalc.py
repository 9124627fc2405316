"""Time arithmetic with Python's floor semantics (Spark's ``div`` truncates)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
HOUR = 3_600


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding towards negative infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def epoch_seconds_literal(as_of: int | str) -> int:
    """Accept an epoch second count or an ISO instant such as '2024-02-01T00:00:00Z'."""
    if isinstance(as_of, int):
        return as_of
    from datetime import datetime

    return int(datetime.fromisoformat(as_of.replace("Z", "+00:00")).timestamp())


def revision_age(last_modified: Column, as_of: int) -> Column:
    """``N/A`` for a missing or zero timestamp, else whole elapsed days:
    ``today``, ``1 day ago`` or ``N days ago`` (negative when in the future)."""
    days = floor_div(F.lit(as_of) - last_modified, DAY)
    return (
        F.when(last_modified.isNull() | (last_modified == 0), F.lit("N/A"))
        .when(days == 0, F.lit("today"))
        .when(days == 1, F.lit("1 day ago"))
        .otherwise(F.concat(days.cast("string"), F.lit(" days ago")))
    )


def whole_hours_since(ts: Column, as_of: int) -> Column:
    """Whole hours from ``ts`` to ``as_of``, floored, at microsecond precision."""
    return floor_div(F.lit(as_of * 1_000_000) - F.unix_micros(ts), HOUR * 1_000_000)


def whole_days_since(ts: Column, as_of: int) -> Column:
    """Whole days from ``ts`` to ``as_of``, floored, at microsecond precision."""
    return floor_div(F.lit(as_of * 1_000_000) - F.unix_micros(ts), DAY * 1_000_000)
