"""Log records: category validation, markup stripping and plain rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.text import strip_markup

# Message categories and their icons.
ICONS = {
    "warning": "⚠",
    "info": "ℹ",
    "success": "✓",
    "failure": "✗",
    "error": "✗",
    "checking": "⟳",
    "debug": "🐛",
    "question": "?",
    "star": "⭐",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def clean_logs(messages: DataFrame) -> DataFrame:
    """Every record with its lower-cased category, whether it is one of the
    nine, and the plain line ``<time> - INFO - <icon> <text>``; unknown or
    null categories take the info icon. Runs unchanged on a stream."""
    icons = F.create_map(*[F.lit(x) for kv in ICONS.items() for x in kv])
    category = F.lower(F.col("level"))
    icon = F.coalesce(F.try_element_at(icons, category), F.lit(ICONS["info"]))
    plain = F.coalesce(strip_markup(F.col("message")), F.lit(""))
    line = F.concat(F.date_format("ts", TIME_FORMAT), F.lit(" - INFO - "), icon, F.lit(" "), plain)
    valid = F.coalesce(category.isin(*ICONS), F.lit(False))
    return messages.select("ts", "host", category.alias("category"), valid.alias("valid"), line.alias("line"))


def category_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("host", "category").agg(
        F.max("valid").alias("valid"),
        F.count(F.lit(1)).alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
