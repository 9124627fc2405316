"""Content search over document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_content(docs: DataFrame, pattern: str, literal: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of documents whose text contains ``pattern`` (a case-sensitive
    substring, or a regular expression searched anywhere when ``literal`` is
    false), each once. Null text never matches."""
    text = F.col(text_col)
    cond = text.contains(pattern) if literal else text.rlike(pattern)
    return docs.filter(text.isNotNull() & cond).select(id_col).distinct()
