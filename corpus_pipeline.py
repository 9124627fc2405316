"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with all their columns; the last returns the packed pieces. Stages are
written as Parquet and read again by the next, so a failed run repeats one
stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm import mixing, packing, quality, secret_scan, shingle_join
from stocktake.llm.graph import numbered, written
from stocktake.session import use_utc
from stocktake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = use_utc(spark).read.parquet(table_path(tables_dir, "labels"))
    return quality.good_documents(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles,
    and all rows without words. Of a group the smallest id stays, a null one
    only if there is no other. Rows are compared by their texts alone: copies
    under one id leave one row, and different texts under one id all stay."""
    rows = numbered(docs)
    groups = shingle_join.shingle_components(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    placed = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = placed.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    model = secret_scan.fit_characters(secret_scan.training_tokens(docs))
    text = secret_scan.redact(F.col("text"), F.col("secrets"))
    found = secret_scan.find_secrets(docs, model).withColumn("text", text)
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = use_utc(spark).read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
