"""Corpus jobs over a folder of tables: each reads its whole table, runs one
operator with production parameters and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocktake.llm import alignment, licenses, mixing, packing, quality, recompress, repeats, secret_scan, shingle_join, vectors
from stocktake.session import use_utc
from stocktake.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(table_path(tables_dir, name))


def run_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that earlier documents already hold, in strings
    of 50 bytes or more, and a digest of the rest."""
    return repeats.removal_digests(_table(spark, tables_dir, "documents"))


def run_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat 20-word passages from earlier in the
    corpus, and a digest of the rest."""
    return recompress.removal_digests(_table(spark, tables_dir, "documents"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    docs = _table(spark, tables_dir, "documents")
    model = secret_scan.fit_characters(secret_scan.training_tokens(docs))
    return secret_scan.span_digests(secret_scan.find_secrets(docs, model))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def run_exact_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches by inner product for every 50th vector."""
    return vectors.exact_topk(_table(spark, tables_dir, "embeddings"), every=50, k=5)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors for every 20th vector."""
    return vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), every=20, k=20)


def run_sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1,024 tokens. The
    folder of vocabularies is taken from TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), ranks)


def run_shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return shingle_join.shingle_components(_table(spark, tables_dir, "documents"), words=4, percent=85)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each document to be good, and whether to keep it."""
    return quality.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized with two vocabularies from TOKENIZER_DIR and
    aligned token by token."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align_documents(_table(spark, tables_dir, "documents"), *files)
