"""Corpus jobs: each applies one operator to its whole landed table.

``tables_dir`` holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm import credentials, decontaminate, html_text, importance, language, line_chunks, mixing, neighbours, quality, simhash, token_shards

#: Vectors whose id this divides are searched for.
QUERY_EVERY = 50
NEIGHBOURS = 5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their containment."""
    return decontaminate.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A classifier that learns from the labels of four fifths of the documents."""
    return quality.fit_quality(docs, labels.where(~quality.held_out()))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"),
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of a fiftieth of the embeddings among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line chunks that another place has first."""
    return line_chunks.dedup_lines(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return credentials.secret_report(_table(spark, tables_dir, "documents"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token shards of the corpus, described by document as read back."""
    return token_shards.tokenized_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and its rank if it is drawn."""
    return importance.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them, and whether its own lang was held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~quality.held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", quality.held_out().alias("held_out"), "language.*")
