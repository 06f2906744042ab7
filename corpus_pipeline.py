"""The corpus pipeline: from landed documents to token shards, in five stages.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and read
back as the next stage's documents, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm import decontaminate, jobs, mixing, quality, simhash, token_shards
from sitetally.sinks.tables import new_table_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality.score_quality(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, model)
    kept = scored.where(F.col("score") >= quality.REJECT_BELOW).drop("score")
    return kept.withColumnRenamed("_score", "score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards of the documents, described as read back."""
    return token_shards.tokenized_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
