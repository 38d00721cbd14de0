"""From raw documents to token ids, in stages that each read what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm import decontaminate, line_dedup, near_dedup, quality, queries, sentencepiece_model
from assetflow.llm.tables import free_name, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    everything, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    name = free_name(docs, "score")
    scored = quality.score(docs, queries.quality_model(everything, labels), out=name)
    return scored.where(F.col(name) >= 0.5).drop(name)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs; documents of which nothing is left go."""
    name = free_name(docs, "removed")
    out = line_dedup.dedup_lines(docs, removed=name)
    return out.where((F.col(name) == 0) | (F.trim("text", F.lit("\n" + line_dedup.WHITE_SPACE)) != "")).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    out = sentencepiece_model.encode_texts(docs.select("doc_id", "text"), queries.model_file())
    return out.select("doc_id", "tokens.ids", "tokens.round_trip")


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
