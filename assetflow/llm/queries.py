"""The operators applied to the tables of a folder, with production settings.

Each function takes (spark, folder), where the folder holds ``documents``,
``benchmark``, ``embeddings``, ``labels`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm import (decontaminate, line_dedup, near_dedup, nearest, quality, secret_scan,
                           sentencepiece_model, sharding, url_filter, vector_dedup)

SHARDS = [f"shard-{i:03d}" for i in range(256)]
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
NEIGHBOURS = 20
QUERY_EVERY = 20        # vectors whose id is divisible by this are the queries
MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated line runs, and how many lines each lost."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed="lines_removed")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in benchmark windows, and a digest of the items found."""
    found = decontaminate.matches(_table(spark, folder, "documents").select("doc_id", "text"),
                                  _table(spark, folder, "benchmark"))
    m = F.col("match")
    return found.select("doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"),
                        F.size(m["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(m["items"], ",").cast("binary"), 256).alias("items_sha256"),
                        (m["n_hit"] > 0).alias("contaminated"), m["longest"].alias("longest_match"))


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    docs = sentencepiece_model.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model_file())
    return docs.select("doc_id", F.size("tokens.ids").alias("n_tokens"), "tokens.ids", "tokens.round_trip")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in, and which one stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, secrets by kind, a digest of the fixed patterns' spans, and all spans."""
    found = secret_scan.secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secret_scan.KINDS[:3]
    return found.select("doc_id", *map(count, base),
                        F.sha2(secret_scan.listed(spans, *base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.listed(spans).alias("spans"))


def documents_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id"), SHARDS)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Fitted to the labelled documents, but for the third held out. Without both
    labels among them there is nothing to learn, and no document is rejected."""
    ids = F.col("doc_id")
    known = labels.where(~quality.held_out(ids) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    try:
        return quality.train(quality.labelled_texts(docs.select("doc_id", "text"), known))
    except quality.LabelsMissing:
        return quality.neutral()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw a third of the labels."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs.select("doc_id", "text"), quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page is blocked or allowed, by its own rule or its aliases'."""
    return url_filter.judge_pages(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its links to near duplicates of the same label, and which one stays."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))
