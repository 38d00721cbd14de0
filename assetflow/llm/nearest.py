"""Approximate nearest neighbours by inner product, over one-bit codes.

Each vector is turned by a random rotation and kept as one sign bit a dimension,
with its length and how well the signs point its way. From the bits alone, a
query's inner product with the vector is estimated without bias and with a known
error. The k best estimates are compared exactly, in double precision, and then
all vectors whose upper bound reaches the worst of those.

Vectors are packed into shards and queries into blocks, both of bounded size;
every block meets every shard, and each pair gives its k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.llm.tables import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 256
DEVIATIONS = 2.0        # width of the error bound, in standard deviations
SEED = 7


def rotation(dim: int) -> np.ndarray:
    """The random rotation for vectors of ``dim`` numbers, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of vectors (rows of ``x``) with the scalars for estimates."""

    def __init__(self, x: np.ndarray):
        self.dim = x.shape[1]
        turned = x @ rotation(self.dim)
        self.bits = np.packbits(turned > 0, axis=1)
        length = np.linalg.norm(x, axis=1)
        fit = np.abs(turned).sum(1) / (length * np.sqrt(self.dim))      # cosine between the vector and its signs
        self.scale = length / (np.sqrt(self.dim) * fit)
        self.margin = DEVIATIONS * length / fit * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(self.dim - 1, 1))

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of each query with each vector, and how far off they may be."""
        turned = (queries @ rotation(self.dim)).astype(np.float32)
        positive = turned @ np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32).T
        return ((2 * positive - turned.sum(1, keepdims=True)) * self.scale.astype(np.float32),
                np.linalg.norm(queries, axis=1)[:, None] * self.margin)


def _search(ids: np.ndarray, x: np.ndarray, queries: np.ndarray, q: np.ndarray, k: int):
    """For each query, the k best (id, score) in one shard."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    # Of equal vectors only the k + 1 smallest ids can be among the k best.
    _, group = np.unique(np.ascontiguousarray(x).view(np.dtype((np.void, x.dtype.itemsize * x.shape[1]))).ravel(),
                         return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    size = np.bincount(group)
    nth = np.empty(len(ids), np.int64)
    nth[by_group] = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
    keep = nth <= k
    ids, x = ids[keep], x[keep].astype(np.float64)
    q = q.astype(np.float64)
    for own, query, estimate, margin in zip(queries, q, *Codes(x).estimates(q)):
        estimate[ids == own] = -np.inf
        reach = ids != own
        if len(ids) > k:
            # What the k best estimates really score is the bar that others must be able to reach.
            likely = np.argpartition(estimate, -k)[-k:]
            reach &= estimate + margin >= (x[likely] @ query).min()
            reach[likely] = ids[likely] != own
        near = np.flatnonzero(reach)
        score = x[near] @ query
        if len(near) > k:       # sums of a fixed order for those left, so that equal vectors tie
            near = near[score >= np.partition(score, -k)[-k] - 1e-9 * np.abs(score).max()]
        score = (x[near] * query).sum(1)
        best = np.lexsort((ids[near], -score))[:k]
        yield ids[near][best], score[best]


def _searcher(k: int) -> Column:
    @F.arrow_udf("array<struct<query_id:long,vec_id:long,score:double>>")
    def search(ids: pa.Array, values: pa.Array, query_ids: pa.Array, query_values: pa.Array) -> pa.Array:
        out = []
        numbers = lambda column, i: np.asarray(column[i].values)
        for i in range(len(ids)):
            a, b = numbers(ids, i), numbers(query_ids, i)
            x, q = (numbers(c, i).reshape(len(n), -1) for c, n in ((values, a), (query_values, b)))
            out.append([{"query_id": own, "vec_id": v, "score": s} for own, (near, score) in zip(b.tolist(), _search(a, x, b, q, k))
                        for v, s in zip(near.tolist(), score.tolist())])
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])))
    return search


def _packed(vectors: DataFrame, most: int, part: str) -> DataFrame:
    """Rows of up to about ``most`` vectors of one length: their ids and numbers end to end."""
    n = -(-vectors.count() // most) or 1
    rows = F.collect_list(F.struct("id", "v"))
    return (vectors.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(n)).alias(part)).agg(rows.alias("r"))
            .select("dim", part, F.col("r.id").alias(f"{part}_ids"), F.flatten("r.v").alias(f"{part}_values")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` picks:
    query_id, rank from 1, vec_id and score, their inner product. Ties go to the
    smaller id.

    Rows without an id and vectors that are null, empty, zero or hold a null,
    NaN or infinity take no part. Only vectors of equal length are compared. Of
    rows that share an id, the one with the smallest vector counts.
    """
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = stored(vectors.withColumn("__query", F.coalesce(is_query, F.lit(False)))
                  .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.col("__query").alias("query"))
                  .where(F.col("id").isNotNull() & v.isNotNull() & usable)
                  .groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")), "vectors")
    shards = stored(_packed(rows, SHARD_VECTORS, "shard"), "vector-shards")
    blocks = stored(_packed(rows.where("query"), BLOCK_QUERIES, "block"), "query-blocks")
    pairs = (blocks.join(shards.select("dim", "shard"), "dim").repartition(F.col("shard"), F.col("block"))
             .join(shards, ["dim", "shard"]))
    found = pairs.select(F.explode(_searcher(k)("shard_ids", "shard_values", "block_ids", "block_values")).alias("f"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("f.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
