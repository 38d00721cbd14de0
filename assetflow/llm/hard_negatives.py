"""Hard negatives for contrastive training, by exact integer inner products.

Components are rounded down to whole steps. Each component of several candidates
goes into one wide number, a field for each candidate, biased so that no field is
negative. One multiplication of an anchor's component with such a number then
serves all its candidates, and the fields of the summed products, less the biases,
are the exact scores. Doubles hold whole numbers of 53 bits exactly and multiply
fastest; where even one field needs more, Python's unbounded integers take over.

Anchors are compared with all vectors, a block of anchors with a shard of vectors
at a time, first for their positives and then for the negatives in those' range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.llm.tables import stored

SHARD_VECTORS = 2048
BLOCK_ANCHORS = 512
EXACT_BITS = 53         # whole numbers up to 2**53 are exact in a double
WIDE_FIELDS = 16        # candidates to one number where doubles are too narrow
LONG = (1 << 63) - 1


def whole_steps(x: np.ndarray, steps: int) -> np.ndarray:
    """floor(steps * x): doubles that hold whole numbers, or Python integers beyond 2**53."""
    scaled = np.floor(steps * x.astype(np.float64))
    if np.abs(scaled).max(initial=0) < 2 ** EXACT_BITS:
        return scaled
    exact = lambda v: int(v) * steps if abs(v) >= 2 ** EXACT_BITS else int(np.floor(steps * v))
    return np.array([[exact(v) for v in row] for row in x.astype(np.float64)], object)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each candidate (rows of whole numbers), exactly."""
    low_a, low_c = min(anchors.min(), 0), min(candidates.min(), 0)
    top = int(anchors.max() - low_a) * int(candidates.max() - low_c) * anchors.shape[1]
    width = max(top.bit_length(), 1)
    fields = EXACT_BITS // width
    kind = np.float64 if fields else object
    fields = fields or WIDE_FIELDS
    as_kind = lambda x: x.astype(kind) if kind is np.float64 or x.dtype == object else np.array([[int(v) for v in r] for r in x], object)
    anchors, candidates = as_kind(anchors), as_kind(candidates)
    if kind is object:
        low_a, low_c = int(low_a), int(low_c)
    n, dim = candidates.shape
    biased = np.full((-(-n // fields) * fields, dim), 0, kind)
    biased[:n] = candidates - low_c
    place = np.array([(1 << width) ** f for f in range(fields)], object).astype(kind)
    wide = (biased.reshape(-1, fields, dim) * place[:, None]).sum(1)
    rest = (anchors - low_a) @ wide.T
    out = np.empty((len(anchors), len(wide), fields), kind)
    for f in range(fields - 1, -1, -1):
        out[:, :, f] = rest // place[f]
        rest = rest - out[:, :, f] * place[f]
    # (a - low_a)(c - low_c) summed, less what the biases add
    return (out.reshape(len(anchors), -1)[:, :n] + low_a * candidates.sum(1)[None] + low_c * anchors.sum(1)[:, None]
            - dim * low_a * low_c)


def _matrix(values: pa.ListScalar, rows: int, steps: int) -> np.ndarray:
    return whole_steps(np.asarray(values.values).reshape(rows, -1), steps)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    if len(scores) > k:
        bar = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= bar)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _capped(score) -> int:
    return max(-LONG - 1, min(LONG, int(score)))


def _positives(steps: int, k: int) -> Column:
    @F.arrow_udf("array<struct<anchor:long,id:long,score:long>>")
    def search(ids, labels, values, anchors, anchor_labels, anchor_values):
        out = []
        for i in range(len(ids)):
            own, label = np.asarray(ids[i].values), labels[i].values.to_numpy(False)
            a, a_label = np.asarray(anchors[i].values), anchor_labels[i].values.to_numpy(False)
            score = packed_products(_matrix(anchor_values[i], len(a), steps), _matrix(values[i], len(own), steps))
            found = []
            for row, anchor, wanted in zip(score, a, a_label):
                fits = np.flatnonzero((label == wanted) & (own != anchor))
                found += [{"anchor": int(anchor), "id": int(own[fits[n]]), "score": _capped(row[fits[n]])}
                          for n in _first(row[fits], own[fits], k)]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])))
    return search


def _negatives(steps: int, k: int, least: int, most: int) -> Column:
    @F.arrow_udf("array<struct<anchor:long,positive:long,positive_score:long,id:long,score:long>>")
    def search(ids, labels, values, anchors, anchor_labels, anchor_values, positives):
        out = []
        for i in range(len(ids)):
            own, label = np.asarray(ids[i].values), labels[i].values.to_numpy(False)
            a, a_label = np.asarray(anchors[i].values), anchor_labels[i].values.to_numpy(False)
            scores = packed_products(_matrix(anchor_values[i], len(a), steps), _matrix(values[i], len(own), steps))
            found = []
            for row, anchor, not_wanted, its in zip(scores, a, a_label, positives[i].as_py()):
                highest = max(p["score"] for p in its)
                fits = np.flatnonzero((label != not_wanted) & (100 * row <= most * highest)
                                      & (100 * row >= least * min(p["score"] for p in its)))
                fits = fits[np.lexsort((own[fits], -row[fits]))]
                for p in its:
                    fit = (100 * row[fits] <= most * p["score"]) & (100 * row[fits] >= least * p["score"])
                    found += [{"anchor": int(anchor), "positive": p["id"], "positive_score": p["score"],
                               "id": int(own[n]), "score": _capped(row[n])} for n in fits[np.flatnonzero(fit)[:k]]]
            out.append(found)
        names = ("anchor", "positive", "positive_score", "id", "score")
        return pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in names])))
    return search


def _packs(rows: DataFrame, size: int, part: str, *more: str) -> DataFrame:
    """Rows of about ``size`` vectors of one length, with their ids, labels and numbers end to end."""
    parts = -(-rows.count() // size) or 1
    each = F.collect_list(F.struct("id", "label", "v", *more))
    return (rows.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(part)).agg(each.alias("r"))
            .select("dim", part, F.col("r.id").alias(f"{part}_ids"), F.col("r.label").alias(f"{part}_labels"),
                    F.flatten("r.v").alias(f"{part}_values"), *[F.col(f"r.{m}").alias(m) for m in more]))


def _pairs(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Every block of anchors beside every shard of vectors of the same length.

    A merge join, as the blocks are repeated for each shard: Spark estimates them at
    their size before that and would broadcast them all.
    """
    n = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    return (blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
            .join(shards.hint("merge"), ["dim", "shard"]))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, steps: int = 256, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that ``is_anchor`` picks and each of its first ``positives``
    other rows of the same label, the first ``negatives`` rows of other labels that
    score from ``least_percent`` to ``most_percent`` of the positive's score:
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    A score is the inner product of components rounded down to 1/``steps``, as a
    whole number; higher scores come first and ties go to the smaller id. Scores
    beyond a long count as the largest or smallest long. Rows without an id or a
    label, and vectors that are null, empty or hold a null, NaN or infinity, take no
    part; only vectors of equal length are compared. Of rows that share an id, the
    one with the smallest label and vector counts.
    """
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    rows = stored(vectors.withColumn("__anchor", F.coalesce(is_anchor, F.lit(False)))
                  .select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"),
                          F.col("__anchor").alias("anchor"))
                  .where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & usable)
                  .groupBy("id").agg(F.min(F.struct("label", "v")).alias("r"), F.max("anchor").alias("anchor"))
                  .select("id", "r.*", "anchor"), "labelled-vectors")
    shards = stored(_packs(rows, SHARD_VECTORS, "shard"), "vector-shards")
    anchors = rows.where("anchor").drop("anchor")
    sides = [f"{part}_{what}" for part in ("shard", "block") for what in ("ids", "labels", "values")]

    found = _pairs(_packs(anchors, BLOCK_ANCHORS, "block"), shards).select(
        F.explode(_positives(steps, positives)(*sides)).alias("f")).select("f.*")
    nth = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    best = (found.withColumn("nth", nth).where(F.col("nth") <= positives)
            .groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    with_positives = stored(anchors.join(best.withColumnRenamed("anchor", "id"), "id"), "anchors")

    found = _pairs(_packs(with_positives, BLOCK_ANCHORS, "block", "positives"), shards).select(
        F.explode(_negatives(steps, negatives, least_percent, most_percent)(*sides, "positives")).alias("f")).select("f.*")
    nth = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", nth).where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
