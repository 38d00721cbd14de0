"""Quality classifier: naive Bayes log-count ratios as features of a linear hinge-loss model.

A text is the set of its word and sign n-grams: single tokens, and pairs and
triples of token shapes (lower case, capitals, number, the sign itself, a word
that repeats the one before). An n-gram's feature is the log of how much more
often good texts have it than bad ones. Weights come from dual coordinate
descent on the hinge loss, mixed with the plain naive Bayes weights.

Training takes a bounded sample of the labels, so that only labels, never texts,
move between machines: Spark counts the n-grams of ``COUNT_ROWS`` texts, and the
linear model is fitted on ``FIT_ROWS`` of those. Both are chosen by hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from assetflow.llm.tables import lists, require_free, stored
from assetflow.llm.words import _hash, mix, slices

FEATURES = 1 << 18
COUNT_ROWS = 50_000
FIT_ROWS = 10_000
SMOOTHING = 1.0
COST = 0.1
PASSES = 20
NAIVE_SHARE = 0.25      # of plain naive Bayes in the final weights

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Classes of bytes: 0 white space, 1 lower case, 2 capital, 3 digit, 4 beyond ASCII, and each sign its own.
_CLASS = np.arange(256, dtype=np.int64) + 8
_CLASS[[*range(0x21), 0x7F]] = 0
_CLASS[0x61:0x7B] = 1
_CLASS[0x41:0x5B] = 2
_CLASS[0x30:0x3A] = 3
_CLASS[0x80:] = 4


def _ngrams(raw: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of a slice of texts, each feature once a text."""
    kind = _CLASS[raw]
    wordy = (kind > 0) & (kind < 5)
    new = np.ones(len(raw), bool)
    new[1:] = np.where(wordy[1:], ~wordy[:-1], kind[1:] != kind[:-1])
    new[off[:-1][off[:-1] < len(raw)]] = True
    start = np.flatnonzero(new & (kind > 0))
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = np.minimum(np.append(np.flatnonzero(new), len(raw))[np.searchsorted(np.flatnonzero(new), start) + 1], len(raw))
    text = np.searchsorted(off, start, "right") - 1
    word = _hash(raw, start, end)
    second = np.where(end - start > 1, kind[np.minimum(start + 1, len(raw) - 1)], 0)
    shape = (kind[start] * 512 + np.where(second == 2, 2, second > 4)).astype(np.uint64)
    shape[1:] += np.uint64(1 << 20) * (word[1:] == word[:-1])
    grams = [(text, word)]
    for n in (1, 2, 3):
        if len(shape) < n:
            break
        h = np.full(len(shape) - n + 1, n, np.uint64)
        for j in range(n):
            h = mix(h * _STEP + shape[j:len(shape) - n + 1 + j])
        same = text[:len(h)] == text[n - 1:]
        grams.append((text[:len(h)][same], h[same]))
    key = np.concatenate([(t << 18) | (h % np.uint64(FEATURES)).astype(np.int64) for t, h in grams])
    key = np.sort(key)
    key = key[np.append(True, key[1:] != key[:-1])]
    return key >> 18, key & (FEATURES - 1)


@F.arrow_udf(ArrayType(IntegerType()))
def ngrams(text: pa.Array) -> pa.Array:
    """The numbers of the features that each text has."""
    values, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, raw, off in slices(text):
        owner, feature = _ngrams(raw, off)
        values.append(feature)
        counts.append(np.bincount(owner, minlength=len(off) - 1))
    return lists(np.concatenate(values), np.concatenate(counts), pa.int32())


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the squared-hinge linear model by dual coordinate descent.

    ``rows`` hold feature numbers, whose values are ``ratio``, scaled so that
    every row has length 1; ``labels`` are 1 and -1, ``cost`` is per row.
    """
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            margin = labels[i] * (weights[rows[i]] @ values[i] + bias)
            gradient = margin - 1 + alpha[i] / (2 * cost[i])
            new = max(alpha[i] - gradient / (2 + 1 / (2 * cost[i])), 0.0)
            if change := (new - alpha[i]) * labels[i]:
                weights[rows[i]] += change * values[i]
                bias += change
            alpha[i] = new
    return weights, bias


class LabelsMissing(ValueError):
    """The training rows don't have both labels."""


@dataclass
class Model:
    ratio: np.ndarray       # value of each feature
    weight: np.ndarray
    bias: float
    slope: float            # of the logistic curve that turns margins into scores

    def margins(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        length = np.sqrt(np.bincount(text, self.ratio[feature] ** 2, n))
        return np.bincount(text, (self.ratio * self.weight)[feature], n) / np.maximum(length, 1e-9) + self.bias


def neutral() -> Model:
    """A model that has learnt nothing: all texts score 0.5."""
    return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 4.0)


def sampled(rows: DataFrame, draw: Column, most: int) -> DataFrame:
    """At most ``most`` rows, and about as many where there are more: those with the smallest ``draw``, a hash."""
    n = rows.count()
    if n <= most:
        return rows
    low = F.pmod(draw, F.lit(1 << 60))      # sorts few more rows than it returns
    return rows.where(low < int((1 << 60) * min(1.0, 1.1 * most / n))).orderBy(low).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = COUNT_ROWS, doc_id: str = "doc_id") -> DataFrame:
    """Documents joined to a sample of at most ``most`` rows of ``labels``, which is small enough to broadcast."""
    return docs.join(F.broadcast(sampled(labels, F.xxhash64(doc_id), most)), doc_id)


def train(labelled: DataFrame, text: str = "text", label: str = "label", fit_rows: int = FIT_ROWS,
          doc_id: str = "doc_id") -> Model:
    """Fit the model to rows with a label of 0 or 1; others are left out.

    Both labels must occur. A null text has no n-grams.
    """
    rows = stored(labelled.where(F.col(label).isin(0, 1))
                  .select(ngrams(F.col(text)).alias("grams"), F.col(label).cast("int").alias("label"),
                          F.xxhash64(F.col(doc_id)).alias("draw")), "labelled-ngrams")
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if set(total) != {0, 1}:
        raise LabelsMissing("training rows must have both labels")
    counted = rows.select("label", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.sum("label").alias("good"), F.count("*").alias("all")).toArrow()     # at most FEATURES rows
    seen = np.zeros((2, FEATURES))
    gram = np.asarray(counted["gram"])
    seen[1, gram] = np.asarray(counted["good"])
    seen[0, gram] = np.asarray(counted["all"]) - seen[1, gram]
    share = [(seen[c] + SMOOTHING) / (total[c] + 2 * SMOOTHING) for c in (0, 1)]
    ratio = np.log(share[1] / share[0])

    part = sampled(rows, F.col("draw"), fit_rows).orderBy("draw").toArrow()
    labels = np.asarray(part["label"]) * 2 - 1
    count = {c: max((labels == c).sum(), 1) for c in (-1, 1)}
    cost = np.array([COST * len(labels) / (2 * count[c]) for c in labels])      # both labels weigh the same
    examples = [np.asarray(g.values) for g in part["grams"]]
    weight, bias = fit_hinge(examples, labels, ratio, cost)
    weight = (1 - NAIVE_SHARE) * weight + NAIVE_SHARE * np.abs(weight).mean()
    return Model(ratio, weight, bias, 4.0)


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: 0 to 1, higher for better texts, 0.5 on the border.
    A text without n-grams (null, empty, blank) gets the model's bias alone.
    ``out`` must not be among the columns."""
    require_free(docs, out)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def judge(text: pa.Array) -> pa.Array:
        own, margins = Model(**shared.value), [np.zeros(0)]
        for _, raw, off in slices(text):
            margins.append(own.margins(*_ngrams(raw, off), len(off) - 1))
        return pa.array(1 / (1 + np.exp(-own.slope * np.concatenate(margins))))
    return docs.withColumn(out, judge(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
