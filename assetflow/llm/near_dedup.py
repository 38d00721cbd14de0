"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words. Its signature is a
BagMinHash: every shingle runs a Poisson process in time over the weights from
0 up, split into the ranges [0,1), [1,2), [2,4), [4,8), …; a point counts if it
lies below the shingle's own count. Each point falls on one of the signature's
slots, and a slot keeps its earliest. Two documents agree on a slot with a
probability of exactly sum(min) / sum(max) of their counts. Points are drawn up
to a time at which all slots are likely full, so long documents cost little more
than one draw a shingle.

Signatures are cut into bands. Documents that share a band are candidates, and
the exact similarity of their multisets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from assetflow.llm.components import linked_groups
from assetflow.llm.tables import lists, one_row_per_id, split_by_ids, stored
from assetflow.llm.words import Words, batch_words, mix, shingles

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 4     # at a similarity of 0.8, one pair in 38,000 shares no band

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = np.uint64(48)


def bags(w: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of a slice, in order; shingles are 48-bit hashes."""
    text, h = shingles(w, n)
    key = np.sort((text.astype(np.uint64) << _HASH_BITS) | (h >> np.uint64(16)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(key)))
    return (key[at] >> _HASH_BITS).astype(np.int64), key[at] & np.uint64((1 << 48) - 1), count


def _points(text, shingle, count, until, slots, out) -> None:
    """Lower ``out`` (text x slot) to the earliest points of all shingles up to time ``until``."""
    ranges = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(text)), ranges)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    width = np.left_shift(1, np.maximum(level - 1, 0)).astype(np.uint64)
    low = np.where(level == 0, 0, width).astype(np.uint64)
    text, count = text[owner], count[owner].astype(np.uint64)
    state = mix(shingle[owner] + (level.astype(np.uint64) << _HASH_BITS))
    time = np.zeros(len(owner))
    while len(owner):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / width
        on = np.flatnonzero(time <= until[text])
        owner, text, count, width, low, state, time = (x[on] for x in (owner, text, count, width, low, state, time))
        draw = mix(state ^ _STEP)
        slot = ((draw >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
        weight = low + (((draw & np.uint64(0xFFFFFFFF)) * width) >> np.uint64(32))
        hit = weight < count
        np.minimum.at(out, text[hit] * slots + slot[hit].astype(np.int64), time[hit])


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """BagMinHash of each text (times; all infinite for a text without words)."""
    out = np.full(n_texts * slots, np.inf)
    total = np.bincount(text, count, n_texts)
    until = slots * (np.log(slots) + 3) / np.maximum(total, 1)
    while len(text):
        _points(text, shingle, count, until, slots, out)
        short = np.isinf(out.reshape(n_texts, slots)).any(1)
        again = short[text]
        text, shingle, count, until = text[again], shingle[again], count[again], until * 3
    return out.reshape(n_texts, slots)


def _sketcher(bands: int, rows: int) -> Column:
    @F.arrow_udf("size long, bands array<long>")
    def sketch(text: pa.Array) -> pa.Array:
        sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for w in batch_words(text, 2 << 20):
            bag = bags(w)
            times = signatures(*bag, w.n_texts, bands * rows).view(np.uint64).reshape(w.n_texts, bands, rows)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (w.n_texts, bands))
            for r in range(rows):
                key = mix(key * _STEP + times[:, :, r])
            size = np.bincount(bag[0], bag[2], w.n_texts).astype(np.int64)
            sizes.append(size)
            keys.append(key[size > 0].ravel().view(np.int64))
        size = np.concatenate(sizes)
        return pa.StructArray.from_arrays([pa.array(size), lists(np.concatenate(keys), bands * (size > 0), pa.int64())],
                                          names=["size", "bands"])
    return sketch


@F.arrow_udf(ArrayType(LongType()))
def bag_of(text: pa.Array) -> pa.Array:
    """The multiset as a set: a shingle's second, third, … occurrence has a hash
    of its own, so plain set overlap gives sum(min) and sum(max)."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for w in batch_words(text):
        text_, shingle, count = bags(w)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        values.append(mix(np.repeat(shingle, count) + (nth.astype(np.uint64) << _HASH_BITS)))
        sizes.append(np.bincount(text_, count, w.n_texts).astype(np.int64))
    return lists(np.concatenate(values).view(np.int64), np.concatenate(sizes), pa.int64())


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document id: ``doc_id``, ``group_id`` (the smallest id among
    the documents that it is linked with, through others too) and ``kept``
    (whether it is that one).

    Equal texts are one item from the start. A text without words (null, empty
    or only signs) is in a group of its own. A text of fewer than five words is
    one shingle. Rows that share an id count as one document; rows without an
    id are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketch = _sketcher(bands, rows)(F.col("text"))
    rows_ = stored(docs.select("id", F.xxhash64("text").alias("k1"), F.crc32(F.col("text").cast("binary")).alias("k2"),
                               sketch.alias("s")).select("id", "k1", "k2", "s.*"), "signatures")
    texts = rows_.where("size > 0").groupBy("k1", "k2").agg(F.min("id").alias("item"))
    texts = stored(texts, "distinct-texts")
    buckets = (rows_.join(texts, ["k1", "k2"]).where("id = item")
               .select("item", F.explode("bands").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low != high")
    members = stored(buckets.join(shared.select("bucket"), "bucket", "left_semi").distinct(), "candidates")
    items = stored(members.select("item").distinct(), "candidate-items")
    sets = stored(split_by_ids(docs.withColumnRenamed("id", "item"), "item", items)[0].join(items, "item").select("item", bag_of("text").alias("elements")), "bags")
    groups = linked_groups(members, sets, threshold)
    classes = stored(texts.join(groups, "item", "left")
                     .select("k1", "k2", F.coalesce("group", "item").alias("group_id")), "classes")
    found = rows_.select("id", "k1", "k2", "size").join(classes, ["k1", "k2"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("size") > 0, F.col("group_id")).otherwise(F.col("id")).alias("group_id"))
    return one_row_per_id(found, "doc_id").withColumn("kept", F.col("doc_id") == F.col("group_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each group, with all its columns. Rows without an id stay."""
    extra = stored(near_duplicates(docs, doc_id=doc_id, **options).where("not kept")
                   .select(F.col("doc_id").alias(doc_id)), "removed")
    touched, others = split_by_ids(docs, doc_id, extra)
    return one_row_per_id(touched.join(extra, doc_id, "left_anti").select(docs.columns).unionByName(others), doc_id)
