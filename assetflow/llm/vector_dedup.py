"""Near-duplicate vectors within a label, by random-hyperplane hashing.

Each table of hashes splits the vectors by the sides of a few random hyperplanes
that they lie on. Vectors at the least similarity share a side with a known
probability, which gives the number of tables that miss such a pair with at most
``MISS``; closer pairs are missed more rarely still. Vectors that share a bucket
are compared exactly, a block against a block, so a crowded bucket is spread over
tasks and no pair of vectors ever leaves its task: only counts and links to one
member of each group do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.components import components
from assetflow.llm.tables import stored

MISS = 1e-4             # chance that no table brings a pair at the least similarity together
BUCKET_VECTORS = 1024   # vectors that a bucket should hold on average
BLOCK_VECTORS = 8192    # larger buckets are compared block by block
SLICE_PAIRS = 1 << 21   # pairs compared at once
SEED = 13


def plan_tables(most: int, least_cosine: float) -> tuple[int, int]:
    """(hyperplanes a table, tables) for labels of up to ``most`` vectors."""
    planes = min(max(math.ceil(math.log2(max(most, 1) / BUCKET_VECTORS)), 1), 30)
    same_bucket = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log1p(-same_bucket))


def _hasher(planes: int, tables: int) -> Column:
    """A vector's bucket number in each table."""
    @F.arrow_udf("array<int>")
    def codes(vectors: pa.Array) -> pa.Array:
        values, size = np.asarray(vectors.flatten()).astype(np.float64), np.asarray(vectors.value_lengths())
        start = np.cumsum(size) - size
        out = np.empty((len(size), tables), np.int32)
        for dim in np.unique(size):
            of = np.flatnonzero(size == dim)
            normals = np.random.default_rng([SEED, int(dim)]).standard_normal((int(dim), planes * tables))
            side = values[start[of][:, None] + np.arange(dim)] @ normals > 0
            out[of] = side.reshape(len(of), tables, planes) @ (1 << np.arange(planes))
        return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), tables).cast(pa.list_(pa.int32()))
    return codes


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the first member of each item's group) after linking items ``a`` with ``b``."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        up = np.arange(len(group))
        np.minimum.at(up, np.maximum(x, y), np.minimum(x, y))
        while (up[up] != up).any():
            up = up[up]
        group = up[group]


def _compare(x: np.ndarray, codes: np.ndarray, table: int, second: np.ndarray, weight: np.ndarray,
             least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of a bucket's vectors (or of two of its blocks: ``second`` tells which), the
    links of each that no earlier table finds, and the first member of its group."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    one, two = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (group, group)
    step = max(SLICE_PAIRS // len(two), 1) if len(two) else 1
    for low in range(0, len(one), step):
        rows = one[low:low + step]
        i, j = np.nonzero(unit[rows] @ unit[two].T >= least_cosine)
        i, j = rows[i], two[j]
        new = i != j
        for earlier in range(table):
            new &= codes[i, earlier] != codes[j, earlier]
        i, j = i[new], j[new]
        np.add.at(links, i, weight[j])
        if second.any():
            np.add.at(links, j, weight[i])
        group = _joined(group, i, j)
    return links, group


def _bucket_links(least_cosine: float):
    """Over rows sorted by bucket and pair of blocks: each linked vector's new links and group."""
    keys = ["label", "dim", "table", "code", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []

        def result(part: pa.Table) -> pa.RecordBatch:
            column = lambda name: part[name].combine_chunks()
            items, n = np.asarray(column("item")), part.num_rows
            x = np.asarray(column("v").flatten()).astype(np.float64).reshape(n, -1)
            codes = np.asarray(column("codes").flatten()).reshape(n, -1)
            found, group = _compare(x, codes, part["table"][0].as_py(), column("second").to_numpy(False).astype(bool),
                                    np.asarray(column("copies")), least_cosine)
            linked = found > 0
            return pa.record_batch([pa.array(a[linked]) for a in (items, items[group], found)], ["item", "other", "links"])

        for batch in batches:
            key = [np.asarray(batch[k]) for k in keys]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in key], axis=0)) + 1 if batch.num_rows else []
            if kept and batch.num_rows and any(k[0] != kept[-1][name][-1].as_py() for k, name in zip(key, keys)):
                yield result(pa.Table.from_batches(kept))
                kept = []
            start = 0
            for cut in map(int, cuts):
                kept.append(batch.slice(start, cut - start))
                yield result(pa.Table.from_batches(kept))
                kept, start = [], cut
            if batch.num_rows:
                kept.append(batch.slice(start))
        if kept:
            yield result(pa.Table.from_batches(kept))
    return links


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, vec_id: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of the same label with a
    cosine of ``least_cosine`` or more, in double precision), component_id (the
    smallest vec_id that links lead to, its own included) and kept, which is true
    for that vector alone.

    Vectors that are null, empty, zero or hold a null, NaN or infinity, and those
    without a label, link with nothing; so do vectors of unequal length. Rows without
    an id are left out. Of rows that share an id, the one with the smallest label and
    vector counts. Equal vectors (by a 128-bit hash) are compared as one.
    """
    v = F.col("v")
    usable = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull())
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).alias("v")).where("id is not null")
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*")
                  .withColumn("same", F.when(usable, F.struct("label", F.xxhash64(v), F.xxhash64(F.lit(SEED), F.reverse(v))))),
                  "vectors")
    known = (rows.where("same is not null").groupBy("same")
             .agg(F.min("id").alias("item"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")))
    known = stored(known.withColumn("dim", F.size("v")), "distinct-vectors")
    most = known.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
    planes, tables = plan_tables(most, least_cosine)

    bucket = ["label", "dim", "table", "code"]
    coded = stored(known.withColumn("codes", _hasher(planes, tables)("v")), "coded-vectors")
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    crowded = (placed.groupBy(*bucket).count().where(F.col("count") > BLOCK_VECTORS)
               .select(*bucket, F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")))
    block = F.pmod(F.xxhash64("item"), "blocks")
    compared = (placed.join(crowded, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
                .withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("item", "copies", "v", "codes", *bucket, F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).alias("second")))
    keys = [*bucket, "low", "high"]
    found = stored(compared.repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_bucket_links(least_cosine), "item long, other long, links long"), "vector-links")

    groups = components(found.select(F.col("item").alias("a"), F.col("other").alias("b")))
    of_item = (known.select("item", "same", "copies")
               .join(found.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
               .join(groups, "item", "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("group", "item").alias("component_id")))
    return (rows.select("id", "same").join(of_item, "same", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
