"""Connected components of links, and of groups whose links must first be found."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Of links (a long, b long), each linked ``item`` with its ``group``: the
    smallest item that it is connected with.

    Each step gives every item the neighbour (or itself) that comes first in a
    random order, and goes on with the links between those. Chains and stars
    both shrink by a constant factor a step, and every step is a table in the
    shared folder, so no lineage grows. Nulls and self links are left out.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "links")
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b"), "b"))["b"].alias("b")
        steps.append(stored(both.groupBy("a").agg(first).select(
            F.col("a").alias("item"),
            F.when(F.struct(F.xxhash64("a"), "a") < F.struct(F.xxhash64("b"), "b"), F.col("a"))
            .otherwise(F.col("b")).alias("group")), "parents"))
        up = steps[-1]
        edges = stored(
            edges.join(up.toDF("a", "a2"), "a").join(up.toDF("b", "b2"), "b").where("a2 != b2")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("item"), F.col("b").alias("group"))
    out = steps.pop()
    while steps:
        above = out.toDF("group", "top")
        out = steps.pop().join(above, "group", "left").select("item", F.coalesce("top", "group").alias("group"))
    out = stored(out, "components")
    least = out.groupBy("group").agg(F.min("item").alias("least"))
    return stored(out.join(least, "group").select("item", F.col("least").alias("group")), "components")


BLOCK_ITEMS = 128


def linked_groups(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Group the items whose sets have a Jaccard similarity of ``threshold`` or
    more, directly or through others: (item, group), of linked items only.

    ``members`` (bucket, item) says which items may be similar: those that have a
    bucket in common. ``sets`` (item, elements) has each item's distinct elements.

    First, each member is compared with its bucket's leader, the item with the
    most company over all buckets, which is most often the one that the others
    were copied from. That settles nearly all buckets. Where a bucket still holds
    several groups, its members are packed into blocks, and a task compares two
    blocks at a time and returns only the links. Pairs within the leader's group
    need no comparison, and members whose shared elements are too few for any
    partner are left out, so copies that were each edited in ways of their own
    cost nothing.
    """
    n = members.groupBy("bucket").agg(F.count("*").alias("n"))
    company = members.join(n, "bucket").groupBy("item").agg(F.sum("n").alias("company"))
    left = stored(members.join(company, "item").join(_shared_sizes(sets), "item")
                  .withColumn("group", F.col("item")), "members")
    left = _open(left, threshold)
    leaders = stored(left.groupBy("bucket").agg(F.max(F.struct("company", "item")).alias("l"))
                     .select("bucket", F.col("l.item").alias("leader")), "leaders")
    pairs = (left.join(leaders, "bucket").where("item != leader")
             .select(F.least("item", "leader").alias("a"), F.greatest("item", "leader").alias("b")).distinct())
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = stored(both.where(shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), "similar")

    groups = components(links)
    left = (left.drop("group").join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))
            .join(leaders, "bucket").join(groups.toDF("leader", "main"), "leader", "left"))
    left = _open(stored(left.withColumn("main", F.col("group") == F.coalesce("main", "leader")), "members"), threshold)
    if left.isEmpty():
        return groups
    return components(links.union(_links_in_blocks(left, sets, threshold)))


def _links_in_blocks(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    count = members.groupBy("bucket", "main").agg(F.ceil(F.count("*") / BLOCK_ITEMS).alias("blocks"))
    blocks = stored(
        members.join(count, ["bucket", "main"]).join(sets, "item")
        .groupBy("bucket", "main", F.pmod(F.xxhash64("item"), "blocks").alias("part"))
        .agg(F.collect_list("item").alias("items"), F.collect_list("elements").alias("sets"))
        .withColumn("block", F.xxhash64("bucket", "main", "part")), "blocks")
    one, two = blocks.select("bucket", "main", "block"), blocks.select("bucket", F.col("main").alias("main2"),
                                                                       F.col("block").alias("block2"))
    pairs = one.join(two, "bucket").where("block <= block2 and not (main and main2)").select("block", "block2")
    packs = blocks.select("block", "items", "sets")
    found = (pairs.join(packs, "block").join(packs.toDF("block2", "items2", "sets2"), "block2")
             .select(F.explode(_compare(threshold)("items", "sets", "items2", "sets2")).alias("l")))
    return stored(found.select("l.a", "l.b").distinct(), "similar")


def _compare(threshold: float) -> Column:
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def compare(items: pa.Array, sets: pa.Array, items2: pa.Array, sets2: pa.Array) -> pa.Array:
        return pa.array([_similar(items[i], sets[i], items2[i], sets2[i], threshold) for i in range(len(items))],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return compare


def _similar(items, sets, items2, sets2, threshold: float) -> list[dict]:
    """The similar pairs between two blocks, by counting common elements."""
    ids, ids2 = np.asarray(items.values), np.asarray(items2.values)
    size, size2 = (np.diff(np.asarray(s.values.offsets)) for s in (sets, sets2))
    element = np.concatenate([np.asarray(s.values.flatten()) for s in (sets, sets2)])
    owner = np.repeat(np.arange(len(ids) + len(ids2)), np.concatenate([size, size2]))
    order = np.argsort(element, kind="stable")
    owner = owner[order]
    number = np.cumsum(np.diff(element[order], prepend=element[order][:1]) != 0)
    overlap = np.zeros((len(ids), len(ids2)), np.float32)
    width = 1 << 14
    for low in range(0, int(number[-1]) + 1, width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        has = np.zeros((len(ids) + len(ids2), width), np.float32)
        has[owner[part], number[part] - low] = 1
        overlap += has[:len(ids)] @ has[len(ids):].T
    near = overlap >= threshold * (size[:, None] + size2[None] - overlap)
    return [{"a": int(min(a, b)), "b": int(max(a, b))} for a, b in zip(ids[near.nonzero()[0]], ids2[near.nonzero()[1]])
            if a != b]


def _shared_sizes(sets: DataFrame) -> DataFrame:
    """(item, size, shared): an item's elements, and those that any other item has too."""
    own = (sets.select("item", F.explode("elements").alias("e")).groupBy("e")
           .agg(F.min("item").alias("item"), F.max("item").alias("high")).where("item = high")
           .groupBy("item").agg(F.count("*").alias("own")))
    return (sets.select("item", F.size("elements").cast("long").alias("size")).join(own, "item", "left")
            .select("item", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared")))


def _open(members: DataFrame, threshold: float) -> DataFrame:
    """Members that can still gain a link: their bucket holds several groups, and
    their shared elements allow for its smallest item (or one of just those)."""
    buckets = (members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.min("size").alias("least")).where("low != high"))
    partner = F.greatest("least", "shared")
    fits = F.col("shared") >= threshold * (F.col("size") + partner - F.col("shared"))
    return stored(members.join(buckets, "bucket").where(fits).select(members.columns), "open-members")
