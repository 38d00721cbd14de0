"""The trie of all beginnings that conversations share, built by halving.

Every conversation is a sequence of turns, each a digest. Sequences are cut at half
the greatest depth; the part before the cut gets a name, a digest of all its turns.
The parts before the cut make up an upper trie, those after it a forest of lower
tries, one under each name. Both are halved again in the same step, so a trie of
depth d takes log2(d) steps. Equal parts are counted and go on as one row, and so
does a beginning that a large share of all conversations have in common.

Totals over subtrees climb the same way: in each step the lower tries' totals are
grafted on all nodes above their root, as far up as the upper trie reaches. A node
is given the names of those nodes when its trie is cut off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
IDS_TOGETHER = 512      # neighbouring ids that are joined to one text before hashing


def _root() -> Column:
    return F.unhex(F.lit("00" * 16))


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _next_name(name: Column, turn: Column) -> Column:
    """The name of the node that ``turn`` leads to from the node ``name``."""
    return _digest(F.concat(name, turn["digest"]))


def _name(top: Column, turns: Column) -> Column:
    return F.aggregate(turns, top, _next_name)


def _names(top: Column, turns: Column) -> Column:
    """The names of all nodes along ``turns``, the last one last."""
    add = lambda names, turn: F.concat(names, F.array(_next_name(F.coalesce(F.try_element_at(names, F.lit(-1)), top), turn)))
    return F.aggregate(turns, F.array().cast("array<binary>"), add)


def _sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", _digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _halved(parts: DataFrame, half: int) -> DataFrame:
    """Cut each part after ``half`` turns; equal parts of one trie become one row."""
    turns = F.col("turns")
    first, rest = F.slice(turns, 1, half), F.slice(turns, half + 1, F.greatest(F.size(turns) - half, F.lit(0)))
    names = _names(F.col("tree"), first)
    upper = F.struct("tree", "above", F.col("depth"), first.alias("turns"))
    lower = F.when(F.size(turns) > half, F.struct(F.element_at(names, -1).alias("tree"), names.alias("above"),
                                                  (F.col("depth") + half).alias("depth"), rest.alias("turns")))
    both = parts.select(F.explode(F.filter(F.array(upper, lower), lambda p: p.isNotNull())).alias("p"), "n_convs", "conv_id")
    return (both.select("p.*", "n_convs", "conv_id").groupBy("tree", "depth", "turns")
            .agg(F.first("above").alias("above"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _ids_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, ends_sha256) over rows sorted by name; holds one batch, however many ids a name has."""
    name = digest = None
    for batch in batches:
        done = []
        for own, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
            if own == name:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = own, hashlib.sha256(ids.encode())
        yield _hashed_rows(done)
    if digest:
        yield _hashed_rows([(name, digest.hexdigest())])


def _hashed_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                           ["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text) of the conversations
    in ``turns`` (conv_id, turn, role, text), from the root, which has none:
    conv_id (the smallest of its conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens, both summed over the subtree, and
    ends_sha256 of the ids, in order, of the conversations that end here.

    A node saves the words of its last turn once for each conversation but one.
    Turns are ordered by ``turn``, null first, and ties in a fixed order of their
    content; a repeated row is a repeated turn. A null role or text counts as empty.
    Rows without a conv_id are left out. ``ids`` (conv_id) may name conversations
    without turns; they end at the root. Without conversations there are no rows.

    A conversation's turns are held together, as digests of 16 bytes, never as text.
    """
    sequences = stored(_sequences(turns, ids), "sequences")
    deepest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    height = 1 << max(deepest - 1, 0).bit_length()
    parts = (sequences.where(F.size("turns") > 0)
             .select(_root().alias("tree"), F.lit(0).alias("depth"), "turns", F.array().cast("array<binary>").alias("above"),
                     F.lit(1).cast("long").alias("n_convs"), "conv_id"))
    for level in reversed(range(max(height.bit_length() - 1, 1))):
        parts = _halved(parts, 1 << level)
    turn = F.col("turns")[0]
    root = (sequences.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
            .select(_root().alias("name"), F.lit(None).cast("binary").alias("tree"), F.array().cast("array<binary>").alias("above"),
                    F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved")))
    nodes = stored(parts.select(_next_name(F.col("tree"), turn).alias("name"), "tree", "above", (F.col("depth") + 1).alias("depth"),
                                "conv_id", "n_convs", ((F.col("n_convs") - 1) * turn["words"]).alias("saved")).unionByName(root),
                   "trie-nodes")
    children = nodes.where("tree is not null").groupBy(F.col("tree").alias("name")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    totals = _subtree_totals(counted, height)
    group = F.floor(F.col("conv_id") / IDS_TOGETHER)
    ends = (sequences.select(_name(_root(), F.col("turns")).alias("name"), "conv_id").groupBy("name", group.alias("near"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
            .repartition("name").sortWithinPartitions("name", "near").select("name", "ids")
            .mapInArrow(_ids_hashed, "name binary, ends_sha256 string"))
    parents = nodes.select(F.col("name").alias("tree"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(totals, "name").join(ends, "name", "left").join(parents, "tree", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def _subtree_totals(nodes: DataFrame, height: int) -> DataFrame:
    """(name, n_leaves, saved_tokens): sums over each node and all below it."""
    places = ["name", "tree", "depth", "above"]
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    first = nodes.select(*places, (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    totals = first
    half = 1
    while half <= height:
        # In the last step, all tries of the first turns hang from the root.
        last = half == height
        roots = totals.where("depth = 1" if last else f"depth > 0 and (depth - 1) % {2 * half} = {half}")
        grafts = roots.groupBy("tree").agg(F.first("above").alias("above"), *sums).select(
            F.explode(F.array("tree") if last else F.col("above")).alias("name"), "n_leaves", "saved_tokens")
        grafts = grafts.groupBy("name").agg(*sums).toDF("name", "leaves_below", "saved_below")
        totals = stored(totals.join(grafts, "name", "left").select(
            *places, (F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens")), "trie-totals")
        half *= 2
    return totals.select("name", "n_leaves", "saved_tokens")
