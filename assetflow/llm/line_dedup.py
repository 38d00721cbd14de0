"""Runs of lines that repeat across or within documents.

A run is a number of neighbouring lines, or fewer that have over 50 words
together. The line of each run with the smallest hash is a fingerprint
(winnowing), so two copies of a run always have one in common.
Fingerprints that occur more than once are joined back to their positions. From
there matches are extended both ways: every run that holds such a position is
looked up, and the first document with it keeps it. Later copies are deleted,
as far before and after the fingerprint as runs go on repeating.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import free_name, lists, require_free, split_by_ids, stored
from assetflow.llm.words import mix

RUN_LINES = 3
WHITE_SPACE = " \t\r\v\f"      # around a line; it doesn't count
RUN_CHARS = 40      # a run with fewer characters is too common to count as a copy
LONG_WORDS = 50     # fewer lines are a run too if they have more words than this


def _lines(text: Column) -> Column:
    """(hash, characters, words) of a text's lines that aren't blank, white space around them left out."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE))), lambda x: x != "")
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("chars"),
                                                 F.size(F.split(x, r"\s+")).alias("words")))


def _runs(lines: pa.Array, run: int):
    """For each text with lines and each number of lines in a run: the text's row,
    line hashes and characters, that number, and the lines at which such runs start."""
    off = np.asarray(lines.offsets)
    hashes, chars, words = (np.asarray(lines.values.field(k)) for k in ("hash", "chars", "words"))
    for i in np.flatnonzero(np.diff(off)):
        part = slice(off[i], off[i + 1])
        most, total = min(run, off[i + 1] - off[i]), np.append(0, np.cumsum(words[part]))
        for k in range(1, most + 1):
            if k == most or (total[k:] - total[:-k]).max() > LONG_WORDS:
                yield i, hashes[part], chars[part], k, np.flatnonzero((total[k:] - total[:-k] > LONG_WORDS) | (k == most))


def _fingerprints(run: int) -> Column:
    @F.arrow_udf("array<int>")
    def pick(lines: pa.Array) -> pa.Array:
        picked, counts = [np.zeros(0, np.int32)], np.zeros(len(lines), np.int64)
        for i, hashes, _, k, start in _runs(lines, run):
            windows = np.lib.stride_tricks.sliding_window_view(hashes, k)[start]
            at = np.unique(windows.argmin(1) + start)
            picked.append(at)
            counts[i] += len(at)
        return lists(np.concatenate(picked).astype(np.int32), counts, pa.int32())
    return pick


def _runs_around(run: int, least_chars: int) -> Column:
    @F.arrow_udf("array<struct<start:int,lines:int,hash:long>>")
    def around(lines: pa.Array, seeds: pa.Array) -> pa.Array:
        seeds, start, size, key = seeds.to_pylist(), [], [], []
        counts = np.zeros(len(lines), np.int64)
        for i, hashes, chars, k, window in _runs(lines, run):
            seed = np.zeros(len(hashes) + 1, np.int64)
            seed[np.array(seeds[i]) + 1] = 1
            total = lambda x: np.cumsum(x)[window + k] - np.cumsum(x)[window]
            at = window[(total(seed) > 0) & (total(np.append(0, chars)) >= least_chars)]
            h = np.full(len(at), k, np.uint64)
            for j in range(k):
                h = mix(h * np.uint64(31) + hashes[at + j].view(np.uint64))
            start.append(at)
            size.append(np.full(len(at), k))
            key.append(h.view(np.int64))
            counts[i] += len(at)
        join = lambda parts, kind: pa.array(np.concatenate([np.zeros(0, kind), *parts]).astype(kind))
        rows = pa.StructArray.from_arrays([join(start, np.int32), join(size, np.int32), join(key, np.int64)],
                                          names=["start", "lines", "hash"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), rows)
    return around


def repeated_lines(docs: DataFrame, run: int = RUN_LINES, least_chars: int = RUN_CHARS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, cut): the numbers of the lines to delete from each document that has any.

    Only lines that aren't blank count. A text of fewer lines than ``run`` is one
    run, equal only to other whole texts unless it has over 50 words. The first copy, by document id and
    line, stays; a run that overlaps the copy that stays loses only the lines
    beyond it. Rows that share an id count as one document.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    lines = stored(docs.select("doc", _lines(F.col("text")).alias("lines")), "lines")
    marks = (lines.withColumn("at", F.explode(_fingerprints(run)("lines")))
             .select("doc", "at", F.col("lines")[F.col("at")]["hash"].alias("mark")).distinct())
    repeated = stored(marks.groupBy("mark").count().where("count > 1").select("mark"), "repeated-fingerprints")
    seeds = stored(marks.join(repeated, "mark", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("seeds")), "seeds")
    runs = stored(split_by_ids(lines, "doc", seeds)[0].join(seeds, "doc")
                  .select("doc", F.explode(_runs_around(run, least_chars)("lines", "seeds")).alias("r"))
                  .select("doc", "r.*").distinct(), "runs")
    first = stored(runs.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-runs")
    own = F.when(F.col("doc") == F.col("first.doc"), F.col("first.start") + F.col("lines")).otherwise(0)
    later = (runs.join(first, "hash").where("struct(doc, start) != first")
             .select("doc", F.greatest("start", own).alias("from"), (F.col("start") + F.col("lines") - 1).alias("to"))
             .where("from <= to"))
    return later.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("from", "to")))).alias("cut"))


def dedup_lines(docs: DataFrame, run: int = RUN_LINES, least_chars: int = RUN_CHARS, doc_id: str = "doc_id",
                text: str = "text", removed: str | None = None) -> DataFrame:
    """The documents with later copies of repeated line runs deleted from ``text``.

    All rows and columns stay; a document that was a copy throughout has an
    empty text. Blank lines stay, and so do null texts and rows without an id.
    ``removed`` names a column to add with the number of lines deleted.
    """
    if removed:
        require_free(docs, removed)
    cut = free_name(docs, "cut")
    found = repeated_lines(docs, run, least_chars, doc_id, text).toDF(doc_id, cut)
    found = stored(found, "repeated-lines")
    touched, others = split_by_ids(docs, doc_id, found)
    start = F.struct(F.lit(0).alias("n"), F.array().cast("array<string>").alias("kept"))

    def step(state: Column, line: Column) -> Column:
        counts = F.trim(line, F.lit(WHITE_SPACE)) != ""
        gone = counts & F.array_contains(cut, state["n"])
        return F.struct((state["n"] + counts.cast("int")).alias("n"),
                        F.when(gone, state["kept"]).otherwise(F.concat(state["kept"], F.array(line))).alias("kept"))

    kept = F.aggregate(F.split(text, "\n"), start, step, lambda s: F.array_join(s["kept"], "\n"))
    columns = {text: F.when(F.col(cut).isNotNull(), kept).otherwise(F.col(text))}
    if removed:
        columns[removed] = F.coalesce(F.size(cut), F.lit(0))
        others = others.withColumn(removed, F.lit(0))
    return touched.join(found, doc_id, "left").withColumns(columns).select(others.columns).unionByName(others)
