"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the word suffixes of a few MB of training text (a shard) and
binary-searches every suffix of every benchmark item in it, word by word. That
gives the longest verbatim match of each item suffix and all its places. A
document word is hit if it lies in a match of at least ``window`` words, or in
a whole item that is shorter than that.

The benchmark is the stated query set. It is broadcast in blocks whose size in
bytes is bounded; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import free_name, lists, require_free, stored
from assetflow.llm.words import Words, batch_words

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

MATCH = "n_words long, n_hit long, longest long, spans array<long>, items array<string>"


class SuffixArray:
    """Sorted suffixes of a sequence of word ids, in which 0 ends a match.
    Suffixes are in order of their first ``depth`` words or those before a 0."""

    def __init__(self, ids: np.ndarray, depth: int):
        n = len(ids)
        at = np.flatnonzero(ids)
        self.ids = np.append(ids, 0)
        bits = max(1, int(ids.max(initial=0)).bit_length())
        packed = min(63 // bits, depth) or 1
        key = np.zeros(n, np.int64)
        for j in range(packed):         # the first words of each suffix in one number
            key <<= bits
            key[:max(n - j, 0)] += ids[j:]
        order = np.argsort(key[at], kind="stable")
        self.order = at[order]
        sorted_key = key[self.order]
        new = np.ones(len(at), bool)
        new[1:] = sorted_key[1:] != sorted_key[:-1]
        rank = np.zeros(n + 1, np.int64)
        rank[self.order] = group = np.maximum.accumulate(np.where(new, np.arange(1, len(at) + 1), 0))
        goes_on = (sorted_key & ((1 << bits) - 1)) != 0
        done = packed
        while done < depth:             # double the sorted depth where suffixes still tie
            tied = np.zeros(len(at), bool)
            tied[1:] = ~new[1:]
            tied[:-1] |= ~new[1:]
            slots = np.flatnonzero(tied & goes_on)
            if not len(slots):
                break
            pos = self.order[slots]
            after = rank[np.minimum(pos + done, n)]
            by = np.lexsort((after, group[slots]))
            pos, after = pos[by], after[by]
            self.order[slots] = pos
            new[slots[1:]] = (group[slots[1:]] != group[slots[:-1]]) | (after[1:] != after[:-1])
            goes_on[slots] = after != 0
            group = np.maximum.accumulate(np.where(new, np.arange(1, len(at) + 1), 0))
            rank[pos] = group[slots]
            done *= 2

    def narrow(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the suffixes low to high, which share ``depth`` words, those whose next is ``word``."""
        return self._bound(low, high, depth, word), self._bound(low, high, depth, word + 1)

    def _bound(self, low, high, depth, word):
        low, high = low.copy(), high.copy()
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            open_ = low < high
            at = np.minimum(self.order[np.minimum(mid, len(self.order) - 1)] + depth, len(self.ids) - 1)
            less = open_ & (self.ids[at] < word)
            low = np.where(less, mid + 1, low)
            high = np.where(open_ & ~less, mid, high)
        return low


@dataclass
class Items:
    """A block of benchmark items: every suffix of every item, to search for."""
    names: list[str]
    vocabulary: np.ndarray      # sorted word hashes; a word's id is its place here + 1
    ids: np.ndarray             # the items' words, each item closed by a 0
    start: np.ndarray           # where each suffix starts in ids
    item: np.ndarray            # index of its item in names
    need: np.ndarray            # words that a match must have
    depth: int                  # words of the longest item

    @classmethod
    def of(cls, names: list[str], texts: list[str], window: int) -> Items:
        parts = list(batch_words(pa.array(texts, pa.large_string())))
        hashes = np.concatenate([p.hash for p in parts] or [np.zeros(0, np.uint64)])
        item = np.concatenate([p.text + p.first for p in parts] or [np.zeros(0, np.int64)])
        count = np.bincount(item, minlength=len(texts))
        vocabulary = np.unique(hashes)
        ids = np.zeros(len(hashes) + len(texts), np.int64)
        start = np.arange(len(hashes)) + item
        ids[start] = np.searchsorted(vocabulary, hashes) + 1
        need = np.minimum(window, count)[item]
        left = (np.cumsum(count)[item] - np.arange(len(hashes)))
        whole = left >= need
        return cls(names, vocabulary, ids, start[whole], item[whole], need[whole], int(count.max(initial=0)))


def _search(w: Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest match from each word of a shard (0: none of the needed length),
    and the (text, item) pairs that share a window."""
    match = np.zeros(len(w.hash), np.int64)
    if not len(w.hash) or not len(items.start):
        return match, *np.zeros((2, 0), np.int64)
    slot = np.minimum(np.searchsorted(items.vocabulary, w.hash), len(items.vocabulary) - 1)
    known = np.where(items.vocabulary[slot] == w.hash, slot + 1, 0)
    if not known.any():
        return match, *np.zeros((2, 0), np.int64)
    ids = np.zeros(len(known) + w.n_texts, np.int64)        # a 0 after each text: no match runs on
    place = np.arange(len(known)) + w.text
    ids[place] = known
    word_at = np.zeros(len(ids), np.int64)
    word_at[place] = np.arange(len(known))
    array = SuffixArray(ids, items.depth)
    query = np.arange(len(items.start))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(array.order))
    pairs, depth = [np.zeros((2, 0), np.int64)], 0
    while len(query):
        word = items.ids[items.start[query] + depth]
        low, high = array.narrow(low, high, depth, word)
        on = (high > low) & (word > 0)
        query, low, high = query[on], low[on], high[on]
        depth += 1
        full = items.need[query] <= depth
        if full.any():
            size = (high - low)[full]
            rows = np.repeat(low[full] - np.cumsum(size) + size, size) + np.arange(size.sum())
            found = word_at[array.order[rows]]
            match[found] = depth
            first = np.repeat(items.need[query[full]] == depth, size)
            both = np.stack([w.text[found[first]], np.repeat(items.item[query[full]], size)[first]])
            pairs.append(np.unique(both, axis=1))
    return match, *np.unique(np.concatenate(pairs, axis=1), axis=1)


def _spans(w: Words, match: np.ndarray, earlier: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merged spans of hit words: (text, first, end) with the words hit in each text."""
    n = len(match)
    edge = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(match)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + match[at], -1)
    for i in range(w.n_texts):
        if spans := earlier[w.first + i]:
            np.add.at(edge, w.bounds[i] + np.array(spans[::2]), 1)
            np.add.at(edge, w.bounds[i] + np.array(spans[1::2]), -1)
    hit = np.cumsum(edge[:-1]) > 0
    turn = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
    cut = np.zeros(n + 1, bool)
    cut[w.bounds] = True                                    # a span ends with its text
    begin = np.flatnonzero((turn == 1) | (np.append(hit, False) & cut))
    end = np.flatnonzero((turn == -1) | (np.insert(hit, 0, False) & cut))
    return w.text[begin] if len(begin) else begin, begin, end, np.bincount(w.text[hit], minlength=w.n_texts)


def _matcher(items, window: int) -> Column:
    @F.arrow_udf(MATCH)
    def match(text: pa.Array, earlier: pa.Array) -> pa.Array:
        block = Items(**items.value)
        was = earlier.to_pylist()
        old = [(x or {}).get("spans") or [] for x in was]
        words, hit, longest, spans, counts, named = [], [], [], [], [], []
        for w in batch_words(text, SHARD_BYTES):
            found, doc, item = _search(w, block)
            owner, begin, end, hits = _spans(w, found, old)
            words.append(np.diff(w.bounds))
            hit.append(hits)
            most = np.zeros(w.n_texts, np.int64)
            np.maximum.at(most, w.text, found)
            longest.append(most)
            base = w.bounds[owner]
            spans.append(np.stack([begin - base, end - base], 1).ravel())
            counts.append(2 * np.bincount(owner, minlength=w.n_texts))
            own = [set() for _ in range(w.n_texts)]
            for d, i in zip(doc.tolist(), item.tolist()):
                own[d].add(block.names[i])
            named += own
        join = lambda parts: np.concatenate(parts or [np.zeros(0, np.int64)]).astype(np.int64)
        before = [(x or {}).get("longest") or 0 for x in was]
        return pa.StructArray.from_arrays([
            pa.array(join(words)), pa.array(join(hit)),
            pa.array(np.maximum(join(longest), np.array(before, np.int64))),
            lists(join(spans), join(counts), pa.int64()),
            pa.array([sorted(x | set((y or {}).get("items") or [])) for x, y in zip(named, was)], pa.list_(pa.string())),
        ], names=["n_words", "n_hit", "longest", "spans", "items"])
    return match


def matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
            item_text: str = "text", out: str = "match", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add struct column ``out``: the document's words, those hit, its longest
    verbatim match, the hit spans (word numbers: first, end, first, end, …) and
    the ids of the items found, as strings in order.

    A null or empty text has no words and no hits. Items without an id or
    without words take no part. Repeated rows are judged one by one, and other
    columns stay as they are; ``out`` must not be among them.
    """
    spark = docs.sparkSession
    require_free(docs, out)
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.withColumn(out, F.lit(None).cast(f"struct<{MATCH.replace(' ', ':').replace(',:', ',')}>"))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == b).toArrow()
        block = spark.sparkContext.broadcast(vars(Items.of(*(rows[c].to_pylist() for c in ("name", "text")), window)))
        docs = docs.withColumn(out, _matcher(block, window)(F.col(text), F.col(out)))
        if b + 1 < blocks:
            docs = stored(docs, "benchmark-matches")
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, **columns) -> DataFrame:
    """Remove every document that holds a benchmark window."""
    out = free_name(docs, "match")
    found = matches(docs, benchmark, window, out=out, **columns)
    return found.where(F.col(out)["n_hit"] == 0).drop(out)
