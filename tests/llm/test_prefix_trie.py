"""The trie of conversation beginnings against one built turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

from assetflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, Depth string"


def trie_of(conversations):
    """The expected rows, from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def found(spark, rows, ids=None):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in prefix_trie(table, ids).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_shared_beginnings_of_all_lengths(spark):
    rnd = random.Random(5)
    # Made-up chat turns from a small stock, so that many beginnings agree.
    stock = [(role, text) for role in ("user", "assistant") for text in ("yes", "no and\tno", "")]
    conversations = {c: [rnd.choice(stock[:2 if n < 6 else 6]) for n in range(rnd.choice([1, 2, 3, 7, 8, 9, 21]))]
                     for c in range(-700, 700, 7)}
    conversations |= {c: conversations[-700] for c in range(5000, 7000)}
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rnd.shuffle(rows)
    assert found(spark, rows) == trie_of(conversations)


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [(1, None, None, "a"), (1, 0, "u", None), (2, 3, "", "a"), (2, 4, "u", ""), (2, 4, "u", ""), (None, 1, "u", "a")]
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    assert found(spark, rows, ids.where("conv_id = 9 or conv_id is null")) == trie_of(
        {1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")], 9: []})
    assert found(spark, []) == set()
    assert found(spark, [], ids.where("conv_id = 9")) == trie_of({9: []})


def test_role_and_text_are_told_apart(spark):
    assert len(found(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc")])) == 3


def test_a_very_long_text_and_a_very_long_conversation(spark):
    long = {1: [("u", "word " * 200_000)], 2: [("u", "word " * 200_000), ("a", "x")], 3: [("u", str(n % 3)) for n in range(700)]}
    assert found(spark, [(c, n, *t) for c, turns in long.items() for n, t in enumerate(turns)]) == trie_of(long)
