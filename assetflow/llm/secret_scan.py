"""Secrets in texts: known shapes, and literals assigned to names that sound secret.

Besides three fixed patterns, source code and configuration lines are read as
(name, value) pairs: ``name = "literal"``, ``name: literal``, ``"name" => 'literal'``,
``<name>literal</name>``, with escapes, three quotes and joined strings.
A value that is itself a name assigned before stands for that name's literal, so
``K = "…"`` and later ``password = K`` marks the literal where it is written. A
literal counts when the words of its target's name and its own look add up to a
score of 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import require_free

KINDS = ["assign", "access", "hex", "literal"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# name, operator, then three quotes, a quoted literal or a bare word
PAIR = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*+)["']?[ \t]*(?::=|=>|=(?!=)|:(?!/))[ \t]*"""
                  r"""(?:(\"{3}|'{3})|"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|([\w+/.=$-]+))""", re.A)
TRIPLE, BARE = 2, 5     # groups of PAIR
JOINED = re.compile(r"""\s*+(?:\+|\.{1,2}|&)\s*+(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')""")
# <add key="name" value="literal"/> and <name>literal</name>
ATTRIBUTES = re.compile(r"""\b(?:key|name)[ \t]*=[ \t]*["']([^"'<>\n]+)["']\s+value[ \t]*=[ \t]*["']([^"'<>\n]+)["']""", re.I)
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)>([^<>\s]++)</\1>")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# How strongly a word in a name speaks for a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.8,
             "credentials": 0.8, "token": 0.7, "apikey": 0.9, "key": 0.4, "auth": 0.4, "private": 0.4, "access": 0.3,
             "api": 0.3, "signing": 0.3, "encryption": 0.3}
PLACEHOLDER = re.compile(r"^(?:true|false|null|none|nil|yes|no|x+|\*+|\.+|example|changeme|your.*|<.*>|\$\{?.*|%.*%)$", re.I)
LEAST_SCORE = 1.0


def name_score(name: str) -> float:
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(NAME_PARTS.findall(name)))


def literal_score(value: str) -> float:
    """-1 for what can't be a secret; up to 0.6 for a long, varied literal."""
    if len(value) < 6 or " " in value or PLACEHOLDER.match(value):
        return -1.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return min(entropy / 10, 0.4) + 0.2 * mixed


def name_literal_pairs(text: str) -> Iterator[tuple[str, int, int, str, bool]]:
    """(name, start, end, value, whether it is a bare word) of all assignments, in order.

    A literal joined from several ("a" + "b") reaches from the first to the last.
    """
    at, unclosed = 0, set()
    while m := PAIR.search(text, at):
        kind, value = m.lastindex, m[m.lastindex]
        start, end = m.span(kind)
        at = m.end()
        if kind == TRIPLE:
            start, end = end, -1 if value in unclosed else text.find(value, end)
            if end < 0:
                unclosed.add(value)
                continue
            at, value = end + 3, text[start:end]
        elif kind != BARE:
            parts = [value]
            while more := JOINED.match(text, at):
                parts.append(more[more.lastindex])
                at = more.end()
                end = at - 1
            value = "".join(parts)
        if " " in value or "\n" in value:
            at = start                          # a quoted phrase may hold pairs itself
        yield m[1], start, end, value, kind == BARE
    if "<" in text:
        for pattern in (ATTRIBUTES, ELEMENT):
            for m in pattern.finditer(text):
                yield m[1], *m.span(2), m[2], False


def assigned_literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach the least score through any name they are assigned to."""
    if "=" not in text and ":" not in text and "</" not in text:
        return set()
    constants: dict[str, tuple[int, int, str]] = {}
    found = set()
    for name, start, end, value, bare in name_literal_pairs(text):
        literal = start, end, value
        if bare and value in constants:
            literal = constants[value]          # a name: go on to the literal it stands for
        constants[name] = literal
        if (score := name_score(name)) and score + literal_score(literal[2]) >= LEAST_SCORE:
            found.add(literal[:2])
    return found


def find(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans in order; kinds are numbers in ``KINDS``."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out + [(a, 3, b) for a, b in assigned_literals(text)])


def _finder() -> Column:
    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(text: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(t.as_py() or "")] for t in text],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
    return spans


def secret_spans(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add array column ``out``: kind, start and end (characters, end exclusive)
    of each secret in order of start. A null text has none; ``out`` must not be
    among the columns."""
    require_free(docs, out)
    return docs.withColumn(out, _finder()(F.col(text)))


def listed(spans: Column, *kinds: str) -> Column:
    """Spans as text, kind:start:end joined by commas; only ``kinds`` if given."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
