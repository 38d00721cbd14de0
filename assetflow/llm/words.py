"""Words and their hashes, computed for whole Arrow batches of texts at once.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z
count as a-z. Every such character is made of word bytes only in UTF-8, so
words are found on the bytes. A word's hash is a polynomial over its bytes
modulo 2**64, read off running sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_POWERS: dict[int, np.ndarray] = {}     # of the base (1) and of its inverse (-1), as far as needed yet


def _power(sign: int, n: int) -> np.ndarray:
    if sign not in _POWERS or len(_POWERS[sign]) < n:
        _POWERS[sign] = _powers(pow(_BASE, sign, 1 << 64), max(n, 1 << 16))
    return _POWERS[sign][:n]


@dataclass
class Words:
    """The words of texts ``first`` to ``first + n_texts`` of a batch, in order."""
    first: int
    n_texts: int
    text: np.ndarray        # which text, from 0, each word is in
    bounds: np.ndarray      # words of text i: bounds[i] to bounds[i + 1]
    start: np.ndarray       # byte offsets in the text
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``most_bytes`` (a longer
    text stands alone): first row, the bytes, and each text's offsets in them.
    Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(off, off[i] + most_bytes, "right")) - 1)
        j = min(j, len(column), i + 60_000)
        yield i, raw[off[i]:off[j]], off[i:j + 1] - off[i]
        i = j


def words_of(first: int, raw: np.ndarray, off: np.ndarray) -> Words:
    """Find and hash the words of one slice."""
    is_word = _IS_WORD[raw]
    edge = np.empty(len(raw) + 1, bool)     # a word may start at i: nothing before it in its text
    edge[0] = edge[-1] = True
    np.logical_not(is_word[:-1], out=edge[1:-1])
    edge[off] = True
    start = np.flatnonzero(is_word & edge[:-1])
    np.logical_not(is_word[1:], out=edge[1:-1])
    edge[off] = True
    end = np.flatnonzero(is_word & edge[1:]) + 1
    bounds = np.searchsorted(start, off)
    text = np.repeat(np.arange(len(off) - 1), np.diff(bounds))
    return Words(first, len(off) - 1, text, bounds, start - off[text], end - off[text], _hash(raw, start, end))


def _hash(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + (1 << 16), "right")))
        lo, hi = start[i], end[j - 1]
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[raw[lo:hi]] * _power(1, hi - lo), out=sums[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * _power(-1, hi - lo)[s]
        i = j
    return mix(out)


def batch_words(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, slice by slice."""
    for part in slices(column, most_bytes):
        yield words_of(*part)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each word on (the last n - 1 words
    have none). The caller drops those that cross from one text into the next."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for j, p in enumerate(_power(1, n + 1)[1:]):
        out += hashes[j:len(hashes) - n + 1 + j] * p
    return mix(out)


def shingles(w: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``n`` words; a text of fewer words, but not
    none, has one shingle of all its words."""
    count = np.diff(w.bounds)
    grams = ngram_hashes(w.hash, n)
    inside = w.text[:len(grams)] == w.text[n - 1:] if len(grams) else np.zeros(0, bool)
    text, out = w.text[:len(grams)][inside], grams[inside]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        whole = np.array([_fold(w.hash[w.bounds[i]:w.bounds[i + 1]]) for i in short], np.uint64)
        text, out = np.concatenate([text, short]), np.concatenate([out, whole])
    return text, out


def _fold(hashes: np.ndarray) -> int:
    return int(mix((hashes * _power(1, len(hashes) + 1)[1:]).sum(dtype=np.uint64, keepdims=True))[0])
