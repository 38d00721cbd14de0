"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message. Its fields are read straight from the wire
format, and the normaliser, the marker for spaces, the pieces with their scores
and the byte fallback are rebuilt as a ``tokenizers`` pipeline, whose
``encode_batch`` works on several threads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assetflow.llm.tables import lists, require_free
from assetflow.llm.words import slices

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6   # piece types
JOINED = 64             # words encoded as one string
SLICE_BYTES = 1 << 20   # text encoded at a time


def fields(message: bytes) -> Iterator[tuple[int, object]]:
    """(number, value) of each field of a protobuf message: int, float or bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield number, struct.unpack_from("<d" if kind == 1 else "<f", message, at)[0]
            at += size
        elif kind == 2:
            size = varint()
            yield number, message[at:at + size]
            at += size
        else:
            raise ValueError(f"not a SentencePiece model: field {number} of wire type {kind}")


@dataclass
class Model:
    """What a model file says. Field numbers are those of the public message format."""
    pieces: list[tuple[str, float, int]]    # text, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    escape_spaces: bool

    @classmethod
    def parse(cls, message: bytes) -> Model:
        pieces, trainer, normaliser = [], {}, {}
        for number, value in fields(message):
            if number == 1:
                own = dict(fields(value))
                pieces.append((own[1].decode(), own.get(2, 0.0), own.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normaliser = dict(fields(value))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                   bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)), bool(normaliser.get(5, 1)))


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, … (count[0] numbers), start[1], …"""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


class Codec:
    """Encodes and decodes whole string columns with a model.

    No piece reaches from one word into the next, so each distinct word of a
    batch is encoded once, and texts are put together from those.
    """

    def __init__(self, message: bytes):
        self.model = model = Model.parse(message)
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p, _, _ in model.pieces)
        self.joinable = self.by_word and model.byte_fallback
        self.length = np.array([1 if kind == BYTE else len(p.encode()) for p, _, kind in model.pieces])
        self.tokenizer = _tokenizer(model)
        self.bytes = pa.array([bytes([int(p[1:-1], 16)]) if kind == BYTE else b" \xe2\x81\x87 " if kind == UNKNOWN else
                               b"" if kind == CONTROL else p.replace(SPACE, " ").encode()
                               for p, _, kind in model.pieces], pa.large_binary())

    def normalise(self, texts: list[str]) -> pa.Array:
        model, out = self.model, texts
        if self.tokenizer.normalizer:
            out = [self.tokenizer.normalizer.normalize_str(t) for t in out]
        before = SPACE if model.dummy_prefix else ""
        out = [before + t.replace(" ", SPACE) if model.escape_spaces else before + t if t else "" for t in out]
        return pa.array(["" if t == before else t for t in out], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        column = self.normalise(texts)
        offsets = np.frombuffer(column.buffers()[1], np.int64)[:len(texts) + 1]
        cut = np.zeros(offsets[-1] + 1, bool)
        cut[offsets] = True
        if self.by_word:
            cut[self._words(column)] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), column.buffers()[2]])
        words = words.dictionary_encode()
        flat, size = self._encode(words.dictionary)
        word = np.asarray(words.indices)
        count = size[word]
        at = _ranges((np.cumsum(size) - size)[word], count)
        before = np.append(0, np.cumsum(count))
        return flat[at], np.diff(before[np.searchsorted(cuts, offsets)])

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, end to end, and how many each has."""
        texts = words.to_pylist()
        apart = [i for i, t in enumerate(texts) if not self.joinable or not t.startswith(SPACE) or t.endswith(SPACE)]
        alone = set(apart)
        joined = [i for i in range(len(texts)) if i not in alone] if alone else range(len(texts))
        runs = ["".join([texts[i] for i in joined[k:k + JOINED]]) for k in range(0, len(joined), JOINED)]
        found = [np.array(e.ids, np.int32) for e in
                 self.tokenizer.encode_batch_fast(runs + [texts[i] for i in apart], add_special_tokens=False)]
        # Pieces end where words do, so adding up their lengths shows which word each is in.
        ids = np.concatenate([np.zeros(0, np.int32), *found[:len(runs)]])
        length = np.asarray(pc.binary_length(words))[np.asarray(joined, np.int64)]
        count = np.diff(np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(length), "right"), prepend=0)
        order = np.argsort(np.concatenate([np.asarray(joined, np.int64), np.array(apart, np.int64)]), kind="stable")
        sizes = np.concatenate([count, np.array([len(f) for f in found[len(runs):]], np.int64)])
        flat, starts = np.concatenate([ids, *found[len(runs):]]), np.cumsum(sizes) - sizes
        if apart:
            flat = flat[_ranges(starts[order], sizes[order])]
        return flat, sizes[order]

    @staticmethod
    def _words(column: pa.Array) -> np.ndarray:
        """Where words start: at each space marker that doesn't follow another."""
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = np.flatnonzero(raw[:-2] == 0xE2) if len(raw) > 2 else np.zeros(0, np.int64)
        at = at[(raw[at + 1] == 0x96) & (raw[at + 2] == 0x81)]
        return at[np.diff(at, prepend=-9) != 3]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of id lists laid end to end."""
        parts = self.bytes.take(pa.array(ids))
        ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(ids) + 1][np.append(0, np.cumsum(counts))]
        raw = parts.buffers()[2].to_pybytes() if len(ids) else b""
        skip = self.model.dummy_prefix
        return [raw[a + (skip and raw[a:a + 1] == b" "):b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def _tokenizer(model: Model):
    """The model as a ``tokenizers.Tokenizer``."""
    from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        usable = {p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[piece], ids[piece[:k]], piece[:k], piece[k:]) for piece, score, kind in model.pieces
                  if kind == NORMAL for k in range(1, len(piece)) if piece[:k] in usable and piece[k:] in usable]
        core = models.BPE(ids, [m[-2:] for m in sorted(merges)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if steps:
        out.normalizer = normalizers.Sequence(steps)
    user = [AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if user:
        out.add_tokens(user)
    return out


def _encoder(codec) -> Column:
    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(text: pa.Array) -> pa.Array:
        own, parts = _codec(codec.value), [(np.zeros(0, np.int32), np.zeros(0, np.int64), [])]
        for first, _, offsets in slices(text, SLICE_BYTES):
            texts = text.slice(first, len(offsets) - 1).fill_null("").to_pylist()
            ids, count = own.encode(texts)
            parts.append((ids, count, [a == b for a, b in zip(own.decode(ids, count), texts)]))
        ids, count, same = zip(*parts)
        return pa.StructArray.from_arrays([lists(np.concatenate(ids), np.concatenate(count), pa.int32()),
                                           pa.array([x for part in same for x in part], pa.bool_())],
                                          names=["ids", "round_trip"])
    return encode


_CODECS: dict[int, Codec] = {}      # of this worker, by the length and content of the model


def _codec(message: bytes) -> Codec:
    if hash(message) not in _CODECS:
        _CODECS[hash(message)] = Codec(message)
    return _CODECS[hash(message)]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add struct column ``out``: the token ``ids`` of each text, without start
    and end marks, and ``round_trip``, whether decoding them gives the text back
    to the letter (not so where the model's normaliser changes it).

    A null or empty text has no ids. ``model_file`` is read once, by the driver;
    ``out`` must not be among the columns.
    """
    require_free(docs, out)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.withColumn(out, _encoder(model)(F.col(text)))


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text of each id list as column ``out``. A null list gives an empty text."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        count = np.asarray(pc.fill_null(pc.list_value_length(ids), 0), np.int64)
        return pa.array(_codec(model.value).decode(np.asarray(ids.flatten(), np.int32), count), pa.string())

    require_free(docs, out)
    return docs.withColumn(out, decode(F.col(ids)))
