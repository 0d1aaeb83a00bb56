"""SentencePiece models run by the tokenizers library.

The model file is read as it is, a protocol buffer: its pieces with their scores and kinds, and
its normaliser settings. From them a tokenizers pipeline is rebuilt that gives the same ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from trackspark.sources.workers import ship_package

#: The marker that stands for a space.
SPACE = "▁"
#: Kinds of pieces, and kinds of models, as the file numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Bytes of text encoded at a time.
BATCH_BYTES = 2 << 20


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a message's fields; fixed-width values stay bytes."""
    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


@dataclass
class Model:
    """What a model file says, as far as encoding and decoding need it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    collapse_spaces: bool = True
    escape_spaces: bool = True


def parse(data: bytes) -> Model:
    """Reads the model file's pieces, trainer settings and normaliser settings."""
    m = Model()
    for number, value in _fields(data):
        if number == 1:
            p = dict(_fields(value))
            m.pieces.append((p.get(1, b"").decode(), struct.unpack("<f", p.get(2, bytes(4)))[0], p.get(3, NORMAL)))
        elif number == 2:
            t = dict(_fields(value))
            m.kind, m.byte_fallback = t.get(3, UNIGRAM), bool(t.get(35, 0))
        elif number == 3:
            n = dict(_fields(value))
            m.charsmap = n.get(2, b"")
            m.dummy_prefix, m.collapse_spaces, m.escape_spaces = (bool(n.get(k, 1)) for k in (3, 4, 5))
    return m


def _merges(m: Model) -> list[tuple[str, str]]:
    """Every pair of pieces that makes a piece, the best-scored piece first."""
    rank = {p: -s for p, s, kind in m.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = [(rank[p], p[:i], p[i:]) for p in rank for i in range(1, len(p)) if p[:i] in rank and p[i:] in rank]
    return [(a, b) for _, a, b in sorted(found, key=lambda x: x[0])]


def build(m: Model) -> Tokenizer:
    """A tokenizers pipeline that encodes and decodes as the model file says."""
    ids = {p: i for i, (p, _, _) in enumerate(m.pieces)}
    unknown = next((i for i, p in enumerate(m.pieces) if p[2] == UNKNOWN), 0)
    if m.kind == BPE:
        t = Tokenizer(models.BPE(ids, _merges(m), unk_token=m.pieces[unknown][0], fuse_unk=True, byte_fallback=m.byte_fallback))
    elif m.kind == UNIGRAM:
        t = Tokenizer(models.Unigram([(p, s) for p, s, _ in m.pieces], unknown, m.byte_fallback))
    else:
        raise ValueError(f"model kind {m.kind} is not supported; only unigram and BPE are")
    steps = [normalizers.Precompiled(m.charsmap)] if m.charsmap else []
    if m.collapse_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    mark = SPACE if m.escape_spaces else " "
    if m.dummy_prefix:
        steps.append(normalizers.Prepend(mark))
    if m.escape_spaces:
        steps.append(normalizers.Replace(" ", SPACE))
    t.normalizer = normalizers.Sequence(steps)
    own = [AddedToken(p, normalized=False) for p, _, kind in m.pieces if kind == USER_DEFINED]
    t.add_tokens(own)
    return t


class Codec:
    """Encodes and decodes batches of texts, on several threads where the library may use them."""

    def __init__(self, data: bytes) -> None:
        m = parse(data)
        self.tokenizer, self.library = build(m), SentencePieceProcessor(model_proto=data)
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else " \u2047 ".encode() if kind == UNKNOWN else
                      b"" if kind == CONTROL else p.replace(SPACE, " ").encode() for p, _, kind in m.pieces]
        self.lead = int(m.dummy_prefix)
        # Where normalising is only marking spaces, a plain replacement does it faster.
        self.plain = m.dummy_prefix and m.escape_spaces and not m.charsmap and not m.collapse_spaces
        if self.plain:
            self.tokenizer.normalizer = None

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.plain:
            texts = [SPACE + t.replace(" ", SPACE) if t else t for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Texts of ids: the pieces' bytes in a row, without the space put before the text."""
        texts = (b"".join(map(self.bytes.__getitem__, i)) for i in ids)
        return [(t[1:] if self.lead and t[:1] == b" " else t).decode("utf-8", "replace") for t in texts]


@lru_cache(maxsize=4)
def load(data: bytes) -> Codec:
    """The codec of a model file, built once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    return Codec(data)


def default_model() -> str:
    """The SentencePiece model in the folder that the variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The columns of ``docs`` with ``token_ids``, ``n_tokens``, ``round_trip`` and ``parity``.

    ``round_trip`` tells whether decoding gives the text back: a text that holds the space marker
    itself, or spaces the model collapses, may not. ``parity`` tells whether the SentencePiece
    library gives the same ids. Null and empty texts have no tokens. Columns of ``docs`` with the
    names of results are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path or default_model(), "rb") as f:
        data = spark.sparkContext.broadcast(f.read())
    found = ("token_ids", "n_tokens", "round_trip", "parity")
    rows = docs.drop(*found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(data.value)
        for b in batches:
            at = 0
            size = pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False).cumsum()
            while at < b.num_rows:
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BATCH_BYTES)))
                part = b.slice(at, end - at)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = codec.encode(texts)
                same = [a == c for a, c in zip(ids, codec.library.encode(texts))]
                back = [a == c for a, c in zip(texts, codec.decode(ids))]
                cols = [pa.array(ids, pa.list_(pa.int32())), pa.array([len(i) for i in ids], pa.int64()), pa.array(back), pa.array(same)]
                yield pa.RecordBatch.from_arrays([*part.columns, *cols], [*part.schema.names, *found])
                at = end

    schema = T.StructType([*rows.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("round_trip", T.BooleanType()),
                           T.StructField("parity", T.BooleanType())])
    return rows.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id`` and ``token_ids``; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(model_path or default_model(), "rb") as f:
        data = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = load(data.value).decode([i or [] for i in b.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
