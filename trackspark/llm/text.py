"""Reading document text as bytes, and splitting it into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The words of a text as an array; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), between), lambda w: w != "")


def text_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the UTF-8 text (null: empty)."""
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def is_fold(key: str, folds: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of the key as text, modulo ``folds``, is 0."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, limits: dict[int, int],
                   folds: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels to learn from, outside the held-out fold.

    ``limits`` says how many documents of each value of ``column`` are taken at most; a hash of
    ``doc_id`` chooses them. Rows without a label or ``doc_id`` are left out, and a repeated
    ``doc_id`` gives one text.
    """
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.max(column).alias("_label")).where(~is_fold("doc_id", folds))
    drawn = [known.where(F.col("_label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for v, n in limits.items()]
    ids = reduce(DataFrame.union, drawn)
    one_each = text_bytes(docs).join(F.broadcast(ids), "doc_id").groupBy("doc_id", "_label").agg(F.min("text").alias("text"))
    rows = sorted(one_each.collect(), key=lambda r: r["doc_id"])
    return [bytes(r["text"]) for r in rows], [int(r["_label"]) for r in rows]


_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes hashed at a time; only a longer word makes a block longer.
HASH_BYTES = 1 << 18


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that their low and high bits can index tables."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit fingerprints of the words of ``text``, A-Z lower-cased, in order.

    A polynomial over random byte values, summed once over the text: a word's value is the
    difference of two running sums, shifted to position 0. The text is cut at white space into
    blocks, so memory follows the block and not the text.
    """
    text, out, at, size = text.lower(), [], 0, HASH_BYTES
    while at < len(text):
        raw = np.frombuffer(text, np.uint8, min(size, len(text) - at), at)
        space = _SPACE[raw]
        if at + len(raw) < len(text):
            end = len(raw) - int(np.argmax(space[::-1])) if space.any() else 0
            if not end:
                size *= 2
                continue
            raw, space = raw[:end], space[:end]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _powers(size, _BASE)[:len(raw)], dtype=np.uint64)])
        edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
        start, end = edge[::2], edge[1::2]
        out.append(mix((sums[end] - sums[start]) * _powers(size, pow(_BASE, -1, 2**64))[start]))
        at, size = at + len(raw), HASH_BYTES
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def table(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def slices_by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the binary ``column`` of each holds at most ``size`` bytes, or one row."""
    for b in batches:
        ends = pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
        at = 0
        while at < b.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield b.slice(at, end - at)
            at = end


def filter_texts(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` says yes to, unchanged and in place: nothing is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text"):
            yield part.filter(pa.array(keep(pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
