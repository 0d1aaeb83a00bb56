"""Text scoring by a bigram language model kept in a log-frequency Bloom filter.

The filter holds no counts but levels: an n-gram is in it once for every power of ``STEP`` that its
count reaches, so asking for level 1, 2, ... until one is missing gives the count, rounded to a
power. Chances are worked out from the whole counts that a level covers, so that those of all next
words add up to at most 1. It holds every word and bigram of the training texts and grows with them. Grams are dealt into
buckets by hash, and each bucket has its own part of the filter. Tasks hold at most ``FILTER_BYTES``
of it at a time: a larger filter is asked one run of buckets after the other.

Beside the model, every text gets an exact unigram score as a base line. Counts of words with at
least ``COMMON_SHARE`` of all tokens are broadcast (again at most one over that share); only rarer
words, which no text can pile up, are joined by shuffling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text import is_fold, mix, text_bytes, word_hashes
from trackspark.session import job_dir, shared_dir
from trackspark.sources.workers import ship_package

COMMON_SHARE = 1e-6
#: Growth of counts from level to level, bits per stored level, and probes per question.
STEP, BITS, PROBES = 1.5, 12, 5
#: Smallest and largest whole count of each level; level 0 is that of grams not stored.
LEAST = np.append(0, np.ceil(STEP ** np.arange(0, 255.0)))
MOST = np.append(0, np.ceil(STEP ** np.arange(1, 256.0)) - 1)
#: Buckets, named by the highest bits of a gram's hash.
BUCKETS, BUCKET_SHIFT = 1 << 12, np.uint64(52)
#: Bytes of the filter that are broadcast at a time.
FILTER_BYTES = 256 << 20
#: Tokens counted at a time, and scored at a time: scoring holds far more per token.
TOKENS, SCORED_TOKENS = 2_000_000, 500_000
#: Weight of the bigram estimate where the word before is known.
BIGRAM_WEIGHT = 0.35

#: The token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, then that of its end."""
    return np.append(word_hashes(text), END)


def bigrams(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash per token of it and the one before; 0 where ``first`` marks the start of a text."""
    before = np.concatenate([[END], words[:-1]])
    return np.where(first, np.uint64(0), mix(before * np.uint64(0xD1342543DE82EF95) + words))


def _blocks(texts: Iterator[bytes], most: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Lengths, tokens and starts of as many texts as make up ``most`` tokens."""
    held, n = [], 0
    for t in texts:
        held.append(tokens(t))
        n += len(held[-1])
        if n >= most:
            yield _block(held)
            held, n = [], 0
    if held:
        yield _block(held)


def _block(held: list[np.ndarray]) -> tuple[list[int], np.ndarray, np.ndarray]:
    sizes = [len(h) for h in held]
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    return sizes, np.concatenate(held), first


def _packed(gram: np.ndarray, n: np.ndarray, size: int) -> pa.RecordBatch:
    """Sorted grams and their counts as one row of bytes per bucket."""
    cut = np.searchsorted(gram >> BUCKET_SHIFT, np.arange(BUCKETS + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cut))
    edge = np.append(cut[used], len(gram)).astype(np.int32)
    column = lambda x: pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(edge * np.int32(x.itemsize)), pa.py_buffer(x)])
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(np.full(len(used), size, np.int8)), column(gram), column(n.astype(np.int32))],
        ["bucket", "size", "gram", "n"])


def _summed(group: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of one size in a bucket and their counts."""
    rows = group.filter(pc.equal(group["size"], size))
    gram, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("gram", np.uint64), ("n", np.int32)))
    order = np.argsort(gram, kind="stable")
    gram, n = gram[order], n[order].astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
    return gram[start], np.add.reduceat(n, start) if len(start) else n


def count_ngrams(rows: DataFrame) -> DataFrame:
    """One row per bucket of n-grams: ``bucket, bits, gram, n, total, words, once, read``.

    ``bits`` is the bucket's part of the filter, holding every word and bigram of ``rows``. ``gram``
    and ``n`` are its words and their exact counts as packed 64-bit numbers; ``total``, ``words``
    and ``once`` count their tokens, the words, and those seen once; ``read`` adds up the words'
    counts as the filter gives them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, first in _blocks((t.as_py() for b in batches for t in b.column(0)), TOKENS):
            for size, grams in ((1, words), (2, bigrams(words, first)[~first])):
                yield _packed(*np.unique(grams, return_counts=True), size)

    def fill(group: pa.Table) -> pa.Table:
        (word, n), (pair, m) = _summed(group, 1), _summed(group, 2)
        bits, size = filled(np.concatenate([word, pair]), np.concatenate([n, m])), np.zeros(BUCKETS, np.int64)
        size[group["bucket"][0].as_py()] = len(bits)
        read = LEAST[CountFilter(bits, np.zeros(BUCKETS, np.int64), size).levels(word)].sum()
        return pa.table({
            "bucket": group["bucket"][:1], "bits": pa.array([bits.tobytes()], pa.binary()),
            "gram": pa.array([word.tobytes()], pa.binary()), "n": pa.array([n.tobytes()], pa.binary()),
            "total": [int(n.sum())], "words": [len(n)], "once": [int((n == 1).sum())], "read": [float(read)]})

    return (rows.select("text").mapInArrow(count, "bucket int, size tinyint, gram binary, n binary").groupBy("bucket")
            .applyInArrow(fill, "bucket int, bits binary, gram binary, n binary, total bigint, words bigint, once bigint, read double"))


def word_counts(buckets: DataFrame) -> DataFrame:
    """``gram, n``: the exact counts of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in row], ["gram", "n"])

    return buckets.select("gram", "n").mapInArrow(run, "gram bigint, n bigint")


def _place(gram: np.ndarray, level: int, probe: int, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit that a gram's level takes in a part of ``n_bytes`` bytes."""
    h = mix(gram + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    bit = (h + np.uint64(probe) * (h >> np.uint64(32) | np.uint64(1))) % (np.uint64(8) * np.uint64(n_bytes))
    return (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)


def filled(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The part of the filter that holds these grams, as large as their levels need."""
    held = []
    while len(gram):
        held.append(gram)
        more = count >= STEP**len(held)
        gram, count = gram[more], count[more]
    bits = np.zeros(math.ceil(sum(map(len, held)) * BITS / 8) + 8, np.uint8)
    for level, grams in enumerate(held, 1):
        for probe in range(PROBES):
            np.bitwise_or.at(bits, *_place(grams, level, probe, len(bits)))
    return bits


@dataclass
class CountFilter:
    """Neighbouring parts of a log-frequency Bloom filter; buckets outside have a size of 0."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Each gram's level, 0 for grams that are not stored here."""
        gram, back = np.unique(grams, return_inverse=True)
        bucket = (gram >> BUCKET_SHIFT).astype(np.int64)
        out, asked, level = np.zeros(len(gram), np.uint8), np.flatnonzero(self.size[bucket]), 1
        while len(asked):
            for probe in range(PROBES):
                at, bit = _place(gram[asked], level, probe, self.size[bucket[asked]].astype(np.uint64))
                asked = asked[self.bits[self.start[bucket[asked]] + at] & bit > 0]
            out[asked] = level
            level += 1
        return out[back]


def load_filters(buckets: DataFrame, most: int) -> Iterator[tuple[CountFilter, bool]]:
    """The filter in runs of buckets of at most ``most`` bytes (a larger bucket alone), and whether
    a run is the last."""
    size, runs = np.zeros(BUCKETS, np.int64), [0]
    for r in buckets.select("bucket", F.length("bits").alias("size")).collect():
        size[r["bucket"]] = r["size"]
    for i in range(BUCKETS):
        if i > runs[-1] and size[runs[-1]:i + 1].sum() > most:
            runs.append(i)
    for first, end in zip(runs, [*runs[1:], BUCKETS]):
        own = np.where((np.arange(BUCKETS) >= first) & (np.arange(BUCKETS) < end), size, 0)
        start, bits = np.cumsum(own) - own, np.zeros(own.sum(), np.uint8)
        for r in buckets.where(F.col("bucket").between(first, end - 1)).select("bucket", "bits").toLocalIterator():
            bits[start[r["bucket"]]:][:len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
        yield CountFilter(bits, start, own), end == BUCKETS


def log10_chances(word: np.ndarray, pair: np.ndarray, first: np.ndarray, share: float, rare: float) -> np.ndarray:
    """log10 of every token's chance after the one before, from the levels of words and bigrams.

    A text's first token has none before it. ``share`` is a word's chance per count that the filter
    gives it, ``rare`` that of a word never seen. A bigram's smallest count over its first word's
    largest is never above its true share, so the chances of all next words stay within 1.
    """
    alone = np.where(word > 0, LEAST[word] * share, rare)
    context = np.where(first, 0, np.concatenate([[0], MOST[word[:-1]]]))
    known = np.where(context > 0, np.minimum(LEAST[pair] / np.maximum(context, 1), 1), 0)
    weight = np.where(context > 0, BIGRAM_WEIGHT, 0)
    return np.log10(weight * known + (1 - weight) * alone)


def _look_up(rows: DataFrame, part: Broadcast) -> DataFrame:
    """Adds the levels that one part of the filter holds to ``found``, two bytes per token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for sizes, word, first in _blocks((t.as_py() for t in b.column("text")), SCORED_TOKENS):
                here = b.slice(done, len(sizes))
                done += len(sizes)
                found = _levels(part.value, word, first, here.column("found"))
                edge = np.cumsum([0, *sizes])
                bits = [found[i:j].tobytes() for i, j in zip(edge[:-1], edge[1:])]
                yield here.set_column(here.schema.get_field_index("found"), "found", pa.array(bits, pa.binary()))

    return rows.mapInArrow(run, rows.schema)


def _levels(part: CountFilter, word: np.ndarray, first: np.ndarray, found: pa.Array) -> np.ndarray:
    """Levels of every token's word and bigram, in this part of the filter or found before."""
    own = np.stack([part.levels(word), np.where(first, 0, part.levels(bigrams(word, first)))], axis=1).astype(np.uint8)
    return own if found.null_count else own | np.frombuffer(b"".join(found.to_pylist()), np.uint8).reshape(-1, 2)


def score_language_model(docs: DataFrame, folds: int = 10, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Words are parted by white space, A-Z lower-cased, and every text ends with one more token.
    Documents of the held-out fold teach nothing. ``n_known`` counts tokens seen in training;
    ``base_score`` adds up log10((c + 0.1) / (N + 0.1 (V + 1))) with exact counts; ``score`` is the
    model's. Null text is empty; repeated rows stay; without training rows the counts are 0. At most
    ``filter_bytes`` of the model are in a task's memory at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    rows = text_bytes(docs).withColumn("held_out", is_fold("doc_id", folds))
    stored = job_dir(spark, "lm-ngrams")
    count_ngrams(rows.where("NOT held_out")).write.parquet(stored)
    buckets = spark.read.parquet(stored)
    words = word_counts(buckets)
    total, distinct, once, read = buckets.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "words", "once", "read")]).first()
    # New words share half the mass of those seen once, known words the rest.
    new = (0.5 * once + 1) / (total + 2)
    rare, share = new / (distinct + 1), (1 - new) / max(1, read)
    common = words.where(F.col("n") >= max(1.0, total * COMMON_SHARE)).toPandas().to_numpy(np.int64)
    common = common[np.argsort(common[:, 0])] if len(common) else np.zeros((1, 2), np.int64)
    exact = spark.sparkContext.broadcast(common)
    rows = rows.withColumn("found", F.lit(None).cast("binary"))
    before = None
    for part, last in load_filters(buckets, filter_bytes):
        model = spark.sparkContext.broadcast(part)
        if not last:
            rows = _look_up(rows, model).persist(StorageLevel.DISK_ONLY)
            rows.write.format("noop").mode("overwrite").save()
            if before:
                before.unpersist()
            before = rows
            model.unpersist()
    key = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, n = exact.value.T
        for b in batches:
            done = 0
            for sizes, word, first in _blocks((t.as_py() for t in b.column(1)), SCORED_TOKENS):
                start = np.cumsum([0, *sizes[:-1]])
                word_key = word.view(np.int64)
                at = np.minimum(np.searchsorted(gram, word_key), len(gram) - 1)
                count = np.where(gram[at] == word_key, n[at], 0)
                base = np.where(count > 0, np.log10(count + 0.1), 0)
                rest = np.flatnonzero(count == 0)
                offsets = np.searchsorted(rest, [*start, len(word)]).astype(np.int32)
                part = b.slice(done, len(sizes))
                done += len(sizes)
                level = _levels(model.value, word, first, part.column(3))
                score = log10_chances(*level.T, first, share, rare)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(np.add.reduceat((count > 0).astype(np.int64), start)),
                     pa.array(np.add.reduceat(base, start)), pa.array(np.add.reduceat(score, start)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(word_key[rest]))],
                    ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rest"])

    out = job_dir(spark, "lm-scores")
    (rows.mapInArrow(run, f"doc_id {key}, held_out boolean, n_tokens bigint, known bigint, base double, score double, rest array<bigint>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(out))
    if before:
        before.unpersist()
    scored = spark.read.parquet(out)
    rest = scored.select("row", F.explode("rest").alias("gram")).join(words, "gram", "left")
    rest = rest.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"), F.count("n").alias("seen"))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + 0.1 * (distinct + 1))).alias("base_score"),
        "score")
