"""Near duplicates by SimHash fingerprints: exact comparison of all fingerprints in tiles.

Every document becomes a 64-bit fingerprint. Equal fingerprints collapse into one row first, so
groups of copies cost nothing. Two fingerprints within ``radius`` bits agree in at least one
choice of ``blocks - radius`` out of ``blocks`` blocks of bits, so it is enough, and loses no
link, to compare fingerprints that share such a choice. Inside one shared choice the fingerprints are
sorted by population count and cut into tiles; a tile pair whose counts lie further apart than
the radius is skipped, every other pair is compared whole by exclusive-or and bit counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.components import components
from trackspark.llm.text import table, text_bytes
from trackspark.session import shared_dir
from trackspark.sources.workers import ship_package

SEED = 42
#: Shingles hashed at a time, fingerprints per tile, and fingerprints per bucket part.
HASH_BLOCK, TILE, PART = 1 << 16, 512, 4096
#: Fingerprints that one comparing task takes at a time, on average.
GROUP_ROWS = 40_000

_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of one text: a bit is 1 if it is set in over half the hashes of its shingles.

    A-Z count as lower case. Fewer words than ``shingle`` make one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        part = words[at:at + HASH_BLOCK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)))
        h = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp`` (a signed 64-bit number) per row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp)], ["doc_id", "fp"])

    rows = text_bytes(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp bigint")


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``a`` and ``b`` join among ``n`` nodes: one for each node at most."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            node = np.flatnonzero(root != np.arange(n))
            return node, root[node]
        root = new


def tile_links(fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of all pairs of distinct fingerprints at most ``radius`` bits apart."""
    bits = np.bitwise_count(fp).astype(np.int16)
    order = np.argsort(bits, kind="stable")
    fp, bits = fp[order], bits[order]
    left, right = [], []
    for i in range(0, len(fp), TILE):
        for j in range(i, len(fp), TILE):
            if bits[j] - bits[min(i + TILE, len(fp)) - 1] > radius:
                break
            x, y = np.nonzero(np.bitwise_count(fp[i:i + TILE, None] ^ fp[None, j:j + TILE]) <= radius)
            x, y = x + i, y + j
            x, y = x[x < y], y[x < y]
            if len(x) > TILE:
                nodes, both = np.unique(np.concatenate([x, y]), return_inverse=True)
                x, y = (nodes[k] for k in spanning_links(len(nodes), both[:len(x)], both[len(x):]))
            left.append(x)
            right.append(y)
    if not left:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return fp[np.concatenate(left)], fp[np.concatenate(right)]


def block_choices(rows: int, radius: int) -> list[int]:
    """Bit masks, one of which two fingerprints within ``radius`` bits agree on.

    The 64 bits are cut into blocks, as few as keep the fingerprints that share a mask's value by
    chance below ``PART``; every way to leave out ``radius`` blocks is one mask.
    """
    blocks = radius + 1
    while blocks < 64 and rows / 2 ** (64 * (blocks - radius) // blocks) > PART and math.comb(blocks + 1, radius) < 100:
        blocks += 1
    edge = [64 * i // blocks for i in range(blocks + 1)]
    mask = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(blocks)]
    return [sum(c) for c in combinations(mask, blocks - radius)]


def fingerprint_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """``a, b``: links that join all fingerprints (column ``fp``, distinct) within ``radius`` bits.

    Buckets above ``PART`` fingerprints are dealt into parts, and every pair of parts is compared
    in a group of its own, so neither one bucket nor its links ever fill a task.
    """
    n = distinct.count()
    masks = block_choices(n, radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("c", "m")) \
        .select("fp", "c", F.col("fp").bitwiseAND(F.col("m")).alias("v"))
    large = (keyed.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART)
             .select("c", "v", F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    dealt = (keyed.join(large, ["c", "v"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    groups = max(1, math.ceil(n * len(masks) / GROUP_ROWS))
    bucket = F.xxhash64("c", "v", F.least("own", "other"), F.greatest("own", "other"))
    ship_package(distinct.sparkSession)

    def run(group: pa.Table) -> pa.Table:
        key = group["bucket"].to_numpy()
        fp = group["fp"].to_numpy().view(np.uint64)
        order = np.argsort(key, kind="stable")
        key, fp = key[order], fp[order]
        cut = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        found = [tile_links(fp[i:j], radius) for i, j in zip(cut[:-1], cut[1:]) if j - i > 1]
        a, b = (np.concatenate([np.zeros(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1))
        return pa.Table.from_batches([table(_LINKS, a=a, b=b)])

    return (dealt.select("fp", bucket.alias("bucket")).withColumn("g", F.pmod(F.col("bucket"), F.lit(groups)))
            .groupBy("g").applyInArrow(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. Fingerprints at most ``radius`` bits apart are
    linked; ``component_id`` is the smallest ``doc_id`` that a document reaches over links, its
    own included. Null and empty texts have fingerprint zero and link like any other. Repeated
    rows stay; a null ``doc_id`` never names a component unless it stands alone. An empty table
    gives an empty result.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(fingerprint_links(distinct.select("fp"), radius))
    named = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
             .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
