"""Stretches of text that repeat one passage over and over, found exactly in whole texts.

The places in a text that continue alike for ``n`` words form classes; with falling ``n`` the classes
merge. Merging them in that order, each kept as a sorted list of places, puts every place beside
its nearest like one at the moment their common length is known. Two neighbours no further apart
than they are alike lie in a run, whose period is their distance: a shorter period would have
put another place between them. Suffixes are sorted for many texts at a time.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackspark.llm.text import slices_by_bytes, text_bytes
from trackspark.sources.workers import ship_package

#: Bytes of text worked on at a time; only a longer text takes more.
BLOCK = 1 << 20


def _heads(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of a sorted array, where its group of equal ones begins and how many they are."""
    head = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    size = np.diff(np.append(head, len(key)))
    return np.repeat(head, size), np.repeat(size, size)


def like_places(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, alike``: neighbours in the sorted order of all suffixes, and how many first codes they
    share, where these are ``least`` or more.

    Suffixes are ranked by their first 1, 2, 4, ... codes; only those still alike go on. The
    rankings then tell how long two suffixes stay alike.
    """
    n, size = len(codes), 1
    at, key = np.arange(n), codes
    rank, ranks = np.zeros(n, np.int64), []
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        # A rank is the place in the whole order where a group of like suffixes begins.
        old, (head, alike) = rank[at], _heads(key)
        rank = rank.copy()
        rank[at] = old + head - _heads(old)[0]
        ranks.append(rank.astype(np.int32))
        at = at[alike > 1]
        after = np.where(at + size < n, rank[np.minimum(at + size, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + after
        size *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    alike = np.zeros(max(0, n - 1), np.int64)
    for level in reversed(range(len(ranks))):
        i, j = a + alike, b + alike
        same = ranks[level][np.minimum(i, n - 1)] == ranks[level][np.minimum(j, n - 1)]
        alike += (same & (np.maximum(i, j) < n)).astype(np.int64) << level
    near = alike >= least
    return a[near], b[near], alike[near]


def merge_places(a: list[int], b: list[int], alike: list[int]) -> list[tuple[int, int, int]]:
    """``start, period, alike`` of places that become neighbours no further apart than they are alike.

    Takes pairs of like places in falling order of ``alike`` and merges their classes.
    """
    place, found = {}, []
    for x, y, n in zip(a, b, alike):
        large, small = place.setdefault(x, [x]), place.setdefault(y, [y])
        if len(large) < len(small):
            large, small = small, large
        into = [bisect(large, p) for p in small]
        for i, (p, k) in enumerate(zip(small, into)):
            if k and p - large[k - 1] <= n and (not i or small[i - 1] < large[k - 1]):
                found.append((large[k - 1], p - large[k - 1], n))
            if k < len(large) and large[k] - p <= n and (i + 1 == len(small) or small[i + 1] > large[k]):
                found.append((p, large[k] - p, n))
        for p, k in zip(reversed(small), reversed(into)):
            large.insert(k, p)
            place[p] = large
    return found


def runs(codes: np.ndarray, least: int = 6, copies: int = 4) -> np.ndarray:
    """Rows of ``start, length, period``, sorted, of all runs in a row of codes.

    A run is a stretch with smallest period ``period``, that no neighbour extends, of ``least`` codes
    and ``copies`` periods or more.
    """
    a, b, alike = like_places(codes, -(-least * (copies - 1) // copies))
    order = np.argsort(-alike, kind="stable")
    found = np.array(merge_places(*(v[order].tolist() for v in (a, b, alike))), np.int64).reshape(-1, 3)
    start, period, length = found[:, 0], found[:, 1], found[:, 1] + found[:, 2]
    first = (start == 0) | (codes[start - 1] != codes[start + period - 1])
    kept = first & (length >= np.maximum(least, copies * period))
    found = np.stack([start, length, period], axis=1)[kept]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(texts: list[bytes], least: int, copies: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, counted in its words, and its words without the repeats, joined by a space."""
    words = [t.split() for t in texts]
    number = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    # Each text has its own codes, so no likeness reaches over its ends.
    begin = np.cumsum(sizes) - sizes
    found = runs(codes + np.repeat(np.arange(len(texts)) * len(number), sizes), least, copies)
    cuts = np.searchsorted(found[:, 0], [*begin, sizes.sum()])
    each = []
    for i, w in enumerate(words):
        own = found[cuts[i]:cuts[i + 1]] - [begin[i], 0, 0]
        if len(own):
            repeat = np.zeros(len(w), bool)
            for start, length, period in own:
                repeat[start + period:start + length] = True
            words[i] = [w[k] for k in np.flatnonzero(~repeat)]
        each.append(own)
    return each, [b" ".join(w) for w in words]


def find_runs(docs: DataFrame, least: int = 6, copies: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` per row of ``docs``.

    ``runs`` lists ``start, length, period`` in words, by start and period, of every stretch that repeats
    its first ``period`` words at least ``copies`` times in all (a last copy may be cut short) and
    has ``least`` words or more. ``collapsed`` is the text without the words that any run repeats,
    joined by single spaces. Words are parted by ASCII white space and compared as they are.
    Null and empty texts have no runs and collapse to empty ones; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BLOCK):
            each, collapsed = text_runs(part.column("text").to_pylist(), least, copies)
            rows = np.concatenate(each)
            ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = text_bytes(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
