"""Benchmark passages inside training documents, found by winnowing.

A text's words give one hash for every run of ``GRAM`` words; of every ``window - GRAM + 1``
neighbouring hashes the smallest is kept as a fingerprint. Two texts that share ``window`` words
in a row therefore share a fingerprint. Fingerprints of the documents are joined with those of
the benchmark, and each hit is extended to the full windows around it, which must be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text import ascii_lower, words
from trackspark.session import shared_dir

#: Everything but digits, letters and non-ASCII characters parts words (after lower-casing).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words per hashed run.
GRAM = 5
#: Benchmark fingerprints that are broadcast at most (about 100 bytes each); more are shuffled.
MAX_BROADCAST = 500_000


def _each(n: Column, f) -> Column:
    """``f(i)`` for i from 1 to ``n``; empty for n below 1."""
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), f)).otherwise(F.array())


def _hashes(word: Column, gram: int) -> Column:
    return _each(F.size(word) - (gram - 1), lambda i: F.xxhash64(*[F.get(word, i + (k - 1)) for k in range(gram)]))


def _winnow(h: Column, window: int) -> Column:
    """``(h, p)`` of the smallest hash of every ``window`` neighbours, each position once."""
    if window == 1:
        return F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p")))
    return F.array_compact(_each(F.size(h) - (window - 1), lambda i: F.array_min(F.slice(h, i, window))))


def _fingerprints(texts: DataFrame, length: int, exact: bool) -> DataFrame:
    """One row per fingerprint: ``h``, its position ``p`` and ``near``, the hashes around it.

    ``near`` covers every window of ``length`` words that contains the fingerprint. ``exact``
    takes only texts of just ``length`` words.
    """
    gram = min(GRAM, length)
    reach = length - gram
    if exact:
        texts = texts.where(F.size("word") == length)
    h = texts.select("key", _hashes(F.col("word"), gram).alias("hs"))
    paired = h.select("key", "hs", F.transform("hs", lambda x, i: F.struct(x.alias("h"), i.alias("p"))).alias("hp"))
    low = paired.select("key", "hs", _winnow(F.col("hp"), reach + 1).alias("low")) if reach else \
        paired.select("key", "hs", F.col("hp").alias("low"))
    once = F.filter("low", lambda x, i: (i == 0) | (x["p"] != F.get("low", i - 1)["p"]))
    near = F.transform(once, lambda x: F.struct(
        x["h"].alias("h"), x["p"].alias("p"),
        F.transform(F.sequence(x["p"] - reach, x["p"] + reach),
                    lambda j: F.when(j >= 0, F.get("hs", j))).alias("near")))
    return low.select("key", F.inline(near))


def _window_hits(docs: DataFrame, items: DataFrame, length: int, exact: bool) -> DataFrame:
    """``key, start, length, item``: where a window of an item occurs in a document."""
    gram = min(GRAM, length)
    reach = length - gram
    mine = _fingerprints(items, length, exact).select("h", F.col("key").alias("item"), F.col("near").alias("want"))
    mine = mine.groupBy("h", "want").agg(F.collect_set("item").alias("items")).checkpoint()
    if mine.count() <= MAX_BROADCAST:
        mine = F.broadcast(mine)
    found = _fingerprints(docs, length, False).join(mine, "h")
    # A window starting s words before the fingerprint is equal if its first and its last run
    # and every other run between them that the fingerprint's surroundings hold are equal.
    def equal(s: int) -> Column:
        at = [reach - s + k for k in sorted({*range(0, length - gram, gram), length - gram})]
        return F.forall(F.array(*[F.lit(k) for k in at]), lambda k: F.coalesce(F.get("near", k) == F.get("want", k), F.lit(False)))
    starts = F.array_compact(F.array(*[F.when(equal(s), F.col("p") - s) for s in range(reach + 1)]))
    return found.select("key", F.explode(starts).alias("start"), F.lit(length).alias("length"), "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` per document.

    A window is ``window`` words in a row of a benchmark item; a shorter item is one window as it
    is, and an item without words has none. ``n_hit`` counts the document's words inside any
    occurrence of a window, ``items`` holds the sorted ``item_id`` texts whose windows occur.
    A-Z count as lower case. Null and empty texts have no words; rows that repeat a ``doc_id``
    and its text count once, while other texts of the same or a missing ``doc_id`` stay rows of their
    own. Items without ``item_id`` count for ``n_hit`` but aren't listed. An empty benchmark contaminates nothing.
    """
    shared_dir(docs.sparkSession)
    tokens = lambda df, key: df.select(key.alias("key"), words(ascii_lower(F.col("text")), BETWEEN_WORDS).alias("word"))
    mine, items = tokens(docs, F.struct("doc_id", F.xxhash64("text").alias("text"))), tokens(benchmark, F.col("item_id"))
    short = [r[0] for r in items.select(F.size("word").alias("n")).where(f"n > 0 AND n < {window}").distinct().collect()]
    hits = _window_hits(mine, items, window, False)
    for length in sorted(short):
        hits = hits.union(_window_hits(mine, items, length, True))
    per_doc = hits.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("at"),
        F.array_sort(F.array_distinct(F.transform(F.flatten(F.collect_set("items")), lambda i: i.cast("string")))).alias("items"))
    covered = F.aggregate(
        "at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(s["end"], x["start"]))).alias("n"),
                              F.greatest(s["end"], x["start"] + x["length"]).alias("end")),
        lambda s: s["n"])
    per_doc = per_doc.select("key", covered.cast("long").alias("n_hit"), "items")
    sizes = mine.select("key", F.size("word").cast("long").alias("n_words")).groupBy("key").agg(F.max("n_words").alias("n_words"))
    return sizes.join(per_doc, sizes["key"].eqNullSafe(per_doc["key"]), "left").select(
        sizes["key"]["doc_id"].alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
