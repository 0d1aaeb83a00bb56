"""How filters share their work: what each removes after every choice of filters before it.

The filters already applied form a set, and every order of the filters is a path through these
sets, from none to all. A document is removed on a step from a set to the next larger one, so what
happens in all orders is read from the steps: ``k * 2**(k - 1)`` for ``k`` filters. The orders that
reach a set, times those that lead on from it, say in how many orders a step is taken. That weighs
its removals for the Shapley value, and the single orders pick their steps from the same table.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = " \t\n\v\f\r"
#: The text filters by letter, and what each takes out.
TEXT_FILTERS = {"A": "under 100 words", "B": "under 80 % distinct words", "C": "over 10 % capitals", "D": "signs of markup",
                "E": "a copy of a text with a smaller doc_id"}


def lattice_steps(filters: str) -> list[tuple[int, int, str, int]]:
    """``before, bit, filter, orders`` of every step; ``before`` has the bits of the filters applied.

    ``orders`` counts the orders that take the step: ways to reach ``before`` from no filter,
    times ways from the set after the step to all filters.
    """
    n = len(filters)
    reach, leave = [1] + [0] * (2**n - 1), [0] * (2**n - 1) + [1]
    edges = [(s, 1 << i) for s in range(2**n) for i in range(n) if not s >> i & 1]
    for s, bit in edges:
        reach[s | bit] += reach[s]
    for s, bit in reversed(edges):
        leave[s] += leave[s | bit]
    return [(s, bit, filters[bit.bit_length() - 1], reach[s] * leave[s | bit]) for s, bit in edges]


def order_steps(filters: str) -> list[tuple[int, str, str, int]]:
    """``before, filter, filter_order, step`` of every step of every order."""
    bit = {f: 1 << i for i, f in enumerate(filters)}
    return [(sum(bit[g] for g in order[:i]), f, "".join(order), i + 1)
            for order in permutations(filters) for i, f in enumerate(order)]


def audit_filters(failures: DataFrame, filters: str, tallies: tuple[str, ...] = ()) -> DataFrame:
    """One row per part, order of ``filters`` (one letter each) and step: what the step does.

    ``failures`` holds ``part``, ``fails`` (an int with a bit for every filter that takes the documents
    out, the first letter's lowest), ``documents`` (how many) and counts of documents to tell apart,
    named by ``tallies``. Results are ``part, filter_order, step, filter, kept, removed, redundant,
    unique_fails, shapley`` and a ``<tally>_lost`` for each tally. ``shapley`` sums a filter's
    removals over all orders. Every order of a part is there, also where nothing is removed; an
    empty table has no parts. The result has ``k!`` orders, so it suits a handful of filters.
    """
    spark = failures.sparkSession
    totals = failures.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("documents", *tallies)])
    steps = F.array(*[F.struct(F.lit(s).alias("before"), F.lit(b).alias("bit"), F.lit(f).alias("filter"), F.lit(n).cast("long").alias("orders"))
                      for s, b, f, n in lattice_steps(filters)])
    fails, before, bit = F.col("fails"), F.col("before"), F.col("bit")
    gone, hit = fails.bitwiseAND(before) != 0, fails.bitwiseAND(bit) != 0
    count = lambda where, column="documents": F.sum(F.when(where, F.col(column)).otherwise(0))
    edges = totals.select("*", F.inline(steps)).groupBy("part", "before", "filter").agg(
        F.first("orders").alias("orders"), count(fails.bitwiseAND(before.bitwiseOR(bit)) == 0).alias("kept"),
        count(~gone & hit).alias("removed"), count(gone & hit).alias("redundant"), count(fails == bit).alias("unique_fails"),
        *[count(~gone & hit, t).alias(f"{t}_lost") for t in tallies])
    values = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = spark.createDataFrame(order_steps(filters), "before int, filter string, filter_order string, step int")
    return edges.join(values, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *[f"{t}_lost" for t in tallies], "shapley")


def _fails_text(text: Column) -> Column:
    """The bits of filters A to D, which look at one text alone."""
    inner = F.btrim(text, F.lit(SPACE))
    words, none = F.split(inner, r"[\x20\x09-\x0D]+"), (inner == "").cast("int")
    n, distinct = F.size(words) - none, F.size(F.array_distinct(words)) - none
    small = F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    tests = (n < 100, 100 * distinct < 80 * n, 100 * (F.length(text) - small) > 10 * F.length(text), text.rlike(r"[#$%&*|]"))
    return reduce(Column.__add__, [t.cast("int") * (1 << i) for i, t in enumerate(tests)])


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language) and the bits of the filters they fail, with labelled ones.

    Copies of one text are counted together before they meet, so a text that fills a third of the
    table is one row per language and label by then.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
                       _fails_text(text).alias("fails"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                                    F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    alike = ["digest", "part", "fails", "good", "toxic"]
    copies = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    # The smallest id of a text passes filter E; a missing id counts as larger than all others.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = copies.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(key.alias("key"), "n")).alias("first"))
    least = groups.groupBy("digest").agg(F.min("first.key").alias("least"))
    passed = F.when(F.col("first.key") == F.col("least"), F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("fails"), passed.alias("documents")),
                    F.struct(F.col("fails").bitwiseOR(16).alias("fails"), (F.col("n") - passed).alias("documents")))
    return (groups.join(least, "digest").select("part", "good", "toxic", F.inline(split)).where("documents > 0")
            .select("part", "fails", "documents", (F.col("documents") * F.col("good")).alias("good"), (F.col("documents") * F.col("toxic")).alias("toxic")))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` for the five ``TEXT_FILTERS``, per language of ``docs`` (null: empty string).

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; ``good_lost`` and ``toxic_lost`` count removed
    documents labelled 1. Null texts are empty. Copies are looked for in the whole table, removed
    or not; rows that repeat an id and a text are no copies of each other.
    """
    return audit_filters(text_failures(docs, labels), "".join(TEXT_FILTERS), ("good", "toxic"))
