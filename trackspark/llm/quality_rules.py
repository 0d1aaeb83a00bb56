"""Text quality rules whose cutoffs carry a guarantee against rejecting good documents.

Every rule turns a count of the text into a severity: how many of its fixed cutoffs the value
passes. Labelled good documents then decide, in each stratum and for each rule, from which severity
on documents are rejected. All rules together wrongly reject at most a share of ``risk`` of the good
documents, by the exact binomial bound at a confidence corrected for every stratum and every choice
of cutoffs. The allowed hits are split evenly over the rules, so one that hits good documents is
left out without weakening the others. A stratum without enough labels rejects nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text import words
from trackspark.session import shared_dir

SYMBOLS = "#*$%&|<>"
#: Words per repeated window, and the general limits that reject a document outright.
REPEAT, MIN_WORDS, MAX_REPEAT_PERCENT = 5, 10, 20
#: Cutoffs of each rule from strict to lenient; a value above n of them has severity n.
CUTOFFS = {
    "symbols_per_char": (0.01, 0.02, 0.03, 0.04, 0.06, 0.08, 0.12, 0.16),
    "shouts_per_word": (0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.7, 1.0),
    "duplicate_lines": (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6),
    "repeated_words": (0.02, 0.04, 0.06, 0.08, 0.1, 0.12, 0.14, 0.17),
    "chars_per_word": (8.0, 9.0, 10.0, 12.0, 14.0, 17.0, 20.0, 25.0),
}
LEVELS = 8


def _removed(text: Column, chars: str) -> Column:
    """How many characters of ``chars`` the text holds."""
    rest = text
    for c in chars:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns of ``keep`` and the counts the rules use, per row of ``docs``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``SYMBOLS``;
    ``n_shouts``, exclamation marks; ``n_lines``, lines with a word, and ``n_dup_lines``, those
    equal to an earlier one; ``n_repeat_words``, words in 5-word windows that occur twice or more.
    Null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    cols = ["doc_id", *keep]
    base = docs.select(
        *cols, words(F.col("text")).alias("word"), lines.alias("line"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"), _removed(text, "!").cast("long").alias("n_shouts"))
    last = F.size("word") - (REPEAT - 1)
    hashes = F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(*[F.get("word", i + (k - 1)) for k in range(REPEAT)])))
    counted = base.select(
        *cols, "n_symbols", "n_shouts", F.size("word").cast("long").alias("n_words"),
        F.length(F.array_join("word", "")).cast("long").alias("word_chars"),
        F.size("line").cast("long").alias("n_lines"),
        (F.size("line") - F.size(F.array_distinct("line"))).cast("long").alias("n_dup_lines"),
        F.coalesce(hashes, F.array().cast("array<long>")).alias("window"))
    # Windows sorted by hash stand beside their equals; most texts repeat none and skip the sort.
    by_hash = F.when(F.size(F.array_distinct("window")) < F.size("window"),
                     F.sort_array(F.transform("window", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    paired = counted.withColumn("pair", by_hash).drop("window")
    twice = F.filter("pair", lambda x, i: (x["h"] == F.get("pair", i - 1)["h"]) | F.coalesce(x["h"] == F.get("pair", i + 1)["h"], F.lit(False)))
    placed = paired.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("pair")
    covered = F.aggregate(
        "at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + REPEAT - F.greatest(s["end"], i)).alias("n"), (i + REPEAT).alias("end")), lambda s: s["n"])
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def _severities() -> Column:
    """The severity by each rule, in the order of ``CUTOFFS``."""
    n = lambda c: F.greatest(F.col(c), F.lit(1))
    value = {
        "symbols_per_char": F.col("n_symbols") / n("word_chars"),
        "shouts_per_word": F.col("n_shouts") / n("n_words"),
        "duplicate_lines": F.col("n_dup_lines") / n("n_lines"),
        "repeated_words": F.col("n_repeat_words") / n("n_words"),
        "chars_per_word": F.col("word_chars") / n("n_words"),
    }
    return F.array(*[sum((value[r] > c).cast("int") for c in cuts) for r, cuts in CUTOFFS.items()])


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` draws of probability ``p``, term by term."""
    odds = p / (1 - p)
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct((n * F.log(F.lit(1 - p))).alias("log"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["log"] + F.coalesce(F.log((n - i) / (i + 1) * odds), F.lit(0.0))).alias("log"),
                              (s["sum"] + F.exp(s["log"])).alias("sum")), lambda s: s["sum"])


def safe_severities(good: DataFrame, risk: float, confidence: float) -> DataFrame:
    """``stratum, reject_from``: per rule the least severity that may be rejected in each stratum.

    ``good`` holds ``stratum`` and ``severity`` (one per rule) of good documents. A rule without a
    safe severity has null; strata where no rule has one have no row.
    """
    rules = len(CUTOFFS)
    tries = [(r, s) for r in range(rules) for s in range(1, LEVELS + 1)]
    seen = good.groupBy("stratum", "severity").agg(F.count(F.lit(1)).alias("n"))
    levels = seen.groupBy("stratum").agg(F.sum("n").alias("n"), *[
        F.coalesce(F.sum(F.when(F.get("severity", F.lit(r)) >= s, F.col("n"))), F.lit(0)).alias(f"k{r}_{s}") for r, s in tries])
    strata = levels.agg(F.count(F.lit(1)).alias("strata"))
    tried = levels.join(F.broadcast(strata)).select("stratum", "n", "strata", F.explode(F.array(*[
        F.struct(F.lit(r).alias("r"), F.lit(s).alias("s"), F.col(f"k{r}_{s}").alias("k")) for r, s in tries])).alias("t"))
    # Were every rule to hit as many good documents as this one, all together would hit so many at most.
    hits = F.col("t.k") * rules
    chance = F.when(hits <= F.col("n") * risk, binomial_at_most(hits, F.col("n"), risk))
    return (tried.where(chance <= (1 - confidence) / (F.col("strata") * (LEVELS + 1) ** rules))
            .groupBy("stratum").agg(F.array(*[F.min(F.when(F.col("t.r") == r, F.col("t.s"))) for r in range(rules)]).alias("reject_from")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.01,
                        confidence: float = 0.95) -> DataFrame:
    """The counts of ``text_counts`` with ``base_failed``, ``severity``, ``reject_from`` and ``kept`` per document.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). ``base_failed`` marks texts with fewer
    than 10 words or over 20 % of words in repeated windows; they are never kept. Others are
    rejected only from severities shown to hit at most ``risk`` of the good documents of their
    ``stratum``. ``severity`` and ``reject_from`` (null: never) hold a value per rule of ``CUTOFFS``. Null strata form one of their own; repeated rows stay; without labels only the
    base limits apply.
    """
    shared_dir(docs.sparkSession)
    counts = text_counts(docs.withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))), ("_stratum",))
    counts = counts.select(
        "*", _severities().alias("severity"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed")).checkpoint()
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    safe = safe_severities(
        counts.where("NOT base_failed").join(good, counts["doc_id"] == good["_id"], "left_semi")
        .select(F.col("_stratum").alias("stratum"), "severity"), risk, confidence)
    # Small: a stratum needs over a thousand labels at the usual risk to have a row.
    judged = counts.join(F.broadcast(safe), counts["_stratum"] == safe["stratum"], "left")
    rejected = reduce(Column.__or__, [F.coalesce(F.get("severity", F.lit(i)) >= F.get("reject_from", F.lit(i)), F.lit(False)) for i in range(len(CUTOFFS))])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
        "severity", "reject_from")
