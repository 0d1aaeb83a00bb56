"""Block and allow rules over URLs, matched by a sort-merge range join.

A rule (host, path) covers its host, all subdomains and every path that starts with its own. In
canonical keys - the host's labels reversed, a slash, the path - a rule covers one interval: all
keys it is a prefix of. Each URL has one key per domain above its host. Keys and rules are sorted
together and swept once; the last rule passed carries the stack of rules still open at its place,
and the deepest of them that is a prefix of the key is the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.llm.text import ascii_lower


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column, path: Column) -> Column:
    # \x01 sorts before every character of a host, so a domain stands before its neighbours.
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\x01"), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """``key, stack`` per distinct rule: the rules open at its place, outermost first.

    A rule is open inside another if that one's key is a prefix of its own. Each entry of the
    stack holds ``key``, ``rule`` (as written, like ``net/``) and ``verdict``. Of rules that are
    equal in host and path, block wins.
    """
    host = ascii_lower(F.col("host"))
    own = (rules.where("host IS NOT NULL AND verdict IS NOT NULL").withColumn("path", F.coalesce("path", F.lit("")))
           .groupBy(_key(host, F.col("path")).alias("key"), F.concat(host, "path").alias("rule"))
           .agg(F.max("verdict").alias("verdict")))
    start = F.instr("key", "\x01")
    prefixes = own.select("key", F.explode(F.transform(
        F.sequence(start, F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("open"))
    outer = own.select(F.col("key").alias("open"), "rule", "verdict")
    return prefixes.join(outer, "open").groupBy("key").agg(F.array_sort(F.collect_list(
        F.struct(F.length("open").alias("n"), F.col("open").alias("key"), "rule", "verdict"))).alias("stack"))


def match_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", slices: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages``.

    ``rules`` has ``host, path, verdict``. The longest fitting rule decides; without one ``rule``
    is null and ``verdict`` is ``default``. Pages are dealt over ``slices`` by row, not by host, and
    every slice sweeps all rules, so one host may hold any share of the pages; rules must be few
    beside pages. Null URLs fit no rule and repeated rows stay.
    """
    slices = slices or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).cast("int"))
    label = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(label)),
                          lambda i: F.array_join(F.slice(label, i, F.size(label)), "."))
    keys = rows.select("*", F.posexplode(domains).alias("level", "domain"))
    keys = keys.select("slice", "page_id", "host", "path", "level", _key(F.col("domain"), F.col("path")).alias("key"))
    stacks = nested_rules(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    both = keys.unionByName(stacks, allowMissingColumns=True)
    # At equal keys the rule, which has a stack, comes first.
    sweep = Window.partitionBy("slice").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = both.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("level IS NOT NULL")
    fits = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]))
    best = swept.withColumn("best", F.get(fits, F.size(fits) - 1))
    longest = F.max(F.when(F.col("best").isNotNull(), F.struct(
        F.length("best.rule").alias("n"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))))
    found = (best.groupBy("slice", "page_id", "host", "path")
             .agg(longest.alias("best"), F.sum((F.col("level") == 0).cast("int")).alias("copies")))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
