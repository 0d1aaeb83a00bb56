"""Licences of files: from what they state themselves, else from the nearest directory with a licence file.

Lines, header blocks, whole licence files and licence templates are sparse TF-IDF vectors; a file has
the licence of the template that one of its parts is closest to by cosine. Files that state none take
that of the closest directory above them that holds a licence file, found by joining directories with
their ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One-line statements of common licences, by SPDX identifier (the last: a custom reference).
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "BSD-2-Clause": (),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": ("Released under the MIT License.", "MIT License"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0.",),
    "LicenseRef-reserved": ("All rights reserved.",),
}
#: Standard headers (``<SPDX>.header.txt``) and full licence texts (``<SPDX>.txt``).
TEXTS = Path(__file__).parent / "license_texts"
#: What parts the blocks of a text: blank lines and the ends of comments.
BETWEEN_BLOCKS = r"\n[ \t\r]*\n|\*/|-->"
#: Headers and licence files hold one of these words.
LICENSE_WORD = r"(?i)licen[sc]e|copyright|permission"
#: Names of files that license their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([^a-z].*)?$"
#: What parts terms, in lines and templates alike.
BETWEEN_TERMS = "[^a-z0-9]+"


#: A template's licence and its number among those of the licence.
Name = tuple[str, int]


def line_templates(statements: dict[str, tuple[str, ...]]) -> dict[Name, str]:
    """Templates for single lines: the statements, and each licence's identifier as files tag it."""
    return {(k, i): t for k, v in statements.items() for i, t in enumerate([f"SPDX-License-Identifier: {k}", *v])}


def block_templates(folder: Path) -> dict[Name, str]:
    """Templates for header blocks and whole files, from a folder of standard texts."""
    return {(f.stem.removesuffix(".header"), int(f.stem.endswith(".header"))): f.read_text() for f in sorted(folder.glob("*.txt"))}


def template_weights(templates: dict[Name, str]) -> tuple[dict[Name, dict[str, float]], dict[str, float], float]:
    """Unit vectors of the templates, the inverse document frequency of their terms, and that of
    any other term."""
    terms = {k: Counter(t for t in re.split(BETWEEN_TERMS, v.lower()) if t) for k, v in templates.items()}
    seen = Counter(t for c in terms.values() for t in c)
    idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in seen.items()}
    vectors = {}
    for k, c in terms.items():
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items()))
        vectors[k] = {t: n * idf[t] / norm for t, n in c.items()}
    return vectors, idf, math.log(1 + len(terms)) + 1


def needed_terms(vectors: dict[Name, dict[str, float]], least: float) -> list[str]:
    """Terms one of which every line with a cosine of ``least`` or more must hold.

    A line that shares only a template's lightest terms cannot come closer than their length.
    """
    needed = set()
    for v in vectors.values():
        room = least * least
        for t, w in sorted(v.items(), key=lambda x: x[1]):
            room -= w * w
            if room <= 0:
                needed.add(t)
    return sorted(needed)


def _terms(text):
    return F.filter(F.split(F.lower(text), BETWEEN_TERMS), lambda t: t != "")


def closest_licenses(parts: DataFrame, templates: dict[Name, str], least: float) -> DataFrame:
    """``file, own, similarity``: the closest template of any of a file's ``part``, if one is close."""
    spark = parts.sparkSession
    vectors, idf, other = template_weights(templates)
    # Hashed before its terms become rows, so that none of these carries the whole part.
    counts = (parts.distinct().select("file", F.xxhash64("part").alias("part"), _terms(F.col("part")).alias("terms"))
              .select("file", "part", F.explode("terms").alias("term"))
              .groupBy("file", "part", "term").agg(F.count(F.lit(1)).alias("tf")))
    idfs = spark.createDataFrame(list(idf.items()), "term string, idf double")
    weights = spark.createDataFrame([(*k, t, w) for k, v in vectors.items() for t, w in v.items()], "own string, i int, term string, weight double")
    weighed = counts.join(F.broadcast(idfs), "term", "left").withColumn("x", F.col("tf") * F.coalesce("idf", F.lit(other)))
    # One row per part and template: the product comes from shared terms, the norm from all.
    vector = weighed.groupBy("file", "part").agg(
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"), F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "x"))).alias("shared"))
    products = (vector.select("file", "part", "norm", F.inline("shared")).join(F.broadcast(weights), "term")
                .groupBy("file", "part", "own", "i", "norm").agg(F.sum(F.col("x") * F.col("weight")).alias("dot")))
    close = products.withColumn("similarity", F.col("dot") / F.col("norm")).where(F.col("similarity") >= least)
    # Of equally close templates the first by name.
    best = F.min(F.struct((-F.col("similarity")).alias("s"), F.col("own").alias("own")))
    return close.groupBy("file").agg(best.alias("b")).select("file", "b.own", (-F.col("b.s")).alias("similarity"))


def likely_lines(files: DataFrame, templates: dict[Name, str], least: float) -> DataFrame:
    """``file, part``: the lines that can have a cosine of ``least`` or more with a template."""
    vectors, idf, _ = template_weights(templates)
    needed = F.array(*[F.lit(t) for t in needed_terms(vectors, least)])
    known = F.array(*[F.lit(t) for t in idf])

    def may_match(term):
        """False only where other terms outweigh the shared ones too far for a cosine of ``least``."""
        square = lambda t: F.pow(F.size(F.filter(term, lambda x: x == t)), F.lit(2.0))
        shared = F.aggregate(F.array_intersect(term, known), F.lit(0.0), lambda s, t: s + square(t))
        return F.size(F.array_except(term, known)) <= shared * (1 / least**2 - 1)

    likely = lambda x: F.when(F.arrays_overlap(_terms(x), needed), may_match(_terms(x))).otherwise(False)
    return files.select("file", F.explode(F.filter(F.split("text", r"\r?\n"), likely)).alias("part"))


def license_blocks(files: DataFrame) -> DataFrame:
    """``file, part``: blocks that may be licence headers, and the whole texts of licence files."""
    blocks = F.filter(F.split("text", BETWEEN_BLOCKS), lambda b: b.rlike(LICENSE_WORD))
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    return files.where(F.col("text").rlike(LICENSE_WORD)).select("file", F.explode(F.concat(blocks, F.coalesce(whole, F.array().cast("array<string>")))).alias("part"))


def scan_licenses(files: DataFrame, statements: dict[str, tuple[str, ...]] = TEMPLATES, texts: Path = TEXTS, least: float = 0.8) -> DataFrame:
    """``doc_id, path, own, similarity, license, licensed_by`` per row of ``files``.

    ``files`` has ``doc_id, path, text``; other columns are left out. Header blocks and whole licence
    files are compared with the standard ``texts``, single lines with ``statements``; a line counts
    only where no block or file is close to a text. ``own`` is the licence a file states itself (null: none),
    ``license`` that or the inherited one, ``licensed_by`` the directory it comes from, null for the
    file's own. Of several licence files in a directory the closest to its template counts. Null
    and empty texts state nothing; files without a path inherit nothing; repeated rows stay. Files
    are told apart by all three columns, so missing and repeated ids do no harm.
    """
    files = files.select("doc_id", "path", "text", F.xxhash64("doc_id", F.isnull("doc_id"), "path", "text").alias("file"))
    lines = line_templates(statements)
    found = (closest_licenses(license_blocks(files), block_templates(texts), least).withColumn("rank", F.lit(0))
             .unionByName(closest_licenses(likely_lines(files, lines, least), lines, least).withColumn("rank", F.lit(1))))
    own = found.groupBy("file").agg(F.min_by(F.struct("own", "similarity"), "rank").alias("b")).select("file", "b.*")
    part = F.split("path", "/")
    rows = files.select("doc_id", "path", "file", F.array_join(F.slice(part, 1, F.size(part) - 1), "/").alias("dir"),
                        F.element_at(part, -1).alias("name")).join(own, "file", "left")
    licensed = (rows.where(F.col("own").isNotNull() & F.col("name").rlike(LICENSE_FILE)).groupBy("dir")
                .agg(F.min(F.struct((-F.col("similarity")).alias("s"), F.col("own").alias("own"))).alias("b"))
                .select(F.col("dir").alias("above"), F.col("b.own").alias("inherited")))
    # Each directory once with all above it, so a large directory costs no more than a small one.
    step = F.split("dir", "/")
    above = files.select(F.array_join(F.slice(part, 1, F.size(part) - 1), "/").alias("dir")).distinct().select(
        "dir", F.explode(F.transform(F.sequence(F.lit(0), F.size(step)), lambda n: F.array_join(F.slice(step, 1, n), "/"))).alias("above"))
    nearest = (above.join(licensed, "above").groupBy("dir")
               .agg(F.max(F.struct(F.length("above").alias("n"), F.col("above"), F.col("inherited"))).alias("b"))
               .select("dir", F.col("b.above").alias("from"), "b.inherited"))
    return rows.join(nearest, "dir", "left").select(
        "doc_id", "path", "own", "similarity", F.coalesce("own", "inherited").alias("license"),
        F.when(F.col("own").isNull(), F.col("from")).alias("licensed_by"))
