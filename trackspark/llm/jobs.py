"""The operators applied to a folder of tables; each job takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm import bpe_codec, decontamination, filter_audit, language_model, periodic_runs, quality_grades, quality_rules, sentencepiece_codec, simhash, toxicity, url_rules
from trackspark.sources.tables import read_table

#: URL rules as host, path and verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and unigram scores of all documents."""
    return language_model.score_language_model(read_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, decoded again and compared with the library's own."""
    return sentencepiece_codec.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The block or allow rule of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match_url_rules(read_table(spark, folder, "pages"), rules)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    return quality_grades.grade_quality(read_table(spark, folder, "documents"), document_ratings(read_table(spark, folder, "labels")))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def check_document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, with a digest of the items found."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def encode_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    coded = bpe_codec.decode_bpe(bpe_codec.encode_bpe(read_table(spark, folder, "documents")))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from the documents of a language, in every order of the filters."""
    return filter_audit.audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """How often the documents repeat a passage on the spot: the longest run, and digests of all runs and of the text without repeats."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
