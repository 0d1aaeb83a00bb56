"""From raw documents to token ids: poor, toxic, repeated and contaminated documents are taken out.

``run`` applies the stages to a folder's documents. Each stage is written as a Parquet table in the
cluster's shared folder and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm import decontamination, quality_grades, sentencepiece_codec, simhash, toxicity
from trackspark.llm.jobs import document_ratings
from trackspark.session import job_dir
from trackspark.sources.tables import read_table


#: The column that tells rows apart within a stage.
ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, stored so that it stays the same: a ``doc_id`` may be null or repeated."""
    path = job_dir(spark, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose number is in ``kept``."""
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the quality classifier grades as good text."""
    return quality_grades.keep_good(docs, document_ratings(read_table(spark, folder, "labels")))


def harmless_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out documents that the toxicity classifier predicts to be toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates: that with the smallest id, if any has one."""
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    return _only(rows, groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(f"first.{ROW}"))


def unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out documents that hold a passage of the benchmark."""
    rows = _numbered(spark, docs)
    hits = decontamination.benchmark_hits(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return _only(rows, hits.where("NOT contaminated").select(F.col("doc_id").alias(ROW)))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds SentencePiece ids to every document and checks that they decode to its text."""
    return sentencepiece_codec.encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_text),
    ("toxicity", harmless_text),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_text),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        out = job_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
