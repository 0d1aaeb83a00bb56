"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("same", [None, 1])
def test_rows_with_one_id_are_told_apart(spark, sf, same):
    """Made-up texts: far from each other but for one near copy, then one with a benchmark passage."""
    texts = [" ".join(f"{c}{i}" for i in range(200)) for c in "abcdef"]
    rows = spark.createDataFrame([(same, t) for t in [*texts, texts[0] + " end"]], "doc_id bigint, text string")
    left = [r.text for r in corpus_pipeline.one_of_each(spark, rows, sf).collect()]
    assert len(left) == 6 and {*texts[1:]} < {*left}
    passage = spark.read.parquet(f"{sf}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    rows = spark.createDataFrame([(same, t) for t in [*texts, passage]], "doc_id bigint, text string")
    assert sorted(r.text for r in corpus_pipeline.unseen_text(spark, rows, sf).collect()) == texts


@pytest.mark.parametrize("stage", [corpus_pipeline.good_text, corpus_pipeline.harmless_text])
def test_verdicts_hold_for_rows_without_id(spark, sf, stage):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    left = stage(spark, docs.union(docs.withColumn("doc_id", F.lit(None).cast("bigint"))), sf).select("doc_id", "text").collect()
    named, unnamed = (sorted(r.text or "" for r in left if (r.doc_id is None) == k) for k in (False, True))
    assert named == unnamed and 0 < len(named) < docs.count()
