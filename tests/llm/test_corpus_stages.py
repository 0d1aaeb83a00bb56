"""The corpus pipeline from start to end, and its in-place filters."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from trackspark.llm import jobs, quality_grades, toxicity


def test_run_equals_the_single_verdicts(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, sf).collect()}
    good = {r.doc_id for r in jobs.grade_documents(spark, sf).where("kept").collect()}
    assert 0 < len(left) < docs.count() and set(left) <= good
    assert all(r.parity and r.n_tokens == len(r.token_ids) for r in left.values())
    assert {i: r.text for i, r in left.items()} == {r.doc_id: r.text for r in docs.where(F.col("doc_id").isin(list(left))).collect()}


def test_filters_keep_rows_as_they_are(docs, no_docs, spark):
    """Without labels nothing is toxic or poor, so every row must come back, odd ones included."""
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, grade int")
    more = docs.withColumn("_row", F.lit(None).cast("array<int>"))
    rows = lambda df: Counter(map(str, df.collect()))
    for keep in (toxicity.drop_toxic, quality_grades.keep_good):
        assert rows(keep(more, labels)) == rows(more) and keep(more, labels).schema == more.schema
        assert keep(no_docs, labels).count() == 0


def test_rare_insult_stays_learned_with_more_labels():
    """Made-up texts: one in 50 toxic ones holds the rare insult, the others a common one."""
    for n in (500, 5000):
        toxic = [{b"oaf%d" % i, b"common", b"blockhead" if i % 50 == 0 else b"numskull"} for i in range(n)]
        clean = [{b"word%d" % i, b"common"} for i in range(2 * n)]
        assert {b"blockhead", b"numskull"} <= set(toxicity._witnesses(toxic, clean)) and b"common" not in toxicity._witnesses(toxic, clean)
