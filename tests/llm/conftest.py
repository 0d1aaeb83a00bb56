import os

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with nulls, empty and long texts, and repeated rows and texts."""
    long = " ".join(f"word{i % 977} und{i % 13}" for i in range(20_000))
    near = [f"w{i}" for i in range(400)]
    rows = [(1, "The cat sat. On a mat!"), (2, None), (3, ""), (4, " \n\t "), (5, long), (6, "The cat sat. On a mat!"),
            (6, "The cat sat. On a mat!"), (7, "one two"), (8, "Éa éa # * x | y\nline\nline\n\nline"), (9, long + " end"),
            (10, " ".join(near)), (11, " ".join(near[:-1] + ["other"])), (None, "no id here at all")]
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], DOCS).withColumn("word", F.lit("clash")).withColumn("key", F.lit(1))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
