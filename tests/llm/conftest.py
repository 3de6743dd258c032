import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])


@pytest.fixture()
def documents(spark):
    """Makes a documents table of (doc_id, text[, source]) rows."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows],
                                     DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def large_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
