import os

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from slabstat.llm import exact_copies as X


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(X.exact_copy_report(spark, root), X.EXACT_COPIES_SQL, root)


ROWS = [(1, "Same Text"), (5, "same text"), (5, "same text"), (2, "É"), (3, "é"), (4, None), (6, ""),
        (None, "lone"), (None, "SAME text"), (7, "long " * 50000), (8, "LONG " * 50000), (9, "k"), (10, "K")]


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_odd_rows_with_a_full_and_a_sparse_filter(spark, documents, bits):
    docs = documents(ROWS).withColumn("slot", F.lit(1)).withColumn("digest", F.lit("x")).withColumn("doc", F.lit(2))
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in X.exact_copies(docs, bits).collect())
    assert got == sorted([(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, False), (0, 5, 4, False), (2, 2, 1, True),
                          (3, 3, 1, True), (4, 6, 2, False), (6, 6, 2, True), (0, 0, 1, True), (7, 8, 2, False),
                          (8, 8, 2, True), (9, 9, 1, True), (10, 10, 1, True)])
    kept = X.drop_exact_copies(docs, bits)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 8, 9, 10]


def test_empty_table(spark, documents):
    assert X.exact_copies(documents([])).collect() == []
    assert X.drop_exact_copies(documents([])).collect() == []
