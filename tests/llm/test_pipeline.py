from collections import Counter

import corpus_pipeline as P


def test_stages_keep_columns_and_narrow_down(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left, ids = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in P.STAGES[:-1]:
        left = stage(spark, left, root).checkpoint()
        assert left.columns == docs.columns
        now = {r.doc_id for r in left.select("doc_id").collect()}
        assert now <= ids, name
        ids = now
    assert 0.7 * docs.count() < len(ids) < 0.95 * docs.count()
    final = P.run(spark, root).collect()
    assert {r.doc_id for r in final} <= ids and max(Counter(r.doc_id for r in final).values()) == 1
    assert {r.repeats for r in final} <= {1, 2, 3}


def test_odd_documents_pass_through(spark, odd_root):
    assert P.run(spark, odd_root).count() > 0
