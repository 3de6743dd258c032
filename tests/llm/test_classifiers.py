import pytest
from pyspark.sql import functions as F

from slabstat.llm import quality, toxicity

REPORTS = [(quality.quality_report, "quality", 0.97), (toxicity.toxicity_report, "toxic", 0.93)]


@pytest.mark.parametrize("report,label,least", REPORTS, ids=["quality", "toxicity"])
def test_held_out_accuracy(spark, large_root, report, label, least):
    labels = spark.read.parquet(f"{large_root}/labels.parquet")
    rows = report(spark, large_root).filter("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "w " * 60000), (3, "w"), (None, "x")]).withColumn("score", F.lit("mine"))
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    for module in (quality, toxicity):
        rows = module.score(docs, module.fit(docs, none)).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert module.score(docs.limit(0), module.fit(docs.limit(0), none)).collect() == []
    assert quality.keep_good(docs, none).columns == docs.columns
