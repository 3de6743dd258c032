"""From raw documents to a training mix.

Five stages, each over all rows that the one before kept: documents of poor
quality go, then exact copies, near copies and documents that hold benchmark
items; the rest is mixed to the sources' target weights. Every stage but the
last returns the columns of ``documents``; the last adds `repeats`, how often
the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.decontamination import drop_contaminated
from slabstat.llm.exact_copies import drop_exact_copies
from slabstat.llm.fingerprints import keep_one_per_group
from slabstat.llm.mixing import mixed
from slabstat.llm.quality import keep_good
from slabstat.llm.store import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, labels)


def single_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", single_texts),
    ("near copies", one_of_similar_texts),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``, with a written table between
    them."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
