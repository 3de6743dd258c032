"""Exact duplicate texts, found through a two-pass Bloom filter.

The first pass hashes every text to a filter slot and keeps the slots that two
or more rows hit. The second pass tests every row against that filter: a row
that fails it has no copy and passes straight through. Only the others, by
their digests, are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import BITS, bit_filter, passing, slot_of
from slabstat.llm.store import read_table, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))).cast("binary"), 256)


def _with_slots(digests: DataFrame, bits: int) -> DataFrame:
    return digests.withColumn("slot", slot_of(F.xxhash64("digest"), bits))


def _repeated(rows: DataFrame) -> DataFrame:
    """The filter of slots that more than one row hits."""
    return bit_filter(rows.groupBy("slot").count().filter("count > 1").select("slot"))


def exact_copies(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest), one row per row of `docs`.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. The largest doc_id of a group stays. Rows that repeat both doc_id
    and text count in `group_size`, and one of them is kept. A null doc_id is
    kept only in a group without any other.
    """
    rows = written(_with_slots(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")),
                               bits), "digests")
    tested = passing(rows, "slot", _repeated(rows))
    alone = tested.filter("not passes").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    maybe = tested.filter("passes").groupBy("digest", "doc_id").agg(F.count("*").alias("same"))
    groups = maybe.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("same").alias("group_size"))
    members = maybe.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", "digest", F.explode(F.sequence(F.lit(1), F.col("same"))).alias("nth"))
    return alone.unionByName(members.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).drop("nth"))


def drop_exact_copies(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows of `docs` that stay: one per text, all columns unchanged.

    Rows without a copy are never shuffled. Of rows that share text and
    doc_id, the one with the largest other columns stays.
    """
    digest = text_digest(F.col("text"))
    rows = written(docs.select(slot_of(F.xxhash64(digest), bits).alias("slot")), "slots")
    repeated = _repeated(rows)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), digest.alias("digest"))
    tested = passing(_with_slots(packed, bits), "slot", repeated)
    order = F.struct(F.col("doc.doc_id").cast("long").alias("first"), F.xxhash64("doc").alias("then"))
    best = tested.filter("passes").groupBy("digest").agg(F.max_by("doc", order).alias("doc"))
    return tested.filter("not passes").select("doc.*").unionByName(best.select("doc.*"))


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with the copy that stays and its group's size."""
    return exact_copies(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w
         AND row_number() OVER (PARTITION BY t ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(t) AS text_sha256
FROM texts WINDOW w AS (PARTITION BY t)
"""
