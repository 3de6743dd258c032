"""SimHash fingerprints of texts, and near-duplicate groups over them.

Two fingerprints link when they differ in at most three bits. Cut into two
halves of 32 bits, one half then differs in at most one bit, so both halves
agree once that bit is masked. Every fingerprint is indexed under its halves
with each single bit masked in turn; an equality join on the masked halves
finds all candidates and a bit count verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import bit_filter, passing, slot_of
from slabstat.llm.components import components
from slabstat.llm.store import read_table, written

MAX_BITS = 3
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of one text, 0 for a text without words.

    ASCII letters are lower-cased, words are runs between ASCII white space,
    and every run of `shingle` words counts as often as it occurs. A text with
    fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    form = b" ".join([b"%b"] * width)
    runs = zip(*(islice(words, at, None) for at in range(width)))
    total, counts = len(words) - width + 1, np.zeros(64, np.int64)
    while block := b"".join([xxhash.xxh64_digest(form % run, HASH_SEED) for run in islice(runs, _BLOCK)]):
        counts += np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > total else "0" for c in counts), 2)


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, row_key, fp) of every row of `docs`: `fp` holds the 64 bits as a
    bigint, `row_key` tells rows apart whose ids repeat."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "row_key", "fp"])

    return docs.select(F.col("doc_id").cast("long"), _row_key(), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, row_key long, fp long")


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key")


def _masked_halves(prints: DataFrame) -> DataFrame:
    """The index: one row per half and masked bit, `side` being that bit, and
    one per whole half (side null). The key packs mask, half and bits exactly."""
    half = F.when(F.col("at") % 32 == F.col("at"), F.col("fp").bitwiseAND(0xFFFFFFFF)) \
        .otherwise(F.shiftrightunsigned("fp", 32))
    whole = F.when(F.col("at") == 64, F.col("fp").bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned("fp", 32))
    bit = F.expr("shiftleft(1L, cast(at % 32 as int))")
    rows = prints.select("fp", "crowded", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("at"))
    masked = F.col("at") < 64
    return rows.select(
        "fp", "crowded",
        F.when(masked, (half.bitwiseAND(bit) != 0).cast("int")).alias("side"),
        (F.expr("shiftleft(cast(at as bigint), 32)")
         + F.when(masked, half.bitwiseAND(F.bitwise_not(bit))).otherwise(whole)).alias("key"))


def _links_by_index(prints: DataFrame, bits: int) -> DataFrame:
    """Verified links of which at least one end is not crowded.

    The index has 66 rows per fingerprint, while its estimated size is that of
    the fingerprints alone, so the joins ask for a merge: a side taken for small
    would be gathered whole in one place.
    """
    index = _masked_halves(prints)
    zero = index.filter("side = 0 or side is null").select("key", F.col("fp").alias("a"), F.col("crowded").alias("a_crowded"))
    one = index.filter("side = 1 or side is null").select("key", F.col("fp").alias("b"), F.col("crowded").alias("b_crowded"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits) & (F.col("a") != F.col("b"))
    loose = zero.filter("not a_crowded").join(one.hint("merge"), "key").filter(near)
    rest = zero.filter("a_crowded").join(one.filter("not b_crowded").hint("merge"), "key").filter(near)
    return loose.select("a", "b").unionByName(rest.select("a", "b"))


def _links_in_crowds(crowd: DataFrame) -> DataFrame:
    """Links that connect all crowded fingerprints at most three bits apart,
    without pairing them up.

    Between two such fingerprints lies a value one bit from one and two bits
    from the other. For every value, all fingerprints within two bits of it
    link to the smallest one within one bit; any two joined so differ in three
    bits at most. These values outnumber the fingerprints by far, so here too
    the join asks for a merge.
    """
    bit = "transform(sequence(0, 63), i -> shiftleft(1L, i))"
    one = f"concat(array(0L), {bit})"
    two = f"concat({one}, flatten(transform({bit}, (x, i) -> transform(slice({bit}, i + 2, 64), y -> x | y))))"
    around = lambda masks: crowd.select("fp", F.explode(F.expr(masks)).alias("mask")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))
    least = around(one).groupBy("value").agg(F.min("fp").alias("b"))
    return around(two).join(least.hint("merge"), "value").filter("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, crowd: int = 128) -> DataFrame:
    """(doc_id, row_key, fp, component, component_id) for every row of `docs`
    (doc_id, text).

    `component_id` is the smallest doc_id reachable over links of at most three
    differing bits. Rows with equal fingerprints count once in the search. Where
    more than `crowd` distinct fingerprints share a half, they are linked
    through common neighbouring values instead of pairwise, which finds the
    same groups. Null and empty texts share fingerprint 0 and link like any
    other. Null ids are never the smallest unless a group has no other.
    """
    rows = written(add_fingerprints(docs, shingle), "fingerprints")
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    halves = first.select("fp", F.explode(F.array(F.col("fp").bitwiseAND(0xFFFFFFFF),
                                                  F.shiftrightunsigned("fp", 32) + (1 << 32))).alias("half"))
    full = halves.groupBy("half").count().filter(F.col("count") > crowd).select("half")
    crowded = halves.join(full, "half", "left_semi").select("fp").distinct().withColumn("crowded", F.lit(True))
    prints = written(first.join(crowded, "fp", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))), "prints")
    links = _links_by_index(prints, MAX_BITS)
    hot = prints.filter("crowded")
    if not hot.isEmpty():
        links = links.unionByName(_links_in_crowds(hot))
    label = components(links)
    named = prints.join(label, prints.fp == label.node, "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(least, "component").select("fp", "component", "component_id"), "fp") \
        .select("doc_id", "row_key", "fp", "component", "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of `docs` that stay: one per near-duplicate group, the one with
    the smallest doc_id, all columns unchanged. Rows in no group pass without a
    shuffle, nulls among the ids come last."""
    rows = written(near_duplicates(docs, shingle).select("row_key", "component"), "near-copies")
    groups = rows.groupBy("component").count().filter("count > 1").select("component")
    members = written(rows.join(groups, "component").select(F.col("row_key").alias("member"), "component").distinct(), "members")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _row_key())
    tested = passing(packed.withColumn("slot", slot_of(F.col("row_key"))), "slot",
                     bit_filter(members.select(slot_of(F.col("member")).alias("slot")).distinct()))
    order = F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id"), F.xxhash64("doc").alias("then"))
    maybe = tested.filter("passes").join(members, F.col("row_key") == F.col("member"), "left") \
        .groupBy(F.col("component").isNull(), F.coalesce("component", "row_key")).agg(F.min_by("doc", order).alias("doc"))
    return tested.filter("not passes").select("doc.*").unionByName(maybe.select("doc.*"))
