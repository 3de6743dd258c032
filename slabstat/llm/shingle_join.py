"""Documents that share most of their word shingles, joined exactly.

Two sets of shingles with a similarity of `percent` or more miss few of each
other's members. So, whatever order all shingles are put in, both sets have a
common member among their first few. Candidates must pass under three orders:

1. by hash. A set of which too few first members occur in any other set has no
   partner and leaves before anything else is done; most documents do.
2. rarest first. Only sets that share one of these are paired, and only where
   enough members are left from there on; so a passage that many documents
   quote pairs nobody who has rarer shingles to offer.
3. by falling hash, tested on each pair before whole sets are compared.

Groups of near copies are not paired up: the sets that share a member are first
compared with one of them, and only sets that are still apart are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import bit_filter, passing, slot_of
from slabstat.llm.components import components
from slabstat.llm.store import read_table, written
from slabstat.llm.words import mix, slices, words_of

SHINGLE, PERCENT = 5, 80
BUCKET_BYTES = 64 << 20  # text whose first members one task compares
_HELD = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NOT_SPACE = np.array([0 if c == 32 or 9 <= c <= 13 else 1 for c in range(256)], np.uint8)
_INFO = "struct<set_key: long, shared: long, doc_id: long, row_key: long, n: long, least: long>"


def _limits(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of `n` members: how many first members to look at, and how many
    of those a partner must at least hold."""
    def lacking(n: np.ndarray) -> np.ndarray:
        return n - (n * percent + 99) // 100
    missing = lacking(n)
    return np.minimum(n, missing + missing // 2 + 1), lacking((n * percent + 99) // 100) // 2 + 1


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes in rising order, laid end
    to end, with the bounds of each text's, and a key of each set."""
    words = words_of(texts, _NOT_SPACE)
    count = np.diff(words.first)
    width = np.minimum(count, shingle)
    hashes = np.append(words.hashes(), np.zeros(shingle, np.uint64))
    starts = np.flatnonzero(np.arange(len(words.doc)) + width[words.doc] <= words.first[words.doc + 1])
    doc, runs = words.doc[starts], np.zeros(len(starts), np.uint64)
    for k in range(shingle):
        runs = np.where(width[doc] > k, mix(runs * _STEP + hashes[starts + k]), runs)
    order = np.lexsort((runs, doc))
    doc, runs = doc[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    doc, runs = doc[new], runs[new]
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs ^ _STEP), dtype=np.uint64)])
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return runs, bounds, np.maximum(keys, 1)


def _firsts(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the first `lengths` members after each bound."""
    return np.repeat(bounds[:-1] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _in_other_sets(members: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (member, set) pairs, sorted, and whether another set has the
    member too."""
    order = np.lexsort((sets, members))
    members, sets = members[order], sets[order]
    same = members[1:] == members[:-1]
    new = np.append(True, ~same | (sets[1:] != sets[:-1]))[:len(members)]
    members, sets = members[new], sets[new]
    same = members[1:] == members[:-1]
    return members, sets, (np.append(same, False) | np.append(False, same))[:len(members)]


def _counted(sets: np.ndarray) -> pa.StructArray:
    keys, shared = np.unique(sets, return_counts=True)
    none = pa.nulls(len(keys), pa.int64())
    return pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(shared), none, none, none, none],
                                      ["set_key", "shared", "doc_id", "row_key", "n", "least"])


def _set_sizes(docs: DataFrame, shingle: int, percent: int, buckets: int) -> DataFrame:
    """Rows of `_INFO`: one per document with its set, and others that say how
    many first members of a set occur in other sets as well. A member that
    several sets of one task hold is sent on once. Within a bucket 32 bits tell
    members apart; where they don't, a set is kept that could have gone."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sets, info, held = [], [], [], 0

        def sent() -> pa.RecordBatch:
            found, owner, shared = _in_other_sets(np.concatenate(members), np.concatenate(sets))
            info.append(_counted(owner[shared]))
            once = np.append(True, found[1:] != found[:-1])[:len(found)]
            found, owner = found[once], np.where(shared, np.uint64(0), owner)[once]
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found = (found // np.uint64(buckets)).astype(np.uint32)
            bounds = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32))
            rows = pa.concat_arrays(info)
            at = int(bucket[0]) if len(bucket) else 0
            return pa.record_batch([
                pa.array(np.arange(buckets)), pa.ListArray.from_arrays(bounds, pa.array(found[order].view(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(owner[order].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.where(np.arange(buckets + 1) > at, len(rows), 0).astype(np.int32)),
                                         rows)], ["bucket", "members", "sets", "info"])

        for whole in batches:
            for batch in slices(whole):
                runs, bounds, keys = shingle_sets(batch.column("text"), shingle)
                n = np.diff(bounds)
                first, least = _limits(n, percent)
                members.append(runs[_firsts(first * (n > 0), bounds)])
                sets.append(np.repeat(keys, first * (n > 0)))
                info.append(pa.StructArray.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.zeros(len(n), np.int64)), batch.column("doc_id"),
                     batch.column("row_key"), pa.array(n), pa.array(least)],
                    ["set_key", "shared", "doc_id", "row_key", "n", "least"]))
                held += len(members[-1]) + len(n)
                if held > _HELD:
                    yield sent()
                    members, sets, info, held = [], [], [], 0
        if info:
            yield sent()

    def compare(table: pa.Table) -> pa.Table:
        flat = [table[c].combine_chunks().flatten() for c in ("members", "sets", "info")]
        _, owner, shared = _in_other_sets(flat[0].to_numpy().view(np.uint32), flat[1].to_numpy().view(np.uint64))
        rows = [flat[2], _counted(owner[shared & (owner != 0)])]
        return pa.concat_tables([pa.Table.from_arrays(r.flatten(), ["set_key", "shared", "doc_id", "row_key", "n", "least"])
                                 for r in rows])

    return docs.mapInArrow(scan, f"bucket long, members array<int>, sets array<long>, info array<{_INFO}>") \
        .groupBy("bucket").applyInArrow(compare, "set_key long, shared long, doc_id long, row_key long, n long, least long")


def _whole_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(set_key, n, members) of each row of `docs`."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                runs, bounds, keys = shingle_sets(batch.column("text"), shingle)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.diff(bounds)),
                                       pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                                pa.array(runs.view(np.int64)))], ["set_key", "n", "members"])

    return docs.select("text").mapInArrow(scan, "set_key long, n long, members array<long>")


def _rare_members(sets: DataFrame, percent: int) -> DataFrame:
    """(member, node, n, reach, common): the rarest members of each set, as many
    as it takes to meet every partner. `reach` counts the shared members from
    this one on, `common` says how widely the set's members are shared."""
    members = sets.select(F.col("set_key").alias("node"), "n", F.explode("members").alias("member"))
    shared = members.groupBy("member").agg(F.count("*").alias("users")).filter("users > 1")
    own = Window.partitionBy("node")
    return members.join(shared, "member") \
        .withColumn("reach", F.row_number().over(own.orderBy(F.desc("users"), F.desc("member")))) \
        .withColumn("common", F.sum("users").over(own) / F.col("n")) \
        .filter(100 * F.col("reach") >= percent * F.col("n")).drop("users")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the (a, b) whose sets share at least `percent`, tested in
    falling order of hashes first. Only sets that occur in a pair move."""
    pairs = written(pairs, "pairs")
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), "set_key", "left_semi")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("members").alias(f"{name}_members"),
                           F.expr(f"int(n - (n * {percent} + 99) div 100) + 1").alias(f"{name}_tail"))
    tail = lambda name: f"slice({name}_members, -{name}_tail, {name}_tail)"
    both = pairs.join(side("a"), "a").join(side("b"), "b").filter(F.expr(f"arrays_overlap({tail('a')}, {tail('b')})"))
    common = F.size(F.array_intersect("a_members", "b_members"))
    return both.withColumn("common", common).filter(
        100 * F.col("common") >= percent * (F.size("a_members") + F.size("b_members") - F.col("common"))).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different sets that connect all similar ones.

    All sets that share a rare member are first compared with the one among
    them whose members are shared most widely, as an unedited original's are.
    Then sets that are still apart are paired, with the largest connected part
    of each list as one side only.
    """
    rare = written(_rare_members(sets, percent), "rare-shingles")
    x, fits = rare.alias("x"), (100 + percent) * F.least("x.reach", "y.reach") >= percent * (F.col("x.n") + F.col("y.n"))

    def found(joined: DataFrame) -> DataFrame:
        pairs = joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        return written(_similar(pairs, sets, percent), "links")

    centre = rare.groupBy("member").agg(F.max_by(F.struct("node", "n", "reach"), F.struct("common", "node")).alias("y"))
    near = found(x.join(centre.select("member", "y.*").alias("y"), "member").filter((F.col("x.node") != F.col("y.node")) & fits))
    placed = rare.join(components(near), "node", "left").select(*rare.columns, F.coalesce("component", "node").alias("part"))
    parts = placed.groupBy("member", "part").agg(F.count("*").alias("size")).groupBy("member") \
        .agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    apart = written(placed.join(parts, "member"), "apart")
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.filter("part != main").join(y, F.expr(
        "x.member = y.member and x.part != y.part and (y.part = y.main or x.node < y.node)") & fits)
    return near.unionByName(found(rest))


def shingle_join(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    A document's set holds its distinct runs of `shingle` words, with A-Z in
    lower case; a text with fewer words is one run. Documents link when their
    sets share at least `percent` of their union, and `component_id` is the
    smallest doc_id reachable. Null texts and texts without words have empty
    sets and link with nothing. Shingles and sets are told apart by 64-bit
    hashes. Null ids are never the smallest unless a group has no other.

    Texts never move: those worth reading again are found by a filter of fixed
    size. The fuller it is, the more sets without a partner are read as well.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                       .alias("row_key"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = written(_set_sizes(rows, shingle, percent, max(parts, size // BUCKET_BYTES)), "set-sizes")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    classes = seen.groupBy("set_key").agg(
        F.sum("shared").alias("shared"), F.max("n").alias("n"), F.max("least").alias("least"),
        F.min_by("row_key", F.when(F.col("n").isNotNull(), by_id)).alias("row_key"), F.min("doc_id").alias("first_id"))
    chosen = written(classes.filter("n > 0 and shared >= least").select("row_key"), "chosen")
    slots = bit_filter(chosen.select(slot_of(F.col("row_key")).alias("slot")).distinct())
    tested = passing(rows.withColumn("slot", slot_of(F.col("row_key"))), "slot", slots).filter("passes")
    sets = written(_whole_sets(tested, shingle), "shingle-sets")
    found = seen.filter(F.col("n").isNotNull()).select("doc_id", "set_key", "n")
    named = classes.join(components(_links(sets, percent)), F.col("set_key") == F.col("node"), "left") \
        .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(named.join(least, "component").select("set_key", "component_id"), "set_key").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_join_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with the size of its shingle set and its group."""
    return shingle_join(read_table(spark, root, "documents"))
