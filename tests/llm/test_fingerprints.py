import random

import pytest
import xxhash
from pyspark.sql import functions as F

from slabstat.llm import components as C
from slabstat.llm import fingerprints as FP


def plain_simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "É é x y z a\x0bb a b c a b c",
                                  "w " * 70000])
def test_simhash_by_definition(text):
    assert FP.simhash(text) == plain_simhash(text)


def union_find(values, bits):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_groups_match_all_pairs(spark, monkeypatch, crowd):
    """Random walks of one to five flipped bits, so that many pairs lie just
    within and just beyond the limit, in crowds of any size."""
    rng = random.Random(crowd)
    values = [0]
    for _ in range(160):
        v = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64) - 2**63
        for _ in range(rng.randint(1, 5)):
            bit = rng.randrange(64)
            v ^= 1 << bit if bit < 63 else -1 << 63
        values.append(v)
    rows = [(i, v) for i, v in enumerate(values)] + [(900, values[5]), (None, values[7])]
    table = spark.createDataFrame(rows, "doc_id long, fp long").withColumn("row_key", F.xxhash64("doc_id"))
    monkeypatch.setattr(FP, "add_fingerprints", lambda docs, shingle: docs)
    got = {(r.doc_id, r.fp): r.component_id for r in
           FP.near_duplicates(table, crowd=crowd).collect()}
    tops = union_find(set(values), 3)
    least = {}
    for i, v in rows:
        if i is not None:
            least[tops[v]] = min(i, least.get(tops[v], i))
    assert got == {(i, v): least[tops[v]] for i, v in rows}


def joins_in_one_place(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    return "BroadcastHashJoin" in plan


def test_index_of_fingerprints_is_never_gathered(spark, tmp_path):
    """A stored table looks small, the index made from it is 66 times as long."""
    spark.range(500).select(F.xxhash64("id").alias("fp"), (F.col("id") % 2 == 0).alias("crowded")).write.parquet(f"{tmp_path}/p")
    prints = spark.read.parquet(f"{tmp_path}/p")
    assert not joins_in_one_place(FP._links_by_index(prints, 3))
    assert not joins_in_one_place(FP._links_in_crowds(prints))


def test_long_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 5), (8, 7), (7, 8)]
    got = dict(C.components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7, 8: 7}


def test_empty_table_and_clashing_columns(spark, documents):
    assert FP.near_duplicates(documents([])).collect() == []
    docs = documents([(2, "a b c d"), (1, "A  b c D"), (3, None), (4, ""), (4, ""), (None, "x")]) \
        .withColumn("fp", F.lit("mine")).withColumn("component_id", F.lit(0)).withColumn("node", F.lit(0))
    got = {(r.doc_id, r.component_id) for r in FP.near_duplicates(docs).collect()}
    assert got == {(2, 1), (1, 1), (3, 3), (4, 3), (None, None)}
    kept = FP.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
