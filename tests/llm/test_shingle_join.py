import random
import re

import pytest
from pyspark.sql import functions as F

from slabstat.llm import shingle_join as S


def plain_groups(rows, percent=80):
    """(doc_id, set size, smallest id reachable) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                top[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(sets[i]), least.get(root(i))) for i, (doc, _) in enumerate(rows)), key=str)


def invented(rng, count):
    """Texts made up of edited copies of a few texts, with shared passages."""
    word = lambda: f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(60)] for _ in range(3)]
    texts = [[word() for _ in range(rng.randint(1, 90))] for _ in range(6)]
    texts.append(texts[0] + passages[0] * 3)
    for _ in range(count):
        text = list(rng.choice(texts if rng.random() < 0.5 else texts[-1:]))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = word()
        if rng.random() < 0.3:
            text[rng.randrange(len(text)):] = rng.choice(passages)
        if rng.random() < 0.7:
            texts.append(text)
        yield rng.choice(["", " "]) + rng.choice([" ", "\n\t"]).join(t.upper() if rng.random() < 0.1 else t for t in text)


@pytest.mark.parametrize("seed", range(2))
def test_groups_match_all_pairs(spark, seed):
    """Chains and crowds of near copies among texts that share passages."""
    rows = [(100 - i, t) for i, t in enumerate(invented(random.Random(seed), 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted((tuple(r) for r in S.shingle_join(docs).collect()), key=str) == plain_groups(rows)


def test_exactly_at_the_limit(spark):
    """8 shingles of 10 in common link two texts, 8 of 11 do not."""
    words = [f"w{i}" for i in range(13)]
    rows = [(1, " ".join(words[:12])), (2, " ".join(words[:12] + ["x", "y"])), (3, " ".join(words[:12] + ["z"] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in S.shingle_join(docs).collect())
    assert got == plain_groups(rows)
    assert [r[2] for r in got] == [1, 1, 3]


def test_odd_rows(spark, documents):
    rows = [(4, "One two"), (3, "one  TWO"), (7, "one two three"), (5, None), (6, ""), (6, ""), (8, " \n"), (None, "one two"),
            (None, "alone"), (9, "é É a b c d"), (9, "é É a b c d"), (2, "w " * 300000), (1, "W " * 7)]
    docs = documents(rows).withColumn("n", F.lit("mine")).withColumn("set_key", F.lit(1)).withColumn("a", F.lit(0))
    assert sorted((tuple(r) for r in S.shingle_join(docs).collect()), key=str) == plain_groups(rows)


def test_empty_table(spark, documents):
    assert S.shingle_join(documents([])).collect() == []


def test_stored_documents(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    got = S.shingle_join_report(spark, small_root).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_groups(rows)
