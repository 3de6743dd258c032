import random

import pytest
from pyspark.sql import functions as F

from slabstat.llm import tokens as T


@pytest.fixture(scope="module")
def ranks():
    return T.default_ranks()


PIECES = ["word", " ", "  ", "\n", " \n ", "don't", "it's", "É", "12345", " 7", "...", "\t", "x" * 50, " the", "", "'", "s ", "😀", " a b c d e f"]


@pytest.mark.parametrize("seed", range(12))
def test_counts_after_edits_equal_a_full_count(ranks, monkeypatch, seed):
    monkeypatch.setattr(T, "SEGMENT", 8)
    rng, count = random.Random(seed), T.counter(ranks)
    text = "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 60, 300])))
    tree = T.TokenTree(text, count)
    for _ in range(80):
        start, removed = rng.randint(-1, len(text) + 3), rng.choice([0, 0, 1, 2, 9, 70])
        new = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4)))
        tree.edit(start, removed, new)
        start = min(max(start, 0), len(text))
        text = text[:start] + new + text[start + removed:]
        assert "".join(tree.parts) == text and tree.tokens[1] == count(text)
        assert sum(t for _, t in tree.segments()) == tree.tokens[1]


def test_small_edits_encode_little(ranks):
    tree = T.TokenTree("some words " * 50000, T.counter(ranks))
    tree.encoded = 0
    tree.edit(300000, 3, "new")
    assert 0 < tree.encoded < 5 * T.SEGMENT


def test_recount(spark, documents, ranks):
    count = T.counter(ranks)
    docs = documents([(1, "one two three"), (2, None), (3, ""), (4, "same"), (4, "same"), (None, "lone")]) \
        .withColumn("slot", F.lit(1)).withColumn("tokens", F.lit("t"))
    edits = spark.createDataFrame([(1, 2, 0, 3, "ONE"), (1, 1, 0, 0, "x "), (2, 1, 5, 5, "new text"), (4, 1, 4, None, None),
                                   (99, 1, 0, 0, "x"), (None, 1, 0, 0, "x")],
                                  "doc_id long, seq int, start int, removed int, inserted string")
    trees = T.token_trees(docs, ranks)
    got = sorted(((r.doc_id or 0), r.text or "", r.n_edits, r.tokens_before) for r in T.recount(trees, edits, ranks).collect())
    assert got == sorted([(1, "ONEne two three", 2, count("one two three")), (2, "new text", 1, 0), (3, "", 0, 0),
                          (4, "same", 1, 1), (4, "same", 1, 1), (0, "lone", 0, count("lone"))])
    assert all(r.tokens == count(r.text or "") for r in T.recount(trees, edits, ranks).collect())
    assert T.recount(trees.limit(0), edits, ranks).collect() == []
    assert T.recount(trees, edits.limit(0), ranks).count() == 6
