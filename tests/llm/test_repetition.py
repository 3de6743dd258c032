import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slabstat.llm import repetition as R


def plain_runs(words, least):
    """Every run by definition: each period, each stretch that keeps it."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def random_texts(rng, count):
    for _ in range(count):
        alphabet = "abcdef"[:rng.randint(1, 6)]
        words = [rng.choice(alphabet) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(words))
            piece = words[at:at + rng.randint(1, 12)]
            words[at:at] = piece * rng.randint(1, 5)
        yield words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_the_definition(least):
    """Many short texts over few words, laid end to end."""
    texts = list(random_texts(random.Random(least), 600))
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = np.array([ord(w) for t in texts for w in t], np.int64)
    first = np.cumsum([0] + [len(t) for t in texts])
    got = [[] for _ in texts]
    for start, length, period in R.find_runs(words, doc, least).tolist():
        got[doc[start]].append((start - int(first[doc[start]]), length, period))
    assert got == [plain_runs(t, least) for t in texts]


def test_fibonacci_words_and_long_loops():
    a, b = "a", "ab"
    while len(b) < 1500:
        a, b = b, b + a
    for words in (b, "x" * 3000, "ab" * 900 + "aab" * 500, "abcab" * 300 + "c"):
        codes = np.frombuffer(words.encode(), np.uint8).astype(np.int64)
        got = [tuple(r) for r in R.find_runs(codes, np.zeros(len(codes), np.int64), 2).tolist()]
        assert got == plain_runs(words, 2)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_on_odd_rows(spark, documents):
    loop = "go on\tand " * 5 + "stop"
    docs = documents([(1, loop), (1, loop), (2, None), (3, ""), (4, " \n"), (5, "only a few words"), (None, "É " * 12),
                      (7, "É é " * 7), (8, "w " * 200000)]) \
        .withColumn("runs", F.lit("mine")).withColumn("collapsed", F.lit(0))
    rows = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
            for r in R.run_report(docs).collect()}
    none = (0, None, None, None, None, digest(""))
    assert rows == {
        (1, 1, 0, 15, 3, 5000, digest("0,15,3\n"), digest("go on and stop")),
        (2, *none, digest("")), (3, *none, digest("")), (4, *none, digest("")),
        (5, *none, digest("only a few words")),
        (None, 1, 0, 12, 1, 12000, digest("0,12,1\n"), digest("É")),
        (7, 1, 0, 14, 2, 7000, digest("0,14,2\n"), digest("É é")),
        (8, 1, 0, 200000, 1, 200000000, digest("0,200000,1\n"), digest("w"))}
    assert R.run_report(docs).count() == 9
    assert R.run_report(docs.limit(0)).collect() == []


def test_the_first_of_equally_long_runs_is_named(spark, documents):
    row = R.run_report(documents([(1, "a b " * 6 + "x " + "c d " * 6)])).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 12, 2)
