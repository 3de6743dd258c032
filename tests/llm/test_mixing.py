import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slabstat.llm import mixing as M


def test_quotas_stop_at_three_times_the_size():
    assert M.shared_out({"a": 10, "b": 90}, {"a": 5, "b": 2}) == {"a": 30.0, "b": 70.0}
    assert M.shared_out({"a": 0, "b": 0}, {"a": 5, "b": 2}) == {"a": 0.0, "b": 0.0}
    got = M.shared_out({"a": 1, "b": 10, "c": 989}, {"a": 5, "b": 5, "c": 1})
    assert got == {"a": 3.0, "b": 30.0, "c": 967.0}


def test_flow_is_cheapest():
    """Against every split of the shared set in steps of ten words."""
    sets, quotas = [(("a",), 100), (("b",), 50), (("a", "b"), 60)], {"a": 150.0, "b": 140.0}
    cost = lambda words, size: sum(n * min(max(words - n * size, 0), size) for n in range(3))
    best = min(cost(150 - x, 100) + cost(140 - y, 50) + cost(x + y, 60)
               for x in range(0, 151, 10) for y in range(0, 141, 10) if 150 - x <= 300 and 140 - y <= 150 and x + y <= 180)
    taken = M.route(sets, quotas)
    assert sum(taken) == pytest.approx(290)
    assert sum(cost(t, s) for t, (_, s) in zip(taken, sets)) == pytest.approx(best)


def check(rows):
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    weights = {s: M.WEIGHTS[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    want = M.shared_out(size, weights)
    for r in rows:
        assert r.source_size == size[r.source] and r.target == pytest.approx(want[r.source])
    return size, taken, target


def test_report_meets_the_targets(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    got = M.mixing_report(spark, root)
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = got.join(docs, "doc_id").collect()
    for r in rows:
        assert r["size"] == len((r.text or "").encode().split())
    _, taken, target = check(rows)
    for s in target:
        assert abs(taken[s] - target[s]) <= 0.03 * target[s], (s, taken[s], target[s])
    again = M.mixing_report(spark, root).select("doc_id", "taken").collect()
    assert sorted(again) == sorted((r.doc_id, r.taken) for r in rows)


def test_overlapping_sources_and_odd_rows(spark, documents):
    rng = random.Random(3)
    docs = documents([(i, "w " * rng.randint(1, 30), rng.choice(["a", "b", "a,b", None])) for i in range(600)]
                     + [(700, None, "a"), (701, "", "c"), (5, "one two", "a"), (5, "one two", "a"), (None, "x y", None)]) \
        .withColumn("size", F.lit(1)).withColumn("mix", F.lit(2)).withColumn("plan", F.lit(3))
    got = M.mixed(docs, F.coalesce(F.split("source", ","), F.array(F.lit(None).cast("string"))))
    assert got.columns == [*docs.columns, "repeats"]
    rows = got.collect()
    assert {r.repeats for r in rows} <= {1, 2, 3} and not {700, 701} & {r.doc_id for r in rows}
    total = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(sum(len(r.text.split()) * r.repeats for r in rows) - total) < 0.02 * total
    assert M.mixed(docs.limit(0)).collect() == []
