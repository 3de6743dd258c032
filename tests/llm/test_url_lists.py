import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from slabstat.llm import url_lists as U

START = datetime(2023, 1, 1)


def patterns(url):
    rest = url.split("://", 1)[-1].split("?")[0].split("#")[0]
    host, _, path = rest.partition("/")
    host = host.lower().split("@")[-1].split(":")[0]
    steps = [s for s in path.split("/") if s]
    labels = host.split(".")
    return {".".join(labels[i:]) for i in range(len(labels))} | \
        {"/".join([host, *steps[:i + 1]]).lower() for i in range(len(steps))}


def brute_force(url, at, entries):
    best = None
    if url is None or at is None:
        return None
    for p in patterns(url):
        past = [(e[2], e[1] or "") for e in entries if e[0] == p and e[2] is not None and e[2] <= at]
        if past and max(past)[1]:
            best = max(best or (0, ""), (len(p), p, max(past)[1], max(past)[0]))
    return best


def test_matches_brute_force(spark):
    rng = random.Random(5)
    urls = [f"http://{h}/{p}" for h in ("a.example.com", "www.b.example.com", "B.example.com:80", "c.example.org")
            for p in ("", "x", "x/y?q=1", "x/y/z#top", "x//y")] + ["", "no-scheme.example.com/x"]
    names = sorted(set().union(*(patterns(u) for u in urls if u)))
    when = lambda: START + timedelta(hours=rng.randrange(24 * 500))
    entries = [(rng.choice(names), rng.choice(["block", "allow", None]), when()) for _ in range(150)]
    entries += [("a.example.com", rng.choice(["block", None]), when()) for _ in range(150)] + entries[:5]
    entries += [(None, "block", START), ("x", "block", None)]
    rows = [(i, rng.choice(urls), when()) for i in range(400)] + [(900, None, START), (901, urls[0], None), (1, urls[1], entries[0][2])]
    captures = spark.createDataFrame(rows + rows[:3], "page_id long, url string, fetched_at timestamp") \
        .withColumn("pattern", F.lit("own")).withColumn("blocked", F.lit("old"))
    got = U.verdicts(captures, spark.createDataFrame(entries, "pattern string, verdict string, at timestamp"))
    assert got.columns == ["page_id", "url", "fetched_at", "pattern", "blocked", "list_pattern", "list_verdict", "list_since"]
    found = got.collect()
    assert len(found) == len(rows) + 3 and any(r.blocked for r in found)
    for r in found:
        want = brute_force(r.url, r.fetched_at, entries)
        assert (r.list_pattern, r.list_verdict, r.list_since) == (want[1:] if want else (None, None, None)), r
        assert r.blocked == (r.list_verdict == "block")


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example/x", START)], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a.example", "block", START)], "pattern string, verdict string, at timestamp")
    assert U.verdicts(captures.limit(0), entries).collect() == []
    assert [r.blocked for r in U.verdicts(captures, entries.limit(0)).collect()] == [False]
    assert [r.blocked for r in U.verdicts(captures, entries).collect()] == [True]
