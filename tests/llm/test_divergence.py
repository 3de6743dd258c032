import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slabstat.llm import divergence as D


def plain_divergence(rows, least_docs, top=50):
    """(lang, source, part, item, value, rank) by definition, in whole numbers."""
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(words)
        found[lang].update(set(words))
    out = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least_docs]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)}
    return out


def invented(rng, count):
    words = [w + e for w in ("Sun", "moon", "été", "ÉTÉ", "x", "日本") for e in ("", "s", "7b", "-a", "Z")]
    for _ in range(count):
        source = rng.choice([None, "", "a", "b", "c", "ä", "zz", "Z"])
        pool = words[:rng.randint(3, len(words))]
        yield (rng.choice([None, "", " ".join(rng.choices(pool, k=rng.randint(1, 40)))]),
               rng.choice([None, "en", "en", "de"]), source)


@pytest.mark.parametrize("least_docs,block,stripe", [(1, 7, 2), (4, 1000000, 1000), (9, 20, 3)])
def test_matches_the_definition(spark, least_docs, block, stripe):
    rows = [*invented(random.Random(least_docs), 200), ("only words of its own", "fr", "a"), (None, "fr", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string") \
        .withColumn("term", F.lit("mine")).withColumn("p", F.lit(1)).withColumn("value", F.lit(2))
    got = [tuple(r) for r in D.source_divergence(docs, least_docs, 5, block, stripe).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows, least_docs, 5)


def test_stored_documents(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("text", "lang", "source").collect()]
    got = D.divergence_report(spark, small_root).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 30)


def test_shares_are_exact_for_large_counts(spark):
    count, total = 7 * 10**17 + 3, 9 * 10**17 + 1
    row = spark.range(1).select(D.share(F.lit(count), F.lit(total), F.lit(12))).first()
    assert row[0] == 1 + 10**9 * (count + 5) // (total + 60)


def test_empty_table(spark, documents):
    assert D.source_divergence(documents([])).collect() == []
