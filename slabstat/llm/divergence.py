"""How far the sources of a language differ in the words they use.

Every source gives each common term of its language a smoothed share, in
billionths. Two sources differ by the sum of absolute differences over all
common terms. The sum comes from a row-wise sparse product: for each source,
its terms are looked up in an index from term to the sources that use it, and
every hit adds to one dense row of totals, one per peer. Terms that a source
lacks still have its smallest share, so each row starts from those baselines
and every hit corrects them; no pair of index entries is ever written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.llm.store import read_table, written

MIN_DOCS = 30  # documents of the language that must hold a term
TOP_TERMS = 50
BILLION = 1_000_000_000
SMOOTHING = 5
#: Entries that a task of the product holds, and sources whose rows it adds up.
BLOCK, STRIPE = 1_000_000, 1_000
_HELD = 500_000

# Letters in lower case and bytes of other scripts stay; the rest is white space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, added up as
    far as one task sees them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, found) in held.items():
                yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                                       pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64()),
                                       pa.array([found[t] for t in n], pa.int64())],
                                      ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms = text.as_py().translate(_LETTERS).split()
                n, found = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                n.update(terms)
                found.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > _HELD:
                yield from counted()
        yield from counted()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        scan, "lang string, source string, term binary, n long, docs long") \
        .withColumn("term", F.col("term").cast("string"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, plus one, in exact decimals."""
    wide = lambda c: c.cast("decimal(19,0)")
    top = wide(count + SMOOTHING) * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", top, wide(total + SMOOTHING * terms)) + 1


def _baseline_sums(mine: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each value of `least`, the sum of its distances to all of `mine`."""
    mine = np.sort(mine)
    sums = np.concatenate([[0], np.cumsum(mine)])
    below = np.searchsorted(mine, least)
    return sums[-1] - 2 * sums[below] + least * (2 * below - len(mine))


def _rows_of_block(table: pa.Table, stripes: int) -> pa.Table:
    """This block's part of the difference between each source of the stripe
    and its peers. Rows without a term hold each source's baseline."""
    lang, stripe = table["lang"][0].as_py(), table["stripe"][0].as_py()
    is_base = pc.is_null(table["term"])
    bases, entries = table.filter(is_base).sort_by("source"), table.filter(pc.invert(is_base))
    names, least = bases["source"].combine_chunks(), bases["p"].to_numpy()
    user = pc.index_in(entries["source"], value_set=names).to_numpy()
    term = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    p, terms = entries["p"].to_numpy(), int(term.max(initial=-1)) + 1
    by_term, by_user = np.argsort(term, kind="stable"), np.argsort(user, kind="stable")
    peers, theirs = user[by_term], p[by_term]
    first = np.searchsorted(term[by_term], np.arange(terms + 1))
    bounds = np.searchsorted(user[by_user], np.arange(len(names) + 1))
    chosen = np.arange(stripe, len(names), stripes)
    rows = np.zeros((len(chosen), len(names)), np.int64)
    for row, i in zip(rows, chosen):
        own = by_user[bounds[i]:bounds[i + 1]]
        row += _baseline_sums(p[own], least) - len(own) * np.abs(least[i] - least)
        uses = np.diff(first)[term[own]]
        hits = np.repeat(first[term[own]] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        mine, peer, other = np.repeat(p[own], uses), peers[hits], theirs[hits]
        fixed = np.abs(mine - other) - np.abs(mine - least[peer]) - np.abs(least[i] - other) + np.abs(least[i] - least[peer])
        once = peer > i  # each pair's shared terms count for one of its two rows
        np.add.at(row, peer[once], fixed[once])
        row[i + 1:] += terms * np.abs(least[i] - least[i + 1:])
    at, to = np.nonzero(chosen[:, None] != np.arange(len(names)))
    return pa.table({"lang": pa.array([lang] * len(at), pa.string()), "source": names.take(pa.array(chosen[at])),
                     "item": names.take(pa.array(to)), "value": rows[at, to]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, block: int = BLOCK,
                      stripe: int = STRIPE) -> DataFrame:
    """(lang, source, part, item, value, rank) over `docs` (text, lang, source).

    Part `pair` ranks every other source of the language by its difference,
    part `term` the `top` terms that the source uses more than its language
    does. Terms are runs of letters, with A-Z in lower case, that at least
    `min_docs` documents of the language hold. Ranks go by value, then by name.
    Nulls count as empty; sources without any term take part with equal shares.
    A language without common terms has differences of 0, an empty table no
    rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    per_source = _term_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source") \
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = written(per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("users"))
        .filter(F.col("docs") >= min_docs).drop("docs"), "terms")
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    used = index.select("lang", "term", "total", F.inline("users"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    filled = {"terms": 0, "lang_total": 0, "source_total": 0}
    groups = written(texts.select("lang", "source").distinct().join(langs, "lang", "left")
                     .join(totals, ["lang", "source"], "left").fillna(filled)
                     .withColumn("least", F.when(F.col("terms") > 0, share(
                         F.lit(0), F.col("source_total"), F.col("terms"))).otherwise(0)), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("source_total"), F.col("terms")))
    size = index.agg(F.sum(F.size("users"))).first()[0] or 0
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks, stripes = 1 + size // block, 1 + most // stripe
    entries = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    bases = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("least").alias("p"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
    parts = entries.unionByName(bases) \
        .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))) \
        .groupBy("lang", "block", "stripe").applyInArrow(
            lambda table: _rows_of_block(table, stripes), "lang string, source string, item string, value long")
    both = parts.unionByName(parts.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ordered).alias("rank"))
    above = shares.select("lang", "source", F.col("term").alias("item"),
                          (F.col("p") - share(F.col("total"), F.col("lang_total"), F.col("terms"))).alias("value"))
    terms = above.filter("value > 0").withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= top) \
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(terms)


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents: how each source differs from its peers, and the
    terms that mark it."""
    return source_divergence(read_table(spark, root, "documents"))
