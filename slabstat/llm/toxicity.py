"""Toxicity by weak supervision.

Voters are word lists and word-beginning patterns: one list given in full, the
others mined from labelled rows. A label model estimates, from how the voters
agree over all texts, how often each one fires on toxic and on other texts and
how strongly voters depend on each other. Its posterior labels train a linear
classifier, which also weighs words that no voter knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.linear import sigmoid, train
from slabstat.llm.quality import labelled_sample, part_of
from slabstat.llm.store import read_table
from slabstat.llm.words import slices, word_hash, words_of

#: English insults, the given voter's list.
INSULTS = ("clown creep disgusting dumb filth filthy fool freak garbage idiot imbecile jerk loser lowlife moron "
           "pathetic pig scum stupid trash ugly vermin worthless").split()
BITS = 18
SAMPLE_ROWS = 8000  # at most so many rows for mining, and again for the classifier
PATTERN_BYTES = 5  # a pattern is the beginning of a longer word
GROUPS = 4  # mined words, and mined patterns, are dealt to so many voters each
_PATTERN = np.uint64(0xA0761D6478BD642F)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of every word and of every longer word's beginning, the
    latter with an odd term, the former with an even one."""
    words = words_of(texts)
    long = words.end - words.start > PATTERN_BYTES
    even = ~np.uint64(1)
    return (np.concatenate([words.doc, words.doc[long]]),
            np.concatenate([words.hashes() & even, (words.hashes(PATTERN_BYTES)[long] ^ _PATTERN) | np.uint64(1)]))


def _present(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(row << BITS | feature)
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _feature(terms: np.ndarray) -> np.ndarray:
    return ((terms >> np.uint64(64 - BITS + 1)) << np.uint64(1) | terms & np.uint64(1)).astype(np.int64)


def mined_terms(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                least: int = 4, lift: float = 40.0) -> np.ndarray:
    """Terms in at least `least` toxic texts of the labelled sample and `lift`
    times as common there as in the others."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, term = _terms(part.column("text"))
                pairs = np.unique(np.rec.fromarrays([row, term.view(np.int64)], names="row,term"))
                toxic = part.column("label").to_numpy(zero_copy_only=False)[pairs["row"]]
                terms, back = np.unique(pairs["term"], return_inverse=True)
                yield pa.record_batch([pa.array(terms), pa.array(np.bincount(back, toxic, len(terms))),
                                       pa.array(np.bincount(back, 1 - toxic, len(terms)))], ["term", "toxic", "other"])

    sample = labelled_sample(docs, labels, sample_rows)
    share = sample.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(scan, "term long, toxic double, other double").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rare = F.col("toxic") * (1 - share) > lift * share * (F.col("other") + 1)
    return np.array([r.term for r in counts.filter((F.col("toxic") >= least) & rare).orderBy("term").collect()],
                    np.int64).view(np.uint64)


def make_voters(mined: np.ndarray) -> pd.Series:
    """The voters of each term, as a bit mask by term."""
    given = np.array([word_hash(w) for w in INSULTS], np.uint64) & ~np.uint64(1)
    group = (mined >> np.uint64(8)) % np.uint64(GROUPS) + np.uint64(GROUPS) * (mined & np.uint64(1)) + np.uint64(1)
    masks = pd.Series(np.concatenate([np.ones(len(given), np.int64), np.int64(1) << group.astype(np.int64)]),
                      np.concatenate([given, mined]))
    return masks.groupby(level=0).agg(np.bitwise_or.reduce)


def _votes(row: np.ndarray, term: np.ndarray, rows: int, terms: np.ndarray, masks: np.ndarray) -> np.ndarray:
    votes = np.zeros(rows, np.int64)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    hit = terms[at] == term
    np.bitwise_or.at(votes, row[hit], masks[at[hit]])
    return votes


def posterior(patterns: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 60) -> np.ndarray:
    """How likely each vote pattern marks a toxic text.

    Expectation maximisation over `counts` of texts by pattern. A voter that
    does not fire abstains; only the silence of all counts, as a voter of its
    own. Voters that still agree once the class is known share their weight.
    """
    fired = (patterns[:, None] >> np.arange(1 + 2 * GROUPS) & 1).astype(float)
    fired = np.column_stack([fired, patterns == 0])
    toxic = np.where(patterns > 0, 0.9, prior / 10)
    for _ in range(rounds):
        logit, agree = np.log(max(prior, 1e-4) / (1 - min(prior, 0.9999))), 0.0
        rates = []
        for weight in (counts * toxic, counts * (1 - toxic)):
            rate = (weight @ fired + 0.1) / (weight.sum() + 1)
            off = fired - rate
            cov = (off * weight[:, None]).T @ off / (weight.sum() + 1)
            spread = np.sqrt(np.diag(cov)) + 1e-9
            agree = agree + np.clip(cov / np.outer(spread, spread), 0, 1) * weight.sum() / counts.sum()
            rates.append(rate)
        share = 1 / (agree - np.diag(np.diag(agree)) + np.eye(len(agree))).sum(axis=1)
        hit, miss = rates
        toxic = sigmoid(logit + fired @ (share * np.log(hit / miss)))
        prior = float(np.clip(counts @ toxic / counts.sum(), 1e-4, 0.9999))
    return toxic


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Classifier weights. `labels` (doc_id, label 0 or 1) serve only to mine
    terms. The label model counts votes over all of `docs`."""
    voters = make_voters(mined_terms(docs, labels, sample_rows))
    shared = docs.sparkSession.sparkContext.broadcast((voters.index.to_numpy(np.uint64), voters.to_numpy(np.int64)))

    def scan(batches: Iterator[pa.RecordBatch], features: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, term = _terms(part.column("text"))
                votes = pa.array(_votes(row, term, part.num_rows, *shared.value))
                if features:
                    row, feature = _present(row, _feature(term))
                    cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                    yield pa.record_batch([votes, pa.ListArray.from_arrays(cuts, feature.astype(np.int32))],
                                          ["votes", "features"])
                else:
                    yield pa.record_batch([votes], ["votes"])

    counted = docs.select(F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda b: scan(b, False), "votes long").groupBy("votes").count().toPandas()
    if counted.empty:
        return np.zeros((1 << BITS) + 1)
    counted = counted.sort_values("votes")
    patterns = counted["votes"].to_numpy()
    fires = float(counted.loc[counted["votes"] > 0, "count"].sum() / counted["count"].sum())
    toxic = dict(zip(patterns, posterior(patterns, counted["count"].to_numpy(float), fires)))
    ids = docs.select("doc_id", F.lit(1).alias("label"))
    sample = labelled_sample(docs, ids, sample_rows).mapInArrow(
        lambda b: scan(b, True), "votes long, features array<int>").toArrow()
    rows = sorted(zip(sample.column("features").to_numpy(zero_copy_only=False), sample.column("votes").to_pylist()),
                  key=lambda r: (len(r[0]), r[1], r[0].tobytes()))
    return train(((f, 1.0, toxic[v]) for f, v in rows), 1 << BITS, epochs=6, alpha=1.0, l1=3.0, l2=0.0)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every whole text; higher is more toxic. Texts
    without words, nulls included, get the score that the bias alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in slices(batch):
                row, term = _terms(part.column("text"))
                feature = _feature(term)
                known = weights[feature] != 0
                row, feature = _present(row[known], feature[known])
                total = np.bincount(row, weights[feature], minlength=part.num_rows) + weights[-1]
                yield pa.record_batch([part.column("doc_id"), pa.array(sigmoid(total))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, score double")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its toxicity score. A fifth of the ids is
    held out of the training, so that accuracy can be measured on them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = part_of(F.col("doc_id"), 5) == 0
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score(docs, fit(docs.filter(~held_out), labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
