"""Stretches of text that repeat with a period: looping output, pasted blocks,
tables of one row.

A run is a stretch of words with a smallest period `q`, at least `2 * q` words
long, that cannot be extended. A dictionary of basic factors names every
stretch of 1, 2, 4, 8, ... words that occurs again in its text. Occurrences of
one factor that follow each other closely form an arithmetic progression; the
distances from a position to the ends of the next progressions, up to twice
the factor's length, are the only periods a run starting there can have. Each
proposal is extended through the names, and repeats of a run are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.llm.words import slices

MIN_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts `keys`, keeping ties in place, and the rank of each
    sorted key; -1 for keys that occur once."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.cumsum(new) - 1
    return order, np.where(np.bincount(rank)[rank] > 1, rank, -1) if len(keys) else rank


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) pairs with `size <= period < 2 * size` from the
    occurrences `at` of repeated factors of `size` words, sorted by name, then
    position."""
    opens = np.ones(len(at), bool)
    opens[1:] = (name[1:] != name[:-1]) | (at[1:] - at[:-1] > size // 2)
    chain = np.cumsum(opens) - 1
    head = np.flatnonzero(opens)
    first, last, named = at[head], at[np.append(head[1:], len(at)) - 1], name[head]
    starts, periods = [], []
    for ahead in (1, 2, 3):
        known = np.flatnonzero(chain + ahead < len(head))
        known = known[named[chain[known] + ahead] == name[known]]
        here, there = chain[known], chain[known] + ahead
        for period in (first[there] - at[known], last[there] - last[here]):
            fits = (period >= size) & (period < 2 * size)
            starts.append(at[known[fits]])
            periods.append(period[fits])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period), sorted, of all runs of at least `min_words`
    words. `words` numbers the words of some texts laid end to end, `doc` says
    whose each is."""
    total = len(words)
    order, rank = _names(doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
    at, size = order[rank >= 0], 1
    rank = rank[rank >= 0]
    levels, found = [], []
    while len(at):
        name = np.full(total + 1, -1, np.int32)
        name[at] = rank
        levels.append(name)
        start, period = _proposals(at, rank, size)
        before = np.maximum(start - 1, 0)
        opens = (start == 0) | (doc[before] != doc[start]) | (words[before] != words[before + period])
        found.append(np.stack([start[opens], period[opens]], axis=1))
        at = np.sort(at)
        after = np.minimum(at + size, total)
        both = (name[after] >= 0) & (doc[np.minimum(after, total - 1)] == doc[at])
        at = at[both]
        order, rank = _names(name[at].astype(np.int64) * (total + 1) + name[at + size])
        at, rank, size = at[order][rank >= 0], rank[rank >= 0], size * 2
    if not found:
        return np.zeros((0, 3), np.int64)
    start, period = np.unique(np.concatenate(found), axis=0).T
    here, there = start.copy(), start + period
    for level in range(len(levels) - 1, -1, -1):
        left = levels[level][here]
        equal = (left >= 0) & (left == levels[level][there])
        here[equal] += 1 << level
        there[equal] += 1 << level
    length = there - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(min_words, 2 * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def add_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs` (doc_id, text).

    `runs` holds the (start, length, period) of each run in words, by start.
    `collapsed` is the text with single spaces and, of every run, only what its
    first period says. Words lie between ASCII white space and match exactly.
    Null and empty texts have no runs and collapse to ''. Memory follows the
    longest text.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
                first = np.cumsum([0] + [len(t) for t in texts])
                words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                runs = find_runs(words.astype(np.int64), doc, min_words)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edge[:-1]) == 0
                owner = doc[runs[:, 0]]
                fields = [pa.array(c) for c in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
                bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.record_batch([
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pa.array([b" ".join(compress(t, kept[a:b])) for t, a, b in zip(texts, first, first[1:])],
                             pa.binary())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")) \
        .mapInArrow(scan, f"doc_id long, runs {RUNS}, collapsed binary") \
        .withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with its number of runs, its longest run (the first
    of equals) and digests of all runs and of the collapsed text. Without a run
    the four columns of the longest are null."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return add_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
