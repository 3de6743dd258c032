"""Text quality from a logistic regression over hashed word n-grams.

Words are runs of letters and digits, and runs of punctuation. A word that
repeats the one before it becomes one common repeat mark, so that looped text
looks alike whatever it loops. Single words and pairs are hashed; a text's
features are their shares of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.linear import sigmoid, train_in_task
from slabstat.llm.store import read_table
from slabstat.llm.words import LETTERS_AND_MARKS, mix, slices, words_of

BITS = 18
SAMPLE_ROWS = 6000  # the classifier is fitted on at most so many labelled rows
SCALE = 8.0  # brings shares of a text to the size at which weights move
REPEAT, PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x2545F4914F6CDD1D)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of every word and pair; features may repeat."""
    words = words_of(texts, LETTERS_AND_MARKS)
    hashes, doc = words.hashes(), words.doc
    follows = np.zeros(len(doc), bool)
    follows[1:] = doc[1:] == doc[:-1]
    again = follows.copy()
    again[1:] &= hashes[1:] == hashes[:-1]
    hashes = np.where(again, REPEAT, hashes)
    pairs = mix(hashes[:-1] * PAIR + hashes[1:])[follows[1:]]
    row = np.concatenate([doc, doc[1:][follows[1:]]])
    share = SCALE / np.maximum(1, np.bincount(doc, minlength=len(texts)))
    return row, (np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS)).astype(np.int64), share[row]


def _scorer(weights: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    def score(texts: pa.Array) -> np.ndarray:
        row, feature, value = _features(texts)
        return sigmoid(np.bincount(row, weights[feature] * value, minlength=len(texts)) + weights[-1])
    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labels (doc_id, label), drawn by a hash
    of the id. The drawn labels are few enough to send to every executor."""
    drawn = labels.filter("doc_id is not null and label is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows) \
        .select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("double").alias("label"))
    return docs.join(F.broadcast(drawn), docs.doc_id == F.col("labelled_id")).select(
        docs.text.cast("string").alias("text"), "label")


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights from `labels` (doc_id, label 0 or 1) of rows in `docs`.

    At most `sample_rows` labels are used. Null labels are ignored; without any
    label every text scores 0.5.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, feature, value = _features(part.column("text"))
                keys, back = np.unique(row << BITS | feature, return_inverse=True)
                values = np.bincount(back, value, minlength=len(keys)).astype(np.float32)
                cuts = np.searchsorted(keys >> BITS, np.arange(part.num_rows + 1)).astype(np.int32)
                keys = (keys & ((1 << BITS) - 1)).astype(np.int32)
                yield pa.record_batch([part.column("label"), pa.ListArray.from_arrays(cuts, keys),
                                       pa.ListArray.from_arrays(cuts, values)], ["label", "features", "shares"])

    return train_in_task(labelled_sample(docs, labels, sample_rows).mapInArrow(
        scan, "label double, features array<int>, shares array<float>"), 1 << BITS)


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1 for every whole text; higher is better.
    A column of that name is replaced. Texts without words, nulls included, get
    the score that the bias alone gives."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = _scorer(shared.value.astype(np.float64))
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([*part.columns, pa.array(rate(part.column("text")))], [*part.schema.names, name])

    return docs.mapInArrow(scan, docs.select("*", F.lit(0.0).alias(name)).schema)


def part_of(doc_id: Column, parts: int) -> Column:
    """A stable part from 0 to `parts` - 1 for each id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its quality score. A third of the ids is
    held out of the training, so that accuracy can be measured on them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").filter(part_of(F.col("doc_id"), 3) != 1)
    weights = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, weights).select("doc_id", (part_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score at least `least`, columns unchanged, by a
    classifier fitted on `labels` (doc_id, label)."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").cast("string").alias("text"))
    return score(packed, fit(docs, labels)).filter(F.col("score") >= least).select("doc.*")
