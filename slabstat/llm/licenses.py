"""License notices in texts, through a positional index of rare words.

Every template word's document frequency is counted over all texts. A template
is looked up by its rarest words only, so many that two of them stand in every
notice that still matches. Where two stand at the distance they have in the
template, the place is compared word by word, and the template's key phrase
must be there in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.store import read_table
from slabstat.llm.words import slices, word_hash, words_of


class Template(NamedTuple):
    label: str
    text: str
    key: str  # stands in `text`, and must stand in a match


#: Single phrases, found wherever their words follow each other.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
def _exact(label: str, text: str) -> Template:
    """A notice whose family and version are all that tell it from others."""
    return Template(label, text, text)


def _words(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


GNU = {"gpl-2.0": "gnu general", "gpl-3.0": "gnu general", "lgpl-2.1": "gnu lesser general",
       "lgpl-3.0": "gnu lesser general", "agpl-3.0": "gnu affero general"}
CREATIVE_COMMONS = [f"cc-{terms}-{version}" for terms in ("by", "by-nc", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd")
                    for version in ("2.0", "2.5", "3.0", "4.0")]
#: Common license notices: names with their version, openings, and identifiers.
NOTICES = (
    *(_exact(label, f"{name} public license version {_words(label).split(' ', 1)[1]}".removesuffix(" 0"))
      for label, name in GNU.items()),
    *(_exact(label, f"{name} public license as published by the free software foundation either version "
                    f"{_words(label).split(' ', 1)[1]}".removesuffix(" 0")) for label, name in GNU.items()),
    *(_exact(label, _words(label)) for label in CREATIVE_COMMONS),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "with or without fee"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", "source and binary forms"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license v 2 0"),
    *(_exact(label, f"spdx license identifier {_words(label)}")
      for label in (*GNU, "apache-2.0", "mit", "isc", "bsd", "mpl-2.0")),
)
SHARE = 0.8  # of a template's words must stand in place
MATCHES = "array<struct<label:string,word:long,words:int,share:double>>"


class _Compiled(NamedTuple):
    label: str
    words: np.ndarray
    key: slice
    rare: list[int]


def _compile(templates: tuple[Template, ...], frequency: dict[int, int]) -> list[_Compiled]:
    """`frequency`: in how many texts a word occurs, by hash. Words that occur
    in none find nothing and come last."""
    out = []
    for t in templates:
        words, key = t.text.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        hashes = np.array([word_hash(w) for w in words], np.uint64)
        changes = sum(same / len(words) >= SHARE for same in range(len(words)))  # that a match may have
        rare = sorted(range(len(words)), key=lambda i: (frequency.get(int(hashes[i])) or math.inf, i))[:changes + 2]
        out.append(_Compiled(t.label, hashes, slice(at, at + len(key)), rare))
    return out


def _matches(hashes: np.ndarray, first: np.ndarray, templates: list[_Compiled]) -> Iterator[tuple[int, int, int, float]]:
    """(template, row, word, share) of every place that matches."""
    wanted = np.unique(np.concatenate([t.words[t.rare] for t in templates]))
    near = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes)
    found = hashes[near]
    for k, t in enumerate(templates):
        starts, agree = np.unique(np.concatenate([near[found == t.words[i]] - i for i in t.rare]), return_counts=True)
        starts = starts[(agree >= 2) & (starts >= 0)]
        row = np.searchsorted(first, starts, side="right") - 1
        whole = starts + len(t.words) <= first[np.minimum(row + 1, len(first) - 1)]
        starts, row = starts[whole], row[whole]
        same = hashes[starts[:, None] + np.arange(len(t.words))] == t.words
        share = same.mean(axis=1)
        good = same[:, t.key].all(axis=1) & (share >= SHARE)
        for r, s, p in zip(row[good], starts[good], share[good]):
            yield k, int(r), int(s - first[r]), float(p)


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[int, int]:
    """In how many texts each template word occurs, by its hash."""
    wanted = np.unique(np.array([word_hash(w) for t in templates for w in t.text.split()], np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                total += np.bincount(np.unique(words.doc[hit] * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
        yield pa.record_batch([pa.array(wanted.view(np.int64)), pa.array(total)], ["word", "texts"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(scan, "word long, texts long") \
        .groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    return {r.word % (1 << 64): r.texts for r in rows}


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """(doc_id, n_words, matches) for every row of `docs` (doc_id, text).

    `matches` lists every place of every template: its label, the number of
    the word it starts at, its length in words and the share of words in place.
    Letter case of A-Z, punctuation and line breaks are ignored. Null and empty
    texts have no words and no matches. Templates need two words at least.
    """
    compiled = _compile(templates, word_frequencies(docs, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for k, row, at, share in _matches(words.hashes(), words.first, compiled):
                    found[row].append({"label": compiled[k].label, "word": at, "words": len(compiled[k].words), "share": share})
                kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int32()),
                                           ("share", pa.float64())]))
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(found, kind)],
                                      ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, n_words long, matches {MATCHES}")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its license labels and where the plain
    phrases stand. `score` is the largest part of a template found."""
    basic = F.filter("matches", lambda m: m.label.isin(*[t.label for t in PHRASES]))
    joined = lambda spots: F.array_join(F.array_sort(F.array_distinct(F.transform(spots, lambda m: m.label))), ",")
    return license_matches(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"),
        F.array_min(F.transform(basic, lambda m: m.word)).alias("first_word"),
        F.array_max(F.transform(basic, lambda m: m.word)).alias("last_word"),
        joined(basic).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.share)), F.lit(0.0)).alias("score"))
