"""Credentials in texts.

One Aho-Corasick pass finds the keywords that every keyword-bound kind starts
with; its regular expression is tried at those places only. Tokens that carry
a checksum must pass it. Long hexadecimal runs have no keyword and are found by
their characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.store import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CHECKSUM_CHARS = 6


def has_checksum(token: str) -> bool:
    """Whether the last six characters after the prefix are the CRC-32 of the
    others in base 62, as in ``ghp_`` and ``npm_`` tokens."""
    body = token.partition("_")[2]
    value = 0
    for c in body[-CHECKSUM_CHARS:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-CHECKSUM_CHARS].encode())


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]  # lower case; a match starts with one of them
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         lambda m: len(m[2]) >= 6),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    Kind("signed", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_checksum(m[0])),
    Kind("key-block", ("-----begin ",), re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"), lambda m: True),
    Kind("chat", ("xoxb-", "xoxp-", "xoxa-", "xoxr-", "xoxs-"), re.compile(r"xox[abprs]-[0-9]+-[A-Za-z0-9-]{20,}"), lambda m: True),
)
SPANS = "array<struct<start:long,kind:int,end:long>>"


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (k, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) in order; code points, end exclusive.
    Matches of one kind never overlap, and the leftmost wins."""
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z alone, so places stay
    places = sorted((end - size + 1, k) for end, (k, size) in keywords.iter(lowered))
    free, found = [0] * len(KINDS), []
    for start, k in places:
        if start >= free[k] and (m := KINDS[k].pattern.match(text, start)):
            free[k] = m.end()
            if KINDS[k].valid(m):
                found.append((start, k, m.end()))
    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), k, m.end()) for m in kind.pattern.finditer(text) if kind.valid(m)]
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs` (doc_id, text). Spans are in
    order of start, then kind, a position in KINDS. Null counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _keywords()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end"), s)) for s in find_secrets(t.as_py() or "", keywords)]
                     for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with counts and places of its credentials, and a
    digest of the places of the first three kinds."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k].name}")
    return secret_spans(read_table(spark, root, "documents")).select(
        "doc_id", count(0), count(1), count(2),
        F.sha2(text(F.filter("spans", lambda s: s.kind < 3)).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))
