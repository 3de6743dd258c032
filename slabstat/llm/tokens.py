"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where the tokenizer always starts a new
word piece, so the segments' counts add up. A tree of sums over the segments
finds the one at any character. An edit encodes the segments that it touches,
and a neighbour where the cut between them is no longer safe, and updates the
sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import bit_filter, passing, slot_of

#: How the public byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 1000  # characters of a segment, at least
#: No piece of SPLIT holds a character other than white space before a space.
_CUT = re.compile(r"(?<=\S)(?= \S)")


class TokenTree:
    """The segments of one text with sums of characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], known: list[tuple[int, int]] | None = None):
        """`known`: (characters, tokens) of each segment from an earlier run."""
        self.count, self.encoded = count, 0
        if known is None:
            ends, at = [], 0
            while found := _CUT.search(text, at + SEGMENT):
                at = found.start()
                ends.append(at)
            known = [(b - a, self._tokens(text[a:b])) for a, b in zip([0, *ends], [*ends, len(text)])]
        self.parts, at = [], 0
        for size, _ in known:
            self.parts.append(text[at:at + size])
            at += size
        self.leaves = 1 << max(0, len(known) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, (size, tokens) in enumerate(known):
            self.chars[self.leaves + i], self.tokens[self.leaves + i] = size, tokens
        for i in range(self.leaves - 1, 0, -1):
            self._add(i)

    def _tokens(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def _add(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, text: str) -> None:
        self.parts[leaf] = text
        i = self.leaves + leaf
        self.chars[i], self.tokens[i] = len(text), self._tokens(text) if text else 0
        while i > 1:
            i //= 2
            self._add(i)

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character `at`, and the place within it."""
        i = 1
        while i < self.leaves:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.leaves, at

    def _beside(self, leaf: int, step: int) -> int | None:
        """The nearest segment with text in one direction."""
        leaf += step
        while 0 <= leaf < len(self.parts):
            if self.parts[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace `removed` characters from `start`. Places beyond the text
        mean its end."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(removed, 0), self.chars[1])
        first, at = self._find(start)
        last, to = self._find(end)
        text = self.parts[first][:at] + inserted + self.parts[last][to:]
        while (left := self._beside(first, -1)) is not None and not _CUT.match(self.parts[left][-1] + text[:2], 1):
            text, first = self.parts[left] + text, left
        while (right := self._beside(last, 1)) is not None and not _CUT.match(text[-1:] + self.parts[right][:2], len(text[-1:])):
            text, last = text + self.parts[right], right
        for leaf in range(first + 1, last + 1):
            if self.parts[leaf]:
                self._set(leaf, "")
        self._set(first, text)

    def segments(self) -> list[tuple[int, int]]:
        return [(self.chars[self.leaves + i], self.tokens[self.leaves + i]) for i, p in enumerate(self.parts) if p]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file in the tiktoken format."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


_TREE = "array<struct<chars:int,tokens:int>>"
_ARROW = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))


def _as_rows(tree: TokenTree) -> list[dict]:
    return [{"chars": c, "tokens": t} for c, t in tree.segments()]


def token_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, text, tokens, segments) of every row of `docs`. Null texts
    count as empty and have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            trees = [TokenTree(t.as_py() or "", count) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array([t.tokens[1] for t in trees], pa.int64()),
                                   pa.array([_as_rows(t) for t in trees], _ARROW)], ["doc_id", "text", "tokens", "segments"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, text string, tokens long, segments {_TREE}")


def recount(trees: DataFrame, edits: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`trees` after `edits` (doc_id, seq, start, removed, inserted), with
    `tokens_before`, `n_edits` and `encoded`, the characters encoded again.

    The edits of a document apply in order of `seq`, each to the text that the
    ones before left. Rows without edits pass as they are, without a shuffle.
    Every row that repeats a doc_id is edited alike; edits without doc_id or of
    unknown documents change nothing. Null places count as 0, null insertions
    as empty.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)
    shape = f"doc_id long, text string, tokens long, segments {_TREE}, tokens_before long, n_edits int, encoded long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tree = TokenTree(row["text"] or "", count, [(s["chars"], s["tokens"]) for s in row["segments"]] or None)
                tree.encoded = 0
                for e in row["edits"]:
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                out.append({"doc_id": row["doc_id"], "text": "".join(tree.parts), "tokens": tree.tokens[1], "segments": _as_rows(tree),
                            "tokens_before": row["tokens"], "n_edits": len(row["edits"]), "encoded": tree.encoded})
            kinds = [pa.int64(), pa.string(), pa.int64(), _ARROW, pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "text", "tokens", "segments", "tokens_before", "n_edits", "encoded"]
            yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, kinds))))

    slot = slot_of(F.xxhash64(F.col("doc_id").cast("long"))).alias("slot")
    by_doc = edits.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "start", "removed", "inserted"))).alias("edits"))
    tested = passing(trees.select("doc_id", "text", "tokens", "segments", slot), "slot",
                     bit_filter(edits.filter("doc_id is not null").select(slot).distinct()))
    same = lambda rows: rows.select("doc_id", "text", "tokens", "segments", F.col("tokens").alias("tokens_before"),
                                    F.lit(0).alias("n_edits"), F.lit(0).cast("long").alias("encoded"))
    maybe = tested.filter("passes").join(by_doc, "doc_id", "left") \
        .select("doc_id", "text", "tokens", "segments", F.coalesce("edits", F.array()).alias("edits"))
    return same(tested.filter("not passes")).unionByName(maybe.mapInArrow(scan, shape))


def default_ranks() -> dict[bytes, int]:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
