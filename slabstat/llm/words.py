"""Words of whole Arrow batches as numpy arrays: where they are, and a 64-bit
hash of each, without a Python object per word.

Hashes are polynomial: with running sums of ``(byte + 1) * BASE**position``,
the hash of any stretch is a difference of two sums, shifted back to position
zero by the inverse of BASE. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20

_CODES = np.arange(256, dtype=np.uint8)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
LOWERED = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_WORD = _UPPER | _DIGIT | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
#: Letters and digits are words; every byte of other scripts counts as a letter.
LETTERS = _WORD.astype(np.uint8)
#: The same, and runs of punctuation are words of their own.
LETTERS_AND_MARKS = np.where(_WORD, 1, np.where(_SPACE | (_CODES < 32), 0, 2)).astype(np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    if len(_TABLES.get(base, ())) <= n:
        _TABLES[base] = _powers(base, max(n, CHUNK_BYTES))
    return _TABLES[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """`doc` is the row of each word in its slice, `start` and `end` its bytes
    in `data`, `first` the number of words before each row (one entry more
    than rows)."""

    data: np.ndarray
    sums: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first `prefix` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self.sums[end] - self.sums[self.start]) * _table(INVERSE, len(self.data))[self.start])


def word_hash(word: str) -> int:
    """The hash of one word, as `Words.hashes` gives it."""
    data = np.frombuffer(word.encode("utf-8"), np.uint8).astype(np.uint64) + np.uint64(1)
    return int(mix(np.array([np.sum(data * _table(BASE, len(data))[:len(data)], dtype=np.uint64)]))[0])


def words_of(texts: pa.Array, classes: np.ndarray = LETTERS, lower: bool = True) -> Words:
    """The words of `texts`, a string array. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    real = kind[start] != 0
    start, end = start[real], end[real]
    data = LOWERED[data] if lower else data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(BASE, len(data))[:len(data)], out=sums[1:])
    first = np.searchsorted(start, offsets)
    return Words(data, sums, np.repeat(np.arange(len(texts)), np.diff(first)), start, end, first)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows of about CHUNK_BYTES of text; a longer text is a
    run of its own, so memory follows the longest text."""
    sizes = np.cumsum([0, *(t or 0 for t in pa.compute.binary_length(batch.column(column)).to_pylist())])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + CHUNK_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
