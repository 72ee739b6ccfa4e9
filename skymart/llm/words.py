"""Word hashes of whole Arrow text columns, computed with numpy array passes.

A batch is read as one byte buffer. A prefix sum of ``byte * BASE**position``
(modulo 2**64) gives the hash of any byte range, so the words of all texts are
found and hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

# Text bytes worked on at a time. It bounds the memory of the arrays below, which
# take about 60 bytes for each byte of text; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def _table(separators: set[int]) -> np.ndarray:
    """Byte translation: 0 for a separator, A-Z in lower case, the rest as it is."""
    out = np.arange(256, dtype=np.uint8)
    out[65:91] += 32
    out[sorted(separators)] = 0
    return out


# Words end at white space, or at anything but ASCII letters, digits and non-ASCII.
SPACED = _table({0x20, *range(0x09, 0x0E)})
LETTERS = _table({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit integers (one-to-one)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """The words of a slice of texts.

    ``hashes``: one 64-bit hash a word, in text order. ``starts`` and ``ends``:
    the words' byte range in the slice. ``first``: for each text the index of
    its first word, with the number of words at the end. ``text_starts``: where
    each text begins in the slice. A null text has no words.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, texts: pa.Array, table: np.ndarray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.text_starts = offsets - offsets[0]
        n = len(self.data)
        self.bytes = table[self.data]
        inside = self.bytes != 0
        cut = np.zeros(n + 1, bool)
        cut[self.text_starts] = True
        before = np.concatenate([[False], inside[:-1]]) if n else inside
        after = np.concatenate([inside[1:], [False]]) if n else inside
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        self.ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        powers, self._inverse = self._tables(n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.bytes * powers, out=self._sums[1:])
        self.hashes = self.hash_range(self.starts, self.ends)

    @classmethod
    def _tables(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) > n:
            return cls._powers[:n], cls._inverses
        tables = []
        for base in (BASE, INVERSE):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n <= SLICE_BYTES:  # larger ones would stay in a worker for good
            cls._powers, cls._inverses = tables
        return tables[0][:n], tables[1]

    def hash_range(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges that hold no separator."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as (hashes, first index of each text).

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none. Hashes are sorted within a text.
    """
    counts = words.counts()
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    position = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - position
    value = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        step = np.where(left > k, padded[k : k + len(value)], np.uint64(0))
        value = mixed(value * BASE + step + np.uint64(k + 1))
    whole = (left >= size) | (position == 0)
    owner, value = words.owners()[whole], value[whole]
    order = np.lexsort((value, owner)) if len(counts) > 1 else np.argsort(value)
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
