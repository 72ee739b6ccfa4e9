"""Find and cut passages of evaluation items in documents.

Each shard of documents gets an FM-index in which all windows of the items are
searched. A word that no item has can't be part of an occurrence, and neither can
a run of item words shorter than the shortest window, so the index holds the longer
runs only, with a break between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.fm_index import FMIndex
from skymart.llm.tables import without_spans
from skymart.llm.words import LETTERS, Words, slices

# Bytes of item text that one pass over the documents searches. More items make more
# passes, chained without a shuffle; a worker holds one block at a time for each.
BLOCK_BYTES = 4 << 20
# Bytes of document text that one index covers.
SHARD_BYTES = 4 << 20


@dataclass
class Phrases:
    """Distinct windows of a block of items. ``owners[k]``: the items with window k."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place + 1
    windows: np.ndarray  # a row of word numbers a window, padded with -1
    lengths: np.ndarray
    owners: list[list[str | None]]

    @classmethod
    def of(cls, ids: list, texts: list[str | None], size: int) -> Phrases:
        words = Words(pa.array(texts, pa.large_string()), LETTERS)
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set] = {}
        for item, a, b in zip(ids, words.first[:-1], words.first[1:], strict=True):
            own = (numbers[a:b] + 1).tolist()
            for k in range(max(min(1, len(own)), len(own) - size + 1)):
                found.setdefault(tuple(own[k : k + size]), set()).add(None if item is None else str(item))
        rows = [list(w) + [-1] * (size - len(w)) for w in found]
        return cls(
            vocabulary,
            np.array(rows, np.int64).reshape(-1, size),
            np.array([len(w) for w in found], np.int64),
            [list(v) for v in found.values()],
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(window, index of its first word) for each occurrence in a shard."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.windows) or not len(words.hashes):
            return none
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words.hashes
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        starts = words.first[:-1][words.first[:-1] < len(known)]
        opens[starts] = known[starts]
        run = np.cumsum(opens) - 1
        sizes = np.bincount(run[known], minlength=int(opens.sum()))
        kept = np.flatnonzero(known)
        kept = kept[sizes[run[kept]] >= self.lengths.min()]
        if not len(kept):
            return none
        # Position in the index: one break (0) before each run.
        at = np.arange(len(kept)) + np.cumsum(np.concatenate([[0], np.diff(run[kept]) > 0])) + 1
        text, source = np.zeros(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
        text[at], source[at] = place[kept] + 1, kept
        index = FMIndex(text)
        low, high = index.search(self.windows)
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(window))
        return window, source[index.locate(rows)]


def _merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint spans that cover the given ones; spans that touch become one."""
    out: list[list[int]] = []
    for start, stop in sorted(zip(starts.tolist(), stops.tolist(), strict=True)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [tuple(s) for s in out]


def _search(phrases: Phrases):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SHARD_BYTES):
                words = Words(part.column("text"), LETTERS)
                window, at = phrases.occurrences(words)
                owner = np.searchsorted(words.first, at, side="right") - 1
                hits, items = part.column("word_spans").to_pylist(), part.column("item_ids").to_pylist()
                for doc in np.unique(owner):
                    own = owner == doc
                    start = at[own] - words.first[doc]
                    stop = start + phrases.lengths[window[own]]
                    old = np.array([(s["start"], s["stop"]) for s in hits[doc]], np.int64).reshape(-1, 2)
                    merged = _merged(np.concatenate([old[:, 0], start]), np.concatenate([old[:, 1], stop]))
                    hits[doc] = [{"start": a, "stop": b} for a, b in merged]
                    items[doc] = sorted({*items[doc], *(i for w in set(window[own]) for i in phrases.owners[w] if i)})
                spans = []
                for doc, found in enumerate(hits):
                    if found:  # from words to code points
                        base = words.text_starts[doc]
                        chars = np.cumsum((words.data[base : words.text_starts[doc + 1]] & 0xC0) != 0x80)
                        first = words.first[doc]
                        found = [
                            {
                                "start": int(chars[words.starts[first + s["start"]] - base]) - 1,
                                "stop": int(chars[words.ends[first + s["stop"] - 1] - base - 1]),
                            }
                            for s in found
                        ]
                    spans.append(found)
                new = {
                    "n_words": pa.array(words.counts().astype(np.int64)),
                    "word_spans": pa.array(hits, spans_type),
                    "spans": pa.array(spans, spans_type),
                    "item_ids": pa.array(items, pa.list_(pa.string())),
                }
                names = part.schema.names
                yield pa.RecordBatch.from_arrays([new.get(n, part.column(n)) for n in names], names)

    return search


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Mark where documents repeat ``size`` consecutive words of an item (item_id, text).

    An item with fewer words counts as a whole; one without words is never found.
    Case (A-Z) and punctuation don't matter. Returns ``docs`` with n_words,
    word_spans (merged spans of hit words), spans (the same in code points) and
    item_ids (sorted text ids of the items found); columns of these names are
    replaced. A null or empty text has no words. An item without an id marks words
    but isn't listed.
    """
    size_of = F.coalesce(F.octet_length("text"), F.lit(0))
    blocks = max(1, -(-(items.agg(F.sum(size_of)).first()[0] or 0) // BLOCK_BYTES))
    span = "array<struct<start: bigint, stop: bigint>>"
    empty = F.array().cast(span)
    out = docs.withColumns(
        {"text": F.col("text").cast("string"), "n_words": F.lit(0).cast("long"), "word_spans": empty, "spans": empty,
         "item_ids": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        rows = rows.distinct().collect()
        phrases = Phrases.of([r["item_id"] for r in rows], [r["text"] for r in rows], size)
        out = out.mapInArrow(_search(phrases), out.schema)
    return out


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document (doc_id, text) repeats passages of the items: words,
    hit words, items found with a digest of their ids, and whether any was found."""
    found = find_passages(docs.select("doc_id", "text"), items, size)
    hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("word_spans") > 0).alias("contaminated"),
        "spans",
    )


def without_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with the passages of the items cut out of their texts."""
    found = find_passages(docs, items, size)
    return found.withColumn("text", without_spans(F.col("text"), F.col("spans"))).select(*docs.columns)
