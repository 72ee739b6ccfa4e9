"""Remove lines and sentences that an earlier document, or the same one, already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.tables import stored, without_spans
from skymart.llm.words import SPACED, Words, mixed, slices

# Words that a unit has at least. Shorter sentences are part of the next one; shorter
# lines ("The end.") repeat by chance and are never removed.
LEAST_WORDS = 5
# Words that repeats have together, one after the other, before they are removed. Ordinary
# documents share a sentence or a line here and there.
PASSAGE_WORDS = 25
# Scripts without spaces between words: first and last character, and how many
# characters count as a word.
UNSPACED = [("\u0e00", "\u0eff", 4), ("\u1000", "\u109f", 4), ("\u1780", "\u17ff", 4), ("\u3041", "\u9fff", 2), ("\U00020000", "\U0003ffff", 2)]
# Full stops after which no space need follow, with the quotes and brackets they close.
STOPS = re.compile("(?:{})+(?:{})*".format(*("|".join(marks) for marks in ("。！？．｡।॥؟۔։።။។", "」』）】》”’"))).encode())

UNITS = "doc_id long, text_key long, digest long, start long, stop long, words long"


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _weights(data: np.ndarray) -> np.ndarray:
    """For each byte the quarters of a word that the character it begins counts for, in
    scripts without spaces."""
    out = np.zeros(len(data), np.int64)
    places = np.flatnonzero(data >= 0xE0)
    if len(places):
        code = np.zeros(len(places), np.int64)
        for k in range(3):
            code = code << 8 | data[np.minimum(places + k, len(data) - 1)]
        for first, last, size in UNSPACED:
            low, high = (int.from_bytes(c.encode()[:3], "big") for c in (first, last))
            out[places[(code >= low) & (code <= high)]] = 4 // size
    return out


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, cut after full stops inside them, and those stops."""
    found = np.array([m.span() for m in STOPS.finditer(words.data)], np.int64).reshape(-1, 2)
    stops = np.minimum(found[:, 1], words.text_starts[np.searchsorted(words.text_starts, found[:, 0], side="right")])
    place = np.searchsorted(words.starts, stops, side="left") - 1
    inside = stops[stops < words.ends[place]] if len(stops) else stops
    return np.union1d(words.starts, inside), np.union1d(words.ends, inside), stops


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per unit: a line, or a part of it that ends with a sentence."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"), SPACED)
            if not len(words.hashes):
                continue
            begins, closes, marks = _parts(words)
            n, text_first = len(begins), np.searchsorted(begins, words.text_starts)
            owner = np.repeat(np.arange(len(part)), np.diff(text_first))
            nexts = np.append(begins[1:], len(words.data))
            lines = _sums(words.data == 0x0A)
            line_end = lines[nexts] > lines[closes]
            line_end[text_first[1:][text_first[1:] > 0] - 1] = True
            sentence_end = line_end | np.isin(words.data[closes - 1], list(b".!?")) | np.isin(closes, marks)
            ends = np.flatnonzero(sentence_end)
            # Quarters of words up to each one.
            weights = _sums(_weights(words.data))
            sizes = _sums(np.maximum(4, weights[closes] - weights[begins]))
            long = np.diff(sizes[np.concatenate([[0], ends + 1])]) >= 4 * LEAST_WORDS
            stops = ends[long | line_end[ends]] + 1
            starts = np.concatenate([[0], stops[:-1]])
            place = np.arange(n) - np.repeat(starts, stops - starts)
            digests = np.add.reduceat(mixed(words.hash_range(begins, closes) + mixed(place.astype(np.uint64))), starts)
            chars = _sums((words.data & 0xC0) != 0x80)
            doc = owner[starts]
            base = chars[words.text_starts[doc]]
            until = np.where(stops == text_first[doc + 1], words.text_starts[doc + 1], nexts[stops - 1])
            first, last = chars[begins[starts]] - base, chars[until] - base
            kept = np.flatnonzero(sizes[stops] - sizes[starts] >= 4 * LEAST_WORDS)
            rows = pa.array(doc[kept])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(rows),
                    part.column("text_key").take(rows),
                    pa.array(digests[kept].view(np.int64)),
                    pa.array(first[kept]),
                    pa.array(last[kept]),
                    pa.array((sizes[stops] - sizes[starts])[kept] // 4),
                ],
                ["doc_id", "text_key", "digest", "start", "stop", "words"],
            )


def _passages(repeats: DataFrame) -> DataFrame:
    """Join repeats that follow one another, and list the long ones of each document."""
    order = Window.partitionBy("doc_id", "text_key").orderBy("start")
    before = F.lag("stop").over(order)
    joined = repeats.select(
        "*",
        (before.isNull() | (F.col("start") > before)).cast("int").alias("begins"),
        # Rows of a document that was loaded twice count once.
        F.when(~F.col("start").eqNullSafe(F.lag("start").over(order)), F.col("words")).alias("new_words"),
    ).withColumn("passage", F.sum("begins").over(order))
    passages = joined.groupBy("doc_id", "text_key", "passage").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("new_words").alias("words")
    )
    spans = F.array_sort(F.collect_list(F.struct("start", "stop")))
    return passages.where(F.col("words") >= PASSAGE_WORDS).groupBy("doc_id", "text_key").agg(spans.alias("removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with every passage kept only where it comes first, by
    doc_id and then by position.

    A passage is a run of lines or sentences that all came before, with PASSAGE_WORDS words
    at least. Case (A-Z) and the kind of white space don't matter. Adds removed, the spans cut
    from the original text as (start, stop) in code points; a column of that name is
    replaced. A null text stays null, a text of repeats alone becomes empty. Rows that
    are equal in doc_id and text are one document and all keep the same text. Rows
    without doc_id have no rank: they stay whole and make nothing else a repeat.
    """
    docs = docs.drop("removed")
    # The text is part of the key, so that rows which share an id keep their own spans.
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    units = stored(keyed.where("doc_id is not null").mapInArrow(_units, UNITS), "text-units")
    rank = F.struct("doc_id", "text_key", "start")
    firsts = units.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first < last")
    repeats = units.join(firsts.select("digest", "first"), "digest").where(rank > F.col("first"))
    spans = _passages(repeats)
    own = (docs["doc_id"].cast("long") == spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["text_key"])
    found = docs.join(spans, own, "left").select(*(docs[c] for c in docs.columns), spans["removed"])
    return found.withColumn("text", without_spans(F.col("text"), F.col("removed")))
