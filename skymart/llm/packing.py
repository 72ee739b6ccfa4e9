"""Pack tokenised documents into training sequences of a fixed length.

Best-fit decreasing needs the number of pieces of each length and nothing else,
so the plan is made from a histogram with one entry a length. It is as small for
a billion documents as for a thousand. The pieces are then ranked within their
length, and each takes the place that the plan has for its rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skymart.llm.tables import stored
from skymart.llm.words import Words, slices

# Words whose ids a worker remembers. It bounds memory only: what is not remembered is
# encoded again.
REMEMBERED = 900_000
# Groups that each length is split into for ranking, so that a length held by many
# pieces is numbered by many tasks.
RANK_GROUPS = 512

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = PIECES + ", sequence_id long, offset long"

# White space beyond ASCII. Tokenizers take it for a space, so it may part a word in two.
WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_encoders: dict[int, WordEncoder] = {}


# Byte values of the hashed words: all differ, and only ASCII white space is 0.
EXACT = np.arange(256, dtype=np.uint8)
EXACT[[0x20, *range(0x09, 0x0E)]] = 0
EXACT[0] = 0x20
ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# The letters of Latin-1. In UTF-8 those beyond ASCII are 0xC3 and a second byte, which is
# one of two signs among them otherwise.
LETTERS = ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
SIGNS = [c.encode()[1] for c in "×÷"]
# Bytes of the longest words that are told apart by the hashes of the array passes. These
# have known clashes between words of a thousand bytes and more.
HASHED_BYTES = 64


class WordEncoder:
    """Token ids of texts, put together from the ids of their words.

    Right for tokenizers whose tokens never span ASCII white space and that give
    it no ids of its own. A word of Latin letters and the mark after it are looked up one
    by one, if the tokenizer parts them as well. Words are kept as 64-bit hashes in sorted
    arrays, so a batch is looked up without a Python loop over its words.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = re.compile("|".join([*map(re.escape, special), WIDE_SPACE.pattern]))
        # What each letter is for the model, where words of letters are one part.
        images = {ord(c): "".join(self._parts(c)) for c in LETTERS}
        whole = self._parts(LETTERS) == [LETTERS.translate(images)]
        self.letters, self.plain = images if whole else None, re.compile(f"[{LETTERS}]+")
        parted = [c for c in ",.;:!?" if whole and self._parts("ab" + c) == self._parts("ab") + self._parts(c)]
        self.marks = np.isin(np.arange(256), [ord(c) for c in parted if not any(c in t for t in special)])
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """Unsigned 32-bit ids of each text, in the machine's (little-endian) order."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"])):
            words = Words(part.column("text"), EXACT)
            starts, ends, first = self._units(words)
            place = self._places(words, starts, ends)
            sizes = self.sizes[place]
            until = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(until[-1]) + np.repeat(self.begins[place] - until[:-1], sizes)].tobytes()
            edges = (4 * until[first]).tolist()
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                yield ids[start:stop]

    def _units(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, with marks after letters apart, and each text's first."""
        latin = words.data == 0xC3
        latin[:-1] &= ~np.isin(words.data[1:], SIGNS)
        letter = ASCII_LETTER[words.data] | latin
        letter[1:] |= latin[:-1]
        letters = np.concatenate([[0], np.cumsum(letter, dtype=np.int64)])
        plain = letters[words.ends] - letters[words.starts] == words.ends - words.starts - 1
        marked = plain & (words.ends - words.starts > 1) & self.marks[words.data[words.ends - 1]]
        until = np.concatenate([[0], np.cumsum(1 + marked)])
        starts, ends = np.repeat(words.starts, 1 + marked), np.repeat(words.ends, 1 + marked)
        mark = until[1:][marked] - 1
        starts[mark] = ends[mark - 1] = ends[mark] - 1
        return starts, ends, until[words.first]

    def _places(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word is in the arrays of known ones, after learning the new ones."""
        hashes = words.hash_range(starts, ends)
        for k in np.flatnonzero(ends - starts > HASHED_BYTES):
            hashes[k] = hash(words.data[starts[k] : ends[k]].tobytes()) % 2**64
        distinct, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~self._has(distinct)
        if new.any():
            if len(self.known) > REMEMBERED:
                self._forget()
                new[:] = True
            data = words.data.tobytes()
            found = self._learn([data[starts[k] : ends[k]] for k in example[new]])
            sizes = np.array([len(ids) for ids in found], np.int64)
            at = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, at, distinct[new])
            self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at, sizes)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        return np.searchsorted(self.known, distinct)[number]

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer's own steps before its model make of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, words: list[bytes]) -> list[list[int]]:
        """Encode each word by the tokenizer's own steps."""
        texts = b" ".join(words).decode()
        special = self.apart.search(texts)
        tokenize, plain, found = self.tokenizer.model.tokenize, self.plain.fullmatch, []
        for word in texts.split(" ") if words else []:
            if special and self.apart.search(word):
                found.append(self.tokenizer.encode(word, add_special_tokens=False).ids)
            elif self.letters and plain(word):
                found.append([t.id for t in tokenize(word.translate(self.letters))])
            else:
                found.append([t.id for part in self._parts(word) for t in tokenize(part)])
        return found


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    ``tokenizer_json`` is the text of the tokenizer's definition; it travels with
    the tasks, which need no file of their own.
    """
    key = zlib.crc32(tokenizer_json.encode())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task a core already
        if key not in _encoders:
            _encoders[key] = WordEncoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(
                batch.column(0).to_pylist(), _encoders[key].encode(batch.column(1)), strict=True
            ):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first rank, first sequence, offset): the piece of that
    length with rank ``first rank + i`` goes to ``first sequence + i``, up to the
    next run of the length. Equal sequences are handled together, so the work
    follows the number of different lengths and not the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            else:
                first, many = free[room].pop()
                if not free[room]:
                    del free[room]
            each = room // length
            filled = min(many, left // each)
            if not filled:
                each, filled = left, 1
            for k in range(each):
                runs.append((length, rank, first, capacity - room + k * length))
                rank += filled
            left -= each * filled
            if room > each * length:
                free.setdefault(room - each * length, []).append((first, filled))
            if many > filled:
                free.setdefault(room, []).append((first + filled, many - filled))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``capacity`` ids.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset. Only documents longer than a sequence are cut. A null or empty
    text is the end id alone; repeated rows and null ids are packed like others.
    An empty table gives no rows.
    """
    pieces = stored(
        token_pieces(docs, tokenizer_json, capacity, end_id).withColumn(
            "part", F.pmod(F.spark_partition_id(), F.lit(RANK_GROUPS))
        ),
        "token-pieces",
    )
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_best_fit(counts, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("own", F.row_number().over(own)).join(offsets, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 44) + runs[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1]
            places = [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + places, [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    rank = (F.col("before") + F.col("own") - 1).alias("rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", rank).mapInArrow(place, PLACES)
