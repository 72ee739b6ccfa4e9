"""Score documents with an interpolated n-gram model of the whole corpus.

The counts don't fit one machine, and a join of every word with its counts would
move the corpus several times over. Documents are therefore grouped into blocks. A
block asks once for each n-gram that it has: it sends sorted hashes to the task that
owns their range, which adds up all blocks' training counts and sends the totals back
in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.tables import stored
from skymart.llm.words import BASE, SPACED, Words, mixed, slices

ORDER = 2
# Text bytes in a block, and n-grams that a counting task handles at once.
BLOCK_BYTES = 4 << 20
RANGE_GRAMS = 2_000_000
# Bits of the hashes of single words, which are counted exactly, and of longer n-grams.
WORD_BITS, GRAM_BITS = 64, 48
END = np.uint64(0x51ED270B4D2F7A65)
# Steps of the logarithm (base 2) of a component's probability that share a cell when
# the mixture weights are learnt. Scores use exact values.
CELLS = 8
EM_ROUNDS = 60


def _planes(values: np.ndarray) -> bytes:
    """Bytes of 64-bit numbers, all first bytes first, so that small numbers compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, limit=BLOCK_BYTES):
            offsets = pa.array([0, len(part)], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, part.column(n)) for n in ("doc_id", "text", "train")]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["block", "doc_id", "text", "train"])
            number += 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each text, and the tokens by text."""
    found, counts = [], []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        words = Words(part.column(0), SPACED)
        found.append(np.insert(words.hashes, words.first[1:], END))
        counts.append(words.counts() + 1)
    return np.concatenate(found), np.concatenate(counts)


def _grams(tokens: np.ndarray) -> list[np.ndarray]:
    """For each order the hash of the n-gram that ends at each token. An end is also
    what comes before the first text."""
    out, before = [tokens], tokens
    for order in range(2, ORDER + 1):
        before = np.concatenate([[END], before[:-1]])
        before = mixed(before * BASE + tokens + np.uint64(order))
        out.append(before >> np.uint64(64 - GRAM_BITS))
    return out


def _requests(ranges: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tokens, counts = _tokens(batch.column("text")[row].values)
                train = np.repeat(batch.column("train")[row].values.to_numpy(zero_copy_only=False), counts)
                rows = []
                for order, grams in enumerate(_grams(tokens), 1):
                    keys, number = np.unique(grams, return_inverse=True)
                    own = np.bincount(number, train, minlength=len(keys)).astype(np.uint64)
                    top = keys >> np.uint64((WORD_BITS if order == 1 else GRAM_BITS) - 32)
                    owner = top * np.uint64(ranges) >> np.uint64(32)
                    edges = np.searchsorted(owner, np.arange(ranges + 1))
                    for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        if a < b:
                            steps = np.diff(keys[a:b], prepend=np.uint64(0))
                            rows.append((order, r, batch.column("block")[row].as_py(), _planes(steps), _planes(own[a:b])))
                for k in range(0, len(rows), 64):
                    columns = zip(*rows[k : k + 64], strict=True)
                    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["gram", "range", "block", "keys", "counts"])

    return ask


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one range of n-grams. The row without a block has how many different
    ones training has, and how many in all."""
    keys = [np.cumsum(_from_planes(k), dtype=np.uint64) for k in rows["keys"]]
    counts = np.concatenate([_from_planes(c) for c in rows["counts"]])
    unique, number = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(number, counts, minlength=len(unique)).astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_planes(sums[number[e - len(k) : e]]) for k, e in zip(keys, ends, strict=True)]
    out = pd.DataFrame({"gram": rows["gram"], "range": rows["range"], "block": rows["block"], "totals": answers})
    out["types"], out["tokens"] = 0, 0
    first = rows.iloc[0]
    out.loc[len(out)] = [first["gram"], first["range"], None, b"", int((sums > 0).sum()), int(sums.sum())]
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The training counts of each document's n-grams, order after order."""
    for batch in batches:
        for row in range(len(batch)):
            tokens, sizes = _tokens(batch.column("text")[row].values)
            answers = sorted(batch.column("answers")[row].as_py(), key=lambda a: (a["gram"], a["range"]))
            found = []
            for order, grams in enumerate(_grams(tokens), 1):
                totals = np.concatenate([_from_planes(a["totals"]) for a in answers if a["gram"] == order])
                found.append(totals[np.unique(grams, return_inverse=True)[1]])
            found = np.stack(found)
            ends = np.cumsum(sizes)
            data = [_planes(found[:, a:b].reshape(-1)) for a, b in zip(ends - sizes, ends, strict=True)]
            columns = [batch.column("doc_id")[row].values, batch.column("train")[row].values, pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "train", "counts"])


class _Events:
    """Training counts at every token of a batch of counted documents."""

    def __init__(self, batch: pa.RecordBatch, ends: int):
        data = [_from_planes(c).reshape(ORDER, -1) for c in batch.column("counts").to_pylist()]
        self.sizes = np.array([d.shape[1] for d in data])
        self.grams = np.concatenate(data, axis=1).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # The context's count is that of the n-gram before, less one word; an end before a text.
        self.contexts = np.zeros_like(self.grams)
        self.contexts[1:, 1:] = self.grams[:-1, :-1]
        self.contexts[1:, self.starts] = ends
        self.train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), self.sizes)


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Documents' contexts by how often they are seen: 0, 1, 2-3, 4-7 and so on."""
    return np.frexp(contexts.astype(float))[1]


def _parts(grams: np.ndarray, contexts: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Maximum-likelihood estimates by order, after the same chance for every word."""
    contexts = np.concatenate([np.full_like(contexts[:1], tokens), contexts[1:]])
    rest = np.full((1, grams.shape[1]), 1 / (types + 1))
    return np.concatenate([rest, np.where(contexts > 0, grams / np.maximum(contexts, 1), 0.0)])


def learn_weights(cells: pd.DataFrame) -> dict[int, np.ndarray]:
    """Mixture weights by context bucket, by expectation-maximisation over held-out events.

    ``cells``: bucket, n, and the components' probabilities p0, p1, ...
    """
    weights = {}
    for bucket, own in cells.groupby("bucket"):
        parts = own[[c for c in own.columns if c.startswith("p")]].to_numpy()
        n, mix = own["n"].to_numpy(float), np.full(parts.shape[1], 1 / parts.shape[1])
        for _ in range(EM_ROUNDS):
            share = parts * mix
            mix = (share / share.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
        # No word may become impossible.
        weights[int(bucket)] = (mix + 1e-6) / (mix + 1e-6).sum()
    return weights


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (doc_id, text), learnt where ``train`` holds.

    Tokens are the words between ASCII white space, with A-Z in lower case, and an
    end. Returns per row doc_id, train, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (single words with one added to each count) and score.
    A null text is an empty one: an end alone. Ids may be null or repeated. Without
    training rows every token is equally likely.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    lists = "block long, doc_id array<long>, text array<string>, train array<boolean>"
    blocks = stored(texts.mapInArrow(_blocks, lists), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("text", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t)))).first()[0]
    ranges = max(1, (size or 0) // 8 // RANGE_GRAMS + 1)
    asked = blocks.mapInArrow(_requests(ranges), "gram int, range int, block long, keys binary, counts binary")
    answer = "gram int, range int, block long, totals binary, types long, tokens long"
    answers = stored(asked.groupBy("gram", "range").applyInPandas(_totals, answer), "gram-totals")
    known = answers.where("gram = 1 and block is null").agg(F.sum("types").alias("v"), F.sum("tokens").alias("n")).first()
    types, tokens = known["v"] or 0, known["n"] or 0
    texts_learnt = texts.where("train").count()

    own = answers.where("block is not null").groupBy("block")
    own = own.agg(F.collect_list(F.struct("gram", "range", "totals")).alias("answers"))
    counted = stored(
        blocks.join(own, "block").mapInArrow(_counted, "doc_id long, train boolean, counts binary"), "gram-counts"
    )

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training tokens, each held out of its own counts, by bucket and probabilities."""
        for batch in batches:
            for part in slices(batch, "counts"):
                events = _Events(part, texts_learnt)
                grams, contexts = events.grams[:, events.train] - 1, events.contexts[:, events.train] - 1
                parts = _parts(grams, np.maximum(contexts, 0), max(tokens - 1, 1), types)[1:]
                steps = np.where(parts > 0, np.round(CELLS * np.log2(np.maximum(parts, 1e-300))), 1)
                keys = np.concatenate([_bucket(np.maximum(contexts[-1:], 0)), steps]).astype(np.int64)
                rows, n = np.unique(keys, axis=1, return_counts=True) if keys.shape[1] else (keys, np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, rows), pa.array(n)], ["bucket", *[f"s{k}" for k in range(1, ORDER + 1)], "n"]
                )

    steps = [f"s{k}" for k in range(1, ORDER + 1)]
    shape = ", ".join(f"{c} long" for c in ["bucket", *steps, "n"])
    held = counted.where("train").mapInArrow(cells, shape).groupBy("bucket", *steps).agg(F.sum("n").alias("n")).toPandas()
    held["p0"] = 1 / (types + 1)
    for k in range(1, ORDER + 1):
        held[f"p{k}"] = np.where(held[f"s{k}"] > 0, 0.0, 2.0 ** (held[f"s{k}"] / CELLS))
    weights = learn_weights(held)
    default = np.full(ORDER + 1, 1 / (ORDER + 1))
    table = np.stack([weights.get(b, weights.get(max(weights, default=0), default)) for b in range(65)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "counts"):
                events = _Events(part, texts_learnt)
                parts = _parts(events.grams, events.contexts, tokens, types)
                chance = np.einsum("ij,ji->i", table[_bucket(events.contexts[-1])], parts)
                single = np.log10((events.grams[0] + 1) / (tokens + types + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("train"),
                        pa.array(events.sizes.astype(np.int64)),
                        pa.array(np.add.reduceat((events.grams[0] > 0).astype(np.int64), events.starts)),
                        pa.array(np.full(len(part), tokens)),
                        pa.array(np.add.reduceat(single, events.starts)),
                        pa.array(np.add.reduceat(np.log10(chance), events.starts)),
                    ],
                    ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return counted.mapInArrow(
        score,
        "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
