"""Toxicity scores from a factorisation machine over hashed terms.

A document is the set of its words and word beginnings, hashed. Each term has a
weight and a small vector; a pair of terms adds the product of their vectors, so a
pair can count for more, or less, than its two terms alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import LETTERS, Words, slices

# Labelled documents that the model is fitted on, at most: those with the smallest
# hashes of their ids. The fit runs in one task and its time follows this number.
TRAINING_DOCUMENTS = 10_000
# Bytes of a word's beginning that are terms too, for inflected and compound words.
BEGINNINGS = (4, 5)
TERM_BITS = np.uint64(24)
FACTORS, STEPS, RATE, SHRINK = 4, 300, 0.05, 1e-4
# A term is used if it is in so many training documents, and its share of toxic ones
# is so many standard errors from the share over all documents; or if it is in a pair
# that tells toxic texts which no single term tells (see pair_terms).
LEAST_DOCUMENTS, LEAST_ERRORS = 3, 3.0
# Such a pair is in so many of these texts, and in such a share of them.
LEAST_PAIRED, LEAST_PAIRED_SHARE = 5, 0.01


def terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms and the texts they are in, with repetitions."""
    owner, found = words.owners(), [words.hashes]
    owners = [owner]
    for length in BEGINNINGS:
        long = words.ends - words.starts > length
        starts = words.starts[long]
        found.append(words.hash_range(starts, starts + length) + np.uint64(length))
        owners.append(owner[long])
    return (np.concatenate(found) >> (np.uint64(64) - TERM_BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(term: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((owner << np.int64(TERM_BITS)) | term)
    return both & ((1 << int(TERM_BITS)) - 1), both >> np.int64(TERM_BITS)


def _count(number: np.ndarray, size: int, owner: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts have each term, and the sum of their labels. Looks at a million
    pairs at a time, since numpy's count needs wide copies of what it counts."""
    seen, toxic = np.zeros(size, np.int64), np.zeros(size)
    for at in range(0, len(number), 1 << 20):
        part = slice(at, at + (1 << 20))
        seen += np.bincount(number[part], minlength=size)
        toxic += np.bincount(number[part], labels[owner[part]], minlength=size)
    return seen, toxic


def _evidence(toxic: np.ndarray, seen: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """How surely ``toxic`` of ``seen`` texts are more than a ``share``: the chance of it
    is at most e to minus this (Chernoff's bound)."""
    p, q = np.clip(toxic / np.maximum(seen, 1), 1e-9, 1 - 1e-9), np.clip(share, 1e-9, 1 - 1e-9)
    return np.where(p > q, seen * (p * np.log(p / q) + (1 - p) * np.log((1 - p) / (1 - q))), 0.0)


def pair_terms(number: np.ndarray, owner: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` terms are in a pair that is toxic only together.

    Looks at the texts without a term that is surely toxic by itself. A pair counts if
    most texts with both terms are toxic, more than texts with one of them are, and so
    surely that less than one pair is expected to be found by chance.
    """
    found, n = np.zeros(size, bool), len(labels)
    seen, toxic = _count(number, size, owner, labels)
    clear = (_evidence(toxic, seen, labels.mean() if n else 0.0) > np.log(max(size, 2))) & (2 * toxic > seen)
    left = np.ones(n, bool)
    left[owner[clear[number]]] = False
    row = np.cumsum(left) - 1
    missed = labels[left]
    least = max(LEAST_PAIRED, LEAST_PAIRED_SHARE * missed.sum())
    toxic = _count(number, size, owner, labels * left)[1]
    terms = np.flatnonzero(toxic >= least)
    if len(terms) < 2:
        return found
    place = np.full(size, -1, np.int32)
    place[terms] = np.arange(len(terms))
    present = np.zeros((len(missed), len(terms)), bool)
    for at in range(0, len(number), 1 << 20):
        text, term = owner[at : at + (1 << 20)], place[number[at : at + (1 << 20)]]
        used = left[text] & (term >= 0)
        present[row[text[used]], term[used]] = True
    base, toxic, seen = missed.mean(), toxic[terms], present.sum(0)
    for a in range(0, len(terms), 256):
        both = np.zeros((2, len(terms[a : a + 256]), len(terms)), np.float32)
        for b in range(0, len(missed), 512):
            texts = present[b : b + 512].astype(np.float32)
            own = texts[:, a : a + 256].T
            both += own @ texts, (own * missed[b : b + 512].astype(np.float32)) @ texts
        for c in range(0, both.shape[1], 32):  # a few rows at a time, for the memory of what follows
            few, (together, marked) = terms[a + c : a + c + 32], both[:, c : c + 32]
            # The share of toxic texts where a term is without the other; where it never is, of all with it.
            one, other = (
                np.where(n > together, (t - marked) / np.maximum(n - together, 1), t / n)
                for t, n in ((toxic[a + c : a + c + len(few), None], seen[a + c : a + c + len(few), None]), (toxic[None], seen[None]))
            )
            expected = np.maximum(np.maximum(one, other), np.maximum(base, one * other / base))
            sure = _evidence(marked.astype(float), together.astype(float), expected) > 2 * np.log(len(terms))
            found[few] = (sure & (marked >= least) & (2 * marked > together)).any(axis=1)
    return found


@dataclass
class FactorisationMachine:
    """``vocabulary``: sorted hashed terms, with a weight and a vector each."""

    vocabulary: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    @classmethod
    def fit(cls, term: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
        """Fit on distinct (term, document) pairs and 0/1 labels by document."""
        n, rate = len(labels), float((labels.sum() + 0.5) / (len(labels) + 1))
        vocabulary = np.unique(term)
        number = np.empty(len(term), np.int32)
        for at in range(0, len(term), 1 << 20):
            number[at : at + (1 << 20)] = np.searchsorted(vocabulary, term[at : at + (1 << 20)])
        seen, toxic = _count(number, len(vocabulary), owner, labels)
        errors = np.abs(toxic - seen * rate) / np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
        chosen = (seen >= LEAST_DOCUMENTS) & (errors >= LEAST_ERRORS)
        chosen |= pair_terms(number, owner, labels, len(vocabulary))
        kept = chosen[number]
        owner, number = owner[kept], (np.cumsum(chosen) - 1)[number[kept]]
        size = int(chosen.sum())
        values = np.zeros((size, 1 + FACTORS))
        values[:, 1:] = np.random.default_rng(0).normal(0, 0.05, (size, FACTORS))
        bias = np.log(rate / (1 - rate))
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        mean_b = spread_b = 0.0

        def by(index, weight, length):
            return np.bincount(index, weight, minlength=length)

        for step in range(1, STEPS + 1):
            own = values[number]
            sums = np.stack([by(owner, own[:, f], n) for f in range(1 + FACTORS)], axis=1)
            squares = by(owner, (own[:, 1:] ** 2).sum(1), n)
            logit = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / max(n, 1)
            grad = np.empty_like(values)
            grad[:, 0] = by(number, slope[owner], size)
            for f in range(1, 1 + FACTORS):
                grad[:, f] = by(number, slope[owner] * (sums[owner, f] - own[:, f]), size)
            grad += SHRINK * values
            mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
            mean_b, spread_b = 0.9 * mean_b + 0.1 * slope.sum(), 0.999 * spread_b + 0.001 * slope.sum() ** 2
            scale = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            values -= scale * mean / (np.sqrt(spread) + 1e-8)
            bias -= scale * mean_b / (np.sqrt(spread_b) + 1e-8)
        return cls(vocabulary[chosen], values[:, 0], values[:, 1:], float(bias))

    def score(self, words: Words) -> np.ndarray:
        """Probability of the label for each text."""
        n = len(words.first) - 1
        logit = np.full(n, self.bias)
        if len(self.vocabulary):
            term, owner = terms(words)
            place = np.minimum(np.searchsorted(self.vocabulary, term), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == term
            place, owner = _distinct(place[known], owner[known])
            own = self.vectors[place]
            sums = np.stack([np.bincount(owner, v, minlength=n) for v in own.T], axis=1)
            logit += np.bincount(owner, self.weights[place] - 0.5 * (own**2).sum(1), minlength=n)
            logit += 0.5 * (sums**2).sum(1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Terms and texts are numbered in 32 bits, which halves what the task holds.
    found, owners, labels, n = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0)], 0
    for batch in batches:
        for part in slices(batch):
            term, owner = _distinct(*terms(Words(part.column("text"), LETTERS)))
            found.append(term.astype(np.int32))
            owners.append((owner + n).astype(np.int32))
            labels.append(part.column("label").to_numpy().astype(float))
            n += len(part)
    term, owner = np.concatenate(found), np.concatenate(owners)
    found.clear()
    owners.clear()
    model = FactorisationMachine.fit(term, owner, np.concatenate(labels))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks
    0 or 1; at most TRAINING_DOCUMENTS labels are used. Without labels every text
    scores one half."""
    known = labels.where("toxic in (0, 1) and doc_id is not null")
    sample = known.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "label")
    rows = texts.repartition(1).mapInArrow(_fit, "model binary").collect()
    return pickle.loads(bytes(rows[0]["model"])) if rows else FactorisationMachine(np.zeros(0), *[np.zeros(0)] * 2, 0.0)


def score_toxicity(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with toxicity: the probability that its text is toxic. A null or empty
    text gets the share of toxic texts in training. A column of that name is replaced."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(model.score(Words(part.column("text"), LETTERS)))
                columns = [scores if n == "toxicity" else part.column(n) for n in part.schema.names]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    out = docs.withColumns({"text": F.col("text").cast("string"), "toxicity": F.lit(0.0)})
    return out.mapInArrow(score, out.schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
