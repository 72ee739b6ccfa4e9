"""Groups of near-duplicate documents: a multi-index Hamming join on MinHash signatures.

A signature has CHUNKS chunks of WIDTH hash values. If two signatures differ in
fewer than CHUNKS * (ERRORS + 1) values, then some chunk differs in at most ERRORS
values. Each chunk is therefore entered once for every way to leave ERRORS values
out, and two such signatures always share an entry. At a similarity of 0.8, a chunk
of 4 values differs in two or more with probability 0.18, all 7 with 6 in a million.

Entries only say who may be alike. Documents joined by entries, however loosely,
form a family, and links are confirmed within families on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.graph import components
from skymart.llm.tables import stored
from skymart.llm.words import SPACED, Words, mixed, shingles, slices

CHUNKS, WIDTH, ERRORS = 7, 4, 1
# Documents, and shingles, that one confirming task compares at a time. Larger
# families are compared block by block, each pair of blocks in a task of its own.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000

_FACTORS = mixed(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def signature_entries(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Index entries (rows: texts) of shingle sets that aren't empty."""
    lows = np.stack([np.minimum.reduceat(values * f, first) >> np.uint64(32) for f in _FACTORS])
    out = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(chunk * WIDTH, (chunk + 1) * WIDTH), WIDTH - ERRORS):
            entry = np.full(lows.shape[1], hash(kept) & 0xFFFFFFFF, np.uint64)
            for k in kept:
                entry = mixed(entry * np.uint64(0x9E3779B97F4A7C15) + lows[k])
            out.append(entry)
    return np.stack(out, axis=1)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = shingles(Words(part.column("text"), SPACED), size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                sums = np.zeros((2, len(counts)), np.uint64)
                entries = np.zeros((0, 1), np.uint64)
                if len(some):
                    starts = first[:-1][some]
                    sums[0, some] = np.add.reduceat(values, starts)
                    sums[1, some] = np.add.reduceat(mixed(values), starts)
                    entries = signature_entries(values, starts)
                ends = np.concatenate([[0], np.cumsum((counts > 0) * entries.shape[1])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(entries.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "sum1", "sum2", "entries"],
                )

    return sign


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = shingles(Words(part.column("text"), SPACED), size)
                packed = pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
                names = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], packed], [*names, "shingles"])

    return sets


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (id, least id of its group) among shingle sets, where two sets belong
    together at ``100 * intersection >= percent * union``, and so do their groups."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    group, mark = np.arange(len(ids)), np.zeros(len(numbers) + 1, bool)
    for k in range(len(ids) - 1):
        own = numbers[starts[k] : starts[k] + sizes[k]]
        mark[own] = True
        common = np.add.reduceat(mark[numbers], starts, dtype=np.int64)
        mark[own] = False
        alike = 100 * common >= percent * (sizes + sizes[k] - common)
        joined = np.unique(group[alike])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            if not group.any():
                break
    for g in np.unique(group):
        members = ids[group == g]
        least = members.min()
        yield from ((int(m), int(least)) for m in members if m != least)


def _confirm(percent: int):
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, family in rows.groupby("family", sort=False):
            if len(family) > 1:
                sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
                links += linked_groups(family["id"].to_numpy(), sets, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``size``-word shingles are alike.

    Two documents are linked if ``100 * intersection >= percent * union``. Returns
    per row of ``docs``: doc_id, n_shingles, component_id (the least doc_id that
    links lead to) and kept (it is that document). Documents without words are
    linked with nothing. Rows with the same doc_id count as one document. A row
    without doc_id is linked with nothing, kept, and has no component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(
        texts.mapInArrow(
            _signatures(size), "doc_id long, n_shingles long, sum1 long, sum2 long, entries array<long>"
        ),
        "signatures",
    )
    same = ["n_shingles", "sum1", "sum2"]
    # Equal sets are one class, found without the index and compared once.
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "entries")).alias("least"))
        .select(*same, F.col("least.doc_id").alias("id"), F.col("least.entries").alias("entries")),
        "classes",
    )
    entries = classes.select("id", F.explode("entries").alias("entry"))
    heads = entries.groupBy("entry").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    loose = entries.join(heads, "entry").select(F.col("id").alias("a"), F.col("head").alias("b"))
    links = _confirmed(texts, classes, components(loose), size, percent)
    found = components(links)
    named = classes.select(*same, "id").join(found, "id", "left")
    labels = named.select(*same, F.coalesce("component", "id").alias("component_id"))
    # Classes of one document need no row of their own in the join below.
    out = signed.drop("entries").join(labels, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _confirmed(texts: DataFrame, classes: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within families, confirmed on full shingle sets."""
    members = families.select(F.col("id"), F.col("component").alias("family")).union(
        families.select(F.col("component").alias("id"), F.col("component").alias("family")).distinct()
    )
    members = members.join(classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    sizes = members.groupBy("family").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    sizes = stored(
        sizes.select(
            "family",
            F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"),
            "shingles",
        ),
        "families",
    )
    # Small families share a task: as many tasks as their shingles fill.
    total = sizes.where("blocks = 1").agg(F.sum("shingles")).first()[0] or 0
    shared = max(1, total // BLOCK_SHINGLES * 2)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other))
    )
    placed = members.join(sizes.drop("shingles"), "family").select("id", "family", "blocks")
    sets = (
        texts.join(placed, texts["doc_id"] == placed["id"])
        .select("id", "family", "blocks", "text")
        .mapInArrow(_shingle_sets(size), "id long, family long, blocks long, shingles binary")
    )
    task = F.when(F.col("blocks") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(shared)))
    return (
        sets.select("id", "family", "shingles", task.alias("task"), F.explode(pairs).alias("pair"))
        .groupBy("task", "pair")
        .applyInPandas(_confirm(percent), "a long, b long")
    )
