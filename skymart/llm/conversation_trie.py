"""The tree of beginnings that conversations share, with what caching them would save.

A node stands for a distinct sequence of first turns. Its digest covers all of them, so
equal beginnings meet in one row wherever they come from. Sums over subtrees are made in
shards of conversations: each node is worth something in one conversation only, the least
that has it, and all its ancestors are on the path of that conversation. So even a
beginning that most conversations have is spread over all shards, and adding up what they
find for each node gives the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.tables import stored
from skymart.llm.words import mixed

# Rows of a shard, about, and turns of one conversation that a shard takes at most.
SHARD_ROWS, SHARD_DEPTH = 200_000, 50_000
ROOT = bytes(16)

PATHS = "conv_id long, depth long, digest binary, parent binary, words long, ends boolean"
SUMS = "digest binary, n_leaves long, saved_tokens long"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per node on the path of each conversation. Rows come sorted by conversation and
    turn; each one begins with a row that has no turn."""
    last = None
    for batch in batches:
        out = []
        for conv, turn, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turn is None:
                if last:
                    out.append((*last, True))
                last = (conv, 0, ROOT, None, 0)
            else:
                out.append((*last, False))
                above = last[2]
                last = (conv, last[1] + 1, hashlib.blake2b(above + turn, digest_size=16).digest(), above, words)
        yield _batch(out)
    if last:
        yield _batch([(*last, True)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [()] * 6
    names = ["conv_id", "depth", "digest", "parent", "words", "ends"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


class NodeTable:
    """A minimal perfect hash of distinct 16-byte digests: each has a slot of its own
    below their number.

    Digests that are alone in a cell of a first, half empty table take that cell, the others try
    the next table. The slot is the rank among the cells taken. The digest kept in each slot
    tells a stranger from a member.
    """

    def __init__(self, digests: np.ndarray):
        """``digests``: two unsigned 64-bit numbers a row."""
        self.levels, left, base = [], digests, 0
        while len(left):
            cell = self._cells(left, len(self.levels), 2 * len(left))
            taken = np.bincount(cell, minlength=2 * len(left)) == 1
            self.levels.append((taken, base + np.cumsum(taken) - 1))
            base += int(taken.sum())
            left = left[~taken[cell]]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(2 * level + 1)
        return (mixed(digests[:, 0] * seed + mixed(digests[:, 1] + seed)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (taken, ranks) in enumerate(self.levels):
            cell = self._cells(digests[left], level, len(taken))
            out[left] = ranks[cell]
            left = left[~taken[cell]]
        return out

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table doesn't have."""
        slots = self._slots(digests)
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """Add up leaves and saved tokens from the deepest nodes of a shard to its root."""
    nodes = NodeTable(_numbers(pc.unique(rows["digest"])))
    slots = nodes.find(_numbers(rows["digest"]))
    above = nodes.find(_numbers(pc.fill_null(rows["parent"], ROOT)))
    above[rows["parent"].is_null().to_numpy()] = -1
    depth, parent = np.zeros((2, len(nodes.digests)), np.int64)
    depth[slots], parent[slots] = rows["depth"].to_numpy(), above
    sums = np.zeros((len(nodes.digests), 2), np.int64)
    np.add.at(sums, slots, np.stack([rows["leaf"].to_numpy(), rows["saved"].to_numpy()], axis=1))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    some = np.flatnonzero(sums.any(axis=1))
    digests = pa.array([d.tobytes() for d in nodes.digests[some]], pa.binary())
    return pa.table({"digest": digests, "n_leaves": sums[some, 0], "saved_tokens": sums[some, 1]})


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of conversation ids with one digest as one comma-joined text each."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column("digest"), run_end_type=pa.int64())
        ends = runs.run_ends.to_numpy()
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        offsets = pa.array(np.append(starts, batch.num_rows).astype(np.int32))
        ids = pa.ListArray.from_arrays(offsets, batch.column("conv_id").cast(pa.string()))
        columns = [runs.values, batch.column("conv_id").take(pa.array(starts)), pc.binary_join(ids, ",")]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "first", "ids"])


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all lists of a digest, joined; they come in order."""
    last, state = None, None
    for batch in batches:
        out = []
        for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if digest == last:
                state.update(b"," + ids.encode())
                continue
            if last is not None:
                out.append((last, state.hexdigest()))
            last, state = digest, hashlib.sha256(ids.encode())
        yield _hash_batch(out)
    if last is not None:
        yield _hash_batch([(last, state.hexdigest())])


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["digest", "ends_sha256"])


def _end_hashes(paths: DataFrame) -> DataFrame:
    """For each node where conversations end: a hash of their ids in ascending order.

    Ids are joined to lists in ranges first, so the task that hashes a sequence which very many
    conversations have reads few rows.
    """
    ends = paths.where("ends").select("digest", "conv_id").repartitionByRange("digest", "conv_id")
    lists = ends.sortWithinPartitions("digest", "conv_id").mapInArrow(_id_lists, "digest binary, first long, ids string")
    dealt = lists.repartition("digest").sortWithinPartitions("digest", "first")
    return dealt.mapInArrow(_list_hashes, "digest binary, ends_sha256 string")


def _shard_rows(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """All paths, and what each node is worth on the path of its least conversation.

    Paths longer than SHARD_DEPTH go to several shards. What the deeper parts are worth
    is added at the last node of each part above them.
    """
    worth = nodes.select(
        "conv_id", "depth", "digest", "parent", (F.col("ended") == F.col("n_convs")).cast("long").alias("leaf"), "saved"
    )
    part = F.floor(F.col("depth") / SHARD_DEPTH)
    below = worth.withColumn("part", part).where("part > 0").groupBy("conv_id", "part").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    below = below.select("conv_id", F.explode(F.sequence(F.lit(1), "part")).alias("next"), "leaf", "saved")
    below = below.groupBy("conv_id", (F.col("next") * SHARD_DEPTH - 1).alias("depth")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    empty = paths.select("conv_id", "depth", "digest", "parent", F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))
    carried = empty.drop("leaf", "saved").where(F.pmod(F.col("depth") + 1, F.lit(SHARD_DEPTH)) == 0).join(below, ["conv_id", "depth"])
    inner = F.when(F.col("depth") % SHARD_DEPTH > 0, F.col("parent"))
    return empty.unionByName(worth).unionByName(carried).withColumn("part", part).withColumn("parent", inner)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds some that may have no turns. Returns a row per node:
    conv_id (the least that begins like this), depth (its number of turns), parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (words that need no second pass in its subtree if each node is computed
    once) and ends_sha256 (hash of the ids of the conversations that end here).

    Turns go by ``turn``, null first; turns that share one go in a fixed order that their
    contents decide. A null role or text is an empty one. Rows without conv_id belong to no
    conversation. No conversations give no rows.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    said = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    ).where("conv_id is not null")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    opened = said.unionByName(ids.distinct(), allowMissingColumns=True).repartition("conv_id")
    ordered = opened.sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
    paths = stored(ordered.select("conv_id", "digest", "words").mapInArrow(_paths, PATHS), "conversation-paths")

    nodes = paths.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("ends").cast("long")).alias("ended"),
        ((F.count("*") - 1) * F.min("words")).alias("saved"),
    )
    nodes = stored(nodes, "conversation-nodes")
    shards = max(1, paths.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("conv_id", "part"), F.lit(shards)).alias("shard")
    sums = _shard_rows(paths, nodes).groupBy(shard).applyInArrow(_subtree_sums, SUMS)
    sums = sums.groupBy("digest").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    whole = nodes.join(sums, "digest").join(children, "digest", "left").join(_end_hashes(paths), "digest", "left")
    return whole.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
