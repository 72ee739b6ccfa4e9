"""Find documents with equal texts, in a table that keeps growing.

A stream reads each file of the table once. Its state, on disk and never expired, has
an entry for each digest: how many rows have it, which of them stays, and the place of
that row in the table. Where a digest was hit more than once, whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.tables import stored
from skymart.session import new_run_dir

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Else each part of the state reserves 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Files that one step of the stream reads. After a crash, at most one step is repeated.
FILES_PER_STEP = 10_000


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rows(docs: DataFrame, digest) -> DataFrame:
    """doc_id, whole text, digest and rank of each row. The least rank stays: by doc_id, rows
    without one last, then by place in the table."""
    place = docs.metadataColumn("_metadata")
    text = one_spaced(docs["text"])
    rank = F.struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].cast("long").alias("doc_id"),
        place["file_path"].alias("file"),
        place["row_index"].alias("row"),
    )
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), digest(text).alias("digest"), rank.alias("rank"))


def remember_texts(spark: SparkSession, path: str, store: str, digest=sha256, files_per_step: int = FILES_PER_STEP) -> None:
    """Read the files of the Parquet table at ``path`` (a folder or one file) that ``store``
    doesn't know yet.

    ``store`` is a folder that all executors share. It is made by the first call, whose
    ``spark.sql.shuffle.partitions`` it keeps for good.
    """
    schema = spark.read.parquet(path).schema
    # Written as a pattern, the path of a single file is allowed too.
    files = f"{path[:-1]}[{path[-1]}]"
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_step).parquet(files)
    known = _rows(docs, digest).groupBy("digest").agg(F.min("rank").alias("keep"), F.count("*").alias("size"))
    sink = known.writeStream.outputMode("update").format("noop").option("checkpointLocation", store)
    with _settings(spark, DISK_STATE):
        run = sink.trigger(availableNow=True).start()
    run.awaitTermination()


def known_texts(spark: SparkSession, store: str) -> DataFrame:
    """The state of ``store``: digest, keep (the row that stays) and size (rows with that digest)."""
    state = spark.read.format("statestore").load(store)
    return state.select("key.digest", F.col("value.min").alias("keep"), F.col("value.count").alias("size"))


def mark_copies(spark: SparkSession, path: str, store: str, digest=sha256) -> DataFrame:
    """Which rows of the table at ``path`` stay, now that ``store`` has read all its files.

    Returns a row per row of the table: doc_id, keep_id (doc_id of the row that stays),
    group_size, kept and digest. Texts are equal if only the white space between words
    differs in kind or length. NULL counts as an empty text. Of equal texts the least doc_id
    stays; of rows that share it, the first in the table; rows without doc_id only where no
    other has their text. An empty table gives no rows.
    """
    known = stored(known_texts(spark, store), "known-texts")
    rows = _rows(spark.read.parquet(path), digest)
    repeated = known.where("size > 1").select("digest")
    # Grouping by text compares every byte. Equal ones merge before they are shuffled.
    texts = rows.join(repeated, "digest").groupBy("digest", "text").agg(F.min("rank").alias("keep"), F.count("*").alias("size"))
    apart = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    apart = stored(apart, "shared-digests")
    marked = rows.drop("text").join(known, "digest")
    if not apart.isEmpty():  # different texts with one digest
        by_text = rows.join(apart, "digest").join(texts, ["digest", "text"]).drop("text")
        marked = marked.join(apart, "digest", "left_anti").unionByName(by_text)
    return marked.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("rank") == F.col("keep")).alias("kept"), "digest"
    )


def exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """Mark the copies in a whole table with a store of its own."""
    store, path = new_run_dir(spark, "text-store"), path.rstrip("/")
    remember_texts(spark, path, store)
    return mark_copies(spark, path, store)
