"""Structured Streaming jobs over landed files.

- :func:`stream_listings` ingests search pages into bronze through a
  checkpointed Parquet sink (exactly once per page, restartable, late pages
  ingested when they land; no watermark, so nothing is dropped).
- :func:`stream_new_items` emits items never seen before against a persisted
  history table, once across all runs.
- :func:`stream_recent_items` does so over a limited time instead, with state
  that doesn't grow with all items ever seen.
- :func:`stream_silver_upsert` keeps a silver table current from a bronze
  stream with an order-based keyed merge, so replays change nothing.

All of them run as micro-batches; ``trigger(availableNow=True)`` processes
what has landed and stops, which is how a scheduled run uses them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skymart.operators.ingest import extract_listings, first_sightings
from skymart.operators.maintenance import latest_by_partition, merge_by_key, rebalance, table_exists, upsert_table, write_partitioned
from skymart.sources.payloads import read_listing_payloads


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 minutes")


def stream_listings(
    spark: SparkSession,
    pages_path: str,
    pages_schema: StructType,
    search_terms: DataFrame,
    postal_prefixes: DataFrame,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ingest landed page files into bronze listing rows.

    The lookups are static sides of stream-static joins; the file sink with a
    checkpoint commits each micro-batch exactly once, so a restart resumes
    where it stopped without loss or duplicates.
    """
    reader = spark.readStream.schema(pages_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(pages_path)
    rows = extract_listings(read_listing_payloads(pages), search_terms, postal_prefixes)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, processing_time).start(bronze_path)


HISTORY_BUCKETS = 64


def _bucket(col: str = "item_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HISTORY_BUCKETS)).cast("int")


def stream_new_items(
    spark: SparkSession,
    pages_path: str,
    pages_schema: StructType,
    seed_history: DataFrame,
    history_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each never-seen item id once, across all runs.

    The seen-item history is a table under ``history_path``: the seed ids
    (trimmed, written once in ``seed``) and every emitted item (in
    ``emitted``, by stream, batch and bucket), both split into hash buckets of
    the id. A stream is known by the id in its checkpoint, so one that starts
    anew adds to the history and never replaces another's batches. Each
    micro-batch keeps its first sighting per item (landed_at, page_id,
    item_pos), reads only the history buckets its items fall in, drops ids
    seen in any other batch and writes the rest to its own batch folder. A
    replayed batch overwrites its own folder with the same items, so nothing
    is emitted twice.
    """
    seed_path = os.path.join(history_path, "seed")
    emitted_path = os.path.join(history_path, "emitted")
    if not table_exists(spark, seed_path):
        seed = seed_history.select(F.trim("item_id").alias("item_id")).where(F.col("item_id").isNotNull()).distinct()
        write_partitioned(seed.withColumn("bucket", _bucket()), seed_path, "bucket")
    reader = spark.readStream.schema(pages_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    payloads = read_listing_payloads(reader.parquet(pages_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.read.json(os.path.join(checkpoint, "metadata")).first()["id"]
        first = first_sightings(batch, order=("landed_at", "page_id", "item_pos")).withColumn("bucket", _bucket())
        buckets = [r[0] for r in first.select("bucket").distinct().collect()]
        seen = spark.read.schema("item_id string, bucket int").parquet(seed_path).where(F.col("bucket").isin(buckets)).select("item_id")
        if table_exists(spark, emitted_path):
            earlier = spark.read.parquet(emitted_path).where(
                ~((F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id)) & F.col("bucket").isin(buckets)
            )
            seen = seen.unionByName(earlier.select("item_id"))
        fresh = first.join(seen, "item_id", "left_anti").select(
            "item_id", "page_id", "item_pos", "landed_at", "bucket",
            F.lit(stream_id).alias("stream_id"), F.lit(batch_id).alias("batch_id"),
        )
        (
            rebalance(fresh, "bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("stream_id", "batch_id", "bucket")
            .parquet(emitted_path)
        )

    writer = payloads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def stream_recent_items(
    spark: SparkSession,
    pages_path: str,
    pages_schema: StructType,
    items_path: str,
    checkpoint: str,
    horizon: str = "14 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each item id once within ``horizon``, for feeds that ask what is on offer now.

    Spark's state holds an item from its emission until the watermark, ``horizon``
    behind the latest page, has passed it by another ``horizon``, so the state is
    bounded by the items of two horizons. An item that turns up after that is emitted
    again. Pages that land later than the watermark are skipped; use
    :func:`stream_new_items` where no item may be missed or repeated. Of several
    sightings in one micro-batch any one is emitted.
    """
    reader = spark.readStream.schema(pages_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    items = read_listing_payloads(reader.parquet(pages_path)).select(
        F.col("item.itemId").alias("item_id"),
        "page_id",
        "item_pos",
        F.col("landed_at").cast("timestamp").alias("landed_at"),  # watermarks need an instant
    )
    fresh = items.where("item_id <> ''").withWatermark("landed_at", horizon).dropDuplicatesWithinWatermark(["item_id"])
    writer = fresh.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, None).start(items_path)


def stream_silver_upsert(
    spark: SparkSession,
    bronze_path: str,
    bronze_schema: StructType,
    silver_path: str,
    checkpoint: str,
    staging_root: str,
    clean: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a silver table current from a bronze stream.

    Each micro-batch is cleaned with ``clean`` (which must add
    ``partition_col``) and merged by key into the stored table: a row replaces
    the stored one only when its ``order`` tuple is greater. Late rows are
    applied whenever they arrive (no watermark), and replaying a micro-batch
    leaves the table as it was. The merge picks one row per key itself, so
    ``clean`` can work row by row. A micro-batch rewrites the partitions it
    touches; without ``max_files_per_trigger`` it takes all that has landed, and
    a partition is rewritten once however many files its rows came in.
    """
    reader = spark.readStream.schema(bronze_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(bronze_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean(batch)
        staging = os.path.join(staging_root, f"batch-{batch_id}")
        if not table_exists(spark, silver_path):
            write_partitioned(latest_by_partition(cleaned, partition_col, keys, order), silver_path, partition_col, laid_out=True)
            return
        upsert_table(spark, silver_path, cleaned, partition_col, staging,
                     lambda current, b: merge_by_key(current, b, keys, order, partition_col), laid_out=True)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()
