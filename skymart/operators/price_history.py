"""Price history of every item, kept as periods of unchanged price.

Sightings are first joined to stretches: runs of one price within a day. Stretches are stored by
date, so a load replaces those of the dates it touches and no others. Periods are made from
stretches alone, which are few even for an item that is seen all day long, and only for the items
that the touched dates have. A sighting that comes late or is corrected can therefore split,
merge or move stored periods, and the table always equals one built from all sightings.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.operators.maintenance import empty_partitions, table_exists, touched_partitions, upsert_table, write_partitioned

PERIOD_COLUMNS = ["item_id", "valid_from", "valid_to", "price", "currency_code", "sightings", "price_change"]
# Folders that the periods are dealt into by item.
BUCKETS = 64


def _runs(rows: DataFrame, group: Sequence[str], time: str, sightings: Column) -> DataFrame:
    """Join rows of equal price that follow one another within a group."""
    order = Window.partitionBy(*group).orderBy(time)
    same = F.col("price").eqNullSafe(F.lag("price").over(order)) & F.col("currency_code").eqNullSafe(F.lag("currency_code").over(order))
    begins = F.when(same & (F.row_number().over(order) > 1), 0).otherwise(1)
    numbered = rows.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*group, "run").agg(
        F.min(time).alias("valid_from"),
        F.first("price").alias("price"),
        F.first("currency_code").alias("currency_code"),
        F.sum(sightings).alias("sightings"),
    ).drop("run")


def price_stretches(fact: DataFrame) -> DataFrame:
    """Runs of one price within a day: a row per item, date_key and run."""
    seen = fact.select("item_id", "date_key", "collection_timestamp", "price", "currency_code")
    return _runs(seen, ["item_id", "date_key"], "collection_timestamp", F.lit(1).cast("long"))


def price_periods(stretches: DataFrame) -> DataFrame:
    """The longest runs of one price and currency of each item, over all its stretches.

    ``valid_to`` is where the next period begins, NULL for the latest. ``price_change`` is
    NULL for the first period and where the currency changed.
    """
    periods = _runs(stretches, ["item_id"], "valid_from", F.col("sightings"))
    order = Window.partitionBy("item_id").orderBy("valid_from")
    change = F.when(F.lag("currency_code").over(order) == F.col("currency_code"), F.col("price") - F.lag("price").over(order))
    return periods.withColumns({"valid_to": F.lead("valid_from").over(order), "price_change": change}).select(*PERIOD_COLUMNS)


def update_price_history(spark: SparkSession, fact: DataFrame, root: str, staging_root: str, dates: Sequence | None = None) -> DataFrame:
    """Bring the history under ``root`` up to date with ``fact`` and return all periods.

    ``dates`` are those that have changed since the last call; only their rows of ``fact`` are
    read. Without ``dates`` all are. ``root`` holds two tables, stretches and periods.
    """
    stretches_path, periods_path = os.path.join(root, "stretches"), os.path.join(root, "periods")
    known = table_exists(spark, stretches_path)
    if dates is None:
        dates = [r[0] for r in fact.select("date_key").distinct().collect()]
        if known:
            stored_dates = spark.read.parquet(stretches_path).select("date_key").distinct().collect()
            dates = list({*dates, *(r[0] for r in stored_dates)})
    touched = F.col("date_key").isin(list(dates))
    items_path = os.path.join(staging_root, "touched_items")
    items = fact.where(touched).select("item_id")
    if known:  # items that have no sighting left on those dates changed as well
        items = items.union(spark.read.parquet(stretches_path).where(touched).select("item_id"))
    items.distinct().write.mode("overwrite").parquet(items_path)
    changed = spark.read.parquet(items_path)
    gone = set(dates).difference(touched_partitions(fact.where(touched), "date_key"))
    write_partitioned(price_stretches(fact.where(touched)), stretches_path, "date_key")
    empty_partitions(spark, stretches_path, "date_key", gone)

    stretches = spark.read.parquet(stretches_path)
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    periods = price_periods(stretches.join(changed, "item_id", "left_semi"))
    # Items without periods keep an empty row here, so that their old periods go.
    batch = changed.join(periods, "item_id", "left").select(*PERIOD_COLUMNS, bucket)

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(changed, "item_id", "left_anti").select(*new.columns).unionByName(new.where("valid_from is not null"))

    upsert_table(spark, periods_path, batch, "bucket", os.path.join(staging_root, "periods"), merge)
    return spark.read.parquet(periods_path).select(*PERIOD_COLUMNS)
