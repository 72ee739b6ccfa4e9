"""End-to-end jobs: rebuild gold, hourly listing refresh, daily weather refresh,
and exporting the business questions.

Each job writes silver before building gold, so the deduplication runs once
and every gold table reads the stored silver. All paths are arguments.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skymart.functions.stats import first_per_key
from skymart.operators import gold, quality, silver
from skymart.operators.ingest import extract_listings
from skymart.operators.maintenance import (
    empty_partitions,
    is_partitioned,
    merge_by_key,
    table_exists,
    touched_partitions,
    upsert_table,
    write_partitioned,
)
from skymart.plans import questions as Q
from skymart.plans.serving import publish_for_audience
from skymart.sources import archive, bronze
from skymart.sources.export import export_results
from skymart.sources.payloads import read_listing_payloads

LISTING_TABLES = ["fact_listings", "dim_product", "dim_location", "dim_seller", "dim_marketplace",
                  "dim_currency", "dim_condition", "dim_buying_option"]
WEATHER_TABLES = ["fact_weather", "dim_date", "dim_city", "dim_weather_code"]
GOLD_TABLES = ["fact_listings", "fact_weather", "dim_date", "dim_city", "dim_weather_code", "dim_product",
               "dim_location", "dim_seller", "dim_marketplace", "dim_currency", "dim_condition", "dim_buying_option"]
SILVER_WEATHER_PARTITION = "event_date"


def gold_frames(silver_listings: DataFrame | None, silver_weather: DataFrame | None) -> dict[str, DataFrame]:
    """Gold tables derivable from the given silver tables, by name."""
    frames = {}
    if silver_listings is not None:
        frames["fact_listings"] = gold.fact_listings(silver_listings)
    if silver_weather is not None:
        frames["fact_weather"] = gold.fact_weather(silver_weather)
    for name, (side, build) in gold.GOLD_DIMENSIONS.items():
        source = silver_weather if side == "weather" else silver_listings
        if source is not None:
            frames[name] = build(source)
    return frames


def write_gold(spark: SparkSession, frames: dict[str, DataFrame], root: str, parallelism: int = 4) -> DataFrame:
    """Overwrite each gold table in full and report (table_name, row_count). The listing
    fact is partitioned by date_key, so that later loads can replace single days.

    The tables are independent, so their writes are submitted from a few
    threads at once and share the cluster instead of running one after another.
    Row counts are observed during the writes.
    """
    names = [t for t in GOLD_TABLES if t in frames]

    def write(name: str) -> tuple[str, int]:
        observation, path = Observation(f"gold_{name}"), os.path.join(root, name)
        counted = frames[name].observe(observation, F.count(F.lit(1)).alias("n"))
        if name != "fact_listings":
            counted.write.mode("overwrite").parquet(path)
            return name, int(observation.get["n"])
        write_partitioned(counted, path, "date_key", whole=True)
        if not observation.get["n"]:  # a table without partitions needs a file to keep its schema
            spark.createDataFrame([], frames[name].schema).write.mode("overwrite").parquet(path)
        return name, int(observation.get["n"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = dict(pool.map(write, names))
    return spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")


def read_fact_listings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "fact_listings")).select(*gold.FACT_LISTING_COLUMNS)


def read_gold(spark: SparkSession, root: str, names=GOLD_TABLES) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(os.path.join(root, n)) for n in names if table_exists(spark, os.path.join(root, n))}


def rebuild_gold(spark: SparkSession, silver_listings: DataFrame, silver_weather: DataFrame, root: str) -> DataFrame:
    """Replace both facts and all ten dimensions from silver; a rerun writes the same tables."""
    return write_gold(spark, gold_frames(silver_listings, silver_weather), root)


def gold_checks(gold_tables: dict[str, DataFrame]) -> DataFrame:
    """The declared not-null and unique checks over whichever gold tables exist."""
    nn = [(t, c) for t, c in quality.GOLD_NOT_NULL if t in gold_tables]
    uq = [(t, c) for t, c in quality.GOLD_UNIQUE if t in gold_tables]
    nulls = quality.check_not_null(gold_tables, nn).withColumnRenamed("column_name", "check_name")
    uniques = quality.check_unique(gold_tables, uq).withColumnRenamed("column_name", "check_name")
    return nulls.withColumn("check", F.lit("not_null")).unionByName(uniques.withColumn("check", F.lit("unique")))


def refresh_listing_gold(spark: SparkSession, silver_path: str, gold_root: str, dates: list) -> None:
    """Bring the listing fact and dimensions up to date after ``dates`` of silver changed.

    Only those days of the fact and of the members that its rows use are read and replaced; the
    dimensions are made from the members of all days. Where either table isn't there yet, all
    days are built.
    """
    rows = spark.read.parquet(silver_path).select(*silver.SILVER_LISTING_COLUMNS)
    fact_path, members_path = os.path.join(gold_root, "fact_listings"), os.path.join(gold_root, "_listing_members")
    if is_partitioned(spark, fact_path, "date_key") and is_partitioned(spark, members_path, "collection_date"):
        touched = rows.where(F.col("collection_date").isin(dates))
        fact = gold.fact_listings(touched)
        write_partitioned(fact, fact_path, "date_key")
        empty_partitions(spark, fact_path, "date_key", set(dates).difference(touched_partitions(fact, "date_key")))
        write_partitioned(gold.listing_members(touched), members_path, "collection_date")
    else:
        write_gold(spark, {"fact_listings": gold.fact_listings(rows)}, gold_root)
        write_partitioned(gold.listing_members(rows), members_path, "collection_date", whole=True)
    write_gold(spark, gold.dimensions_of_members(spark.read.parquet(members_path), rows), gold_root)


def read_silver_weather(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(SILVER_WEATHER_PARTITION)


def refresh_listings(
    spark: SparkSession,
    pages: DataFrame,
    search_terms: DataFrame,
    postal_prefixes: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold_root: str,
    staging_root: str,
    loaded_at: dt.datetime,
    enabled: bool = True,
) -> DataFrame:
    """Hourly listing job: ingest landed pages into bronze, refresh silver by key,
    then the listing fact and dimensions for the touched days, run the declared checks.

    New bronze rows are the extracted items, first per (item_id,
    collection_timestamp) by page and position, loaded at ``loaded_at`` with
    ingest ids above the stored ones. Silver merges them by key (latest loaded
    wins, then the smallest ingest id), touching only their dates. With
    ``enabled=False`` silver and the listing gold tables are written empty.
    Returns the refreshed fact.
    """
    if not enabled:
        empty_silver = silver.clean_listings(spark.read.parquet(bronze_path).drop(bronze.LISTING_PARTITION)).limit(0)
        write_partitioned(empty_silver, silver_path, "collection_date")
        frames = {k: v for k, v in gold_frames(empty_silver, None).items() if k in LISTING_TABLES}
        write_gold(spark, frames, gold_root)
        return read_fact_listings(spark, gold_root)

    items = extract_listings(read_listing_payloads(pages), search_terms, postal_prefixes)
    first = first_per_key(items, silver.LISTING_KEY, [F.col("page_id"), F.col("item_pos")])
    new_rows = bronze.numbered_bronze_rows(spark, first, bronze_path, loaded_at)
    bronze.append_numbered(new_rows, bronze_path)

    # The cleaned batch is written once; the merge reads it back twice.
    batch_path = os.path.join(staging_root, "silver_listings_batch")
    silver.clean_listings(new_rows.drop(bronze.LISTING_PARTITION)).write.mode("overwrite").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    order = [F.col("loaded_at"), -F.col("ingest_id")]
    if table_exists(spark, silver_path):
        upsert_table(spark, silver_path, batch, "collection_date", os.path.join(staging_root, "silver_listings"),
                     lambda current, b: merge_by_key(current, b, silver.LISTING_KEY, order))
    else:
        stored_bronze = spark.read.parquet(bronze_path).drop(bronze.LISTING_PARTITION)
        write_partitioned(silver.clean_listings(stored_bronze), silver_path, "collection_date")
    if table_exists(spark, silver_path):
        refresh_listing_gold(spark, silver_path, gold_root, touched_partitions(batch, "collection_date"))
    checks = gold_checks(read_gold(spark, gold_root, LISTING_TABLES))
    checks.write.mode("overwrite").parquet(os.path.join(gold_root, "_quality_listings"))
    return read_fact_listings(spark, gold_root)


def refresh_weather(
    spark: SparkSession,
    batch: DataFrame,
    bronze_path: str,
    archive_path: str,
    silver_path: str,
    gold_root: str,
    quarantine_path: str,
    staging_root: str,
    loaded_at: dt.datetime,
    file_version: str = "v1",
) -> DataFrame:
    """Daily weather job: validate with quarantine, archive, load bronze, refresh
    silver by (time, city), rebuild the weather gold tables, run the checks.

    Rows failing a row check go to ``quarantine_path``; repeated rows load
    once. Silver keeps, per station hour, the latest loaded row (then the
    greatest version), so rerunning the same batch changes nothing.
    Returns the refreshed weather fact.
    """
    passing, quarantined = quality.enforce_weather_checks(batch, quarantine=True)
    passing = passing.cache()
    quarantined.write.mode("append").parquet(quarantine_path)
    archive.append_weather_archive(spark, passing, archive_path, loaded_at)
    new_rows = bronze.append_bronze_weather(passing, bronze_path, file_version, loaded_at)

    cleaned = silver.clean_weather(new_rows).withColumn(SILVER_WEATHER_PARTITION, F.to_date("time"))
    order = [F.col("ingestion_timestamp"), F.col("file_version")]
    if table_exists(spark, silver_path):
        upsert_table(spark, silver_path, cleaned, SILVER_WEATHER_PARTITION, os.path.join(staging_root, "silver_weather"),
                     lambda current, b: merge_by_key(current, b, silver.WEATHER_KEY, order))
    else:
        every = bronze.read_bronze(spark, bronze_path)
        write_partitioned(silver.clean_weather(every).withColumn(SILVER_WEATHER_PARTITION, F.to_date("time")),
                          silver_path, SILVER_WEATHER_PARTITION)
    passing.unpersist()
    silver_rows = read_silver_weather(spark, silver_path)
    frames = {k: v for k, v in gold_frames(None, silver_rows).items() if k in WEATHER_TABLES}
    write_gold(spark, frames, gold_root)
    checks = gold_checks(read_gold(spark, gold_root, WEATHER_TABLES))
    checks.write.mode("overwrite").parquet(os.path.join(gold_root, "_quality_weather"))
    return spark.read.parquet(os.path.join(gold_root, "fact_weather"))


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    pages: DataFrame,
    search_terms: DataFrame,
    postal_prefixes: DataFrame,
    exports: DataFrame,
    loaded_at: dt.datetime,
) -> dict[str, BaseException | None]:
    """Scheduled run over the warehouse at ``root``: refresh listings and weather side by side,
    then publish the serving views from the tables that both leave.

    The two branches share no table. If one fails, its tables stay as far as it came, the other's
    are refreshed all the same, and the views are published from what is there. Returns the
    error of each branch, or None. A second run over the same input gives the same tables.
    """
    at = {name: os.path.join(root, name) for name in (
        "bronze_listings", "silver_listings", "bronze_weather", "silver_weather", "archive", "quarantine", "gold", "views")}
    branches = {
        "listings": lambda: refresh_listings(
            spark, pages, search_terms, postal_prefixes, at["bronze_listings"], at["silver_listings"], at["gold"],
            os.path.join(root, "staging", "listings"), loaded_at),
        "weather": lambda: refresh_weather(
            spark, exports, at["bronze_weather"], at["archive"], at["silver_weather"], at["gold"], at["quarantine"],
            os.path.join(root, "staging", "weather"), loaded_at),
    }
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        running = {name: pool.submit(branch) for name, branch in branches.items()}
    errors = {name: run.exception() for name, run in running.items()}
    if table_exists(spark, os.path.join(at["gold"], "fact_listings")) and table_exists(spark, at["silver_weather"]):
        publish_for_audience(spark, read_fact_listings(spark, at["gold"]), read_silver_weather(spark, at["silver_weather"]), at["views"])
    return errors


BUSINESS_QUESTIONS = {
    "listing_impact": Q.listing_impact,
    "pricing_behavior": Q.pricing_behavior,
    "shipping_choices": Q.shipping_choices,
    "category_demand": Q.category_demand,
    "seller_performance": Q.seller_performance,
    "listing_quality": Q.listing_quality,
    "zip_variation": Q.zip_variation,
}


def export_query_results(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """Run the seven business questions over one fact, saving each result and a manifest."""
    return export_results(spark, {name: (lambda q=q: q(fact)) for name, q in BUSINESS_QUESTIONS.items()}, root)
