"""The integer-keyed warehouse: surrogate keys, a calendar, daily weather and
key-resolved listing facts, loaded incrementally."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.stats import combine_single_rows, consecutive_ids
from skymart.operators import gold
from skymart.operators.maintenance import append_if_absent, delete_folder, merge_by_key, table_exists, upsert_columns, upsert_table

LOCATION_COLUMNS = ["location_key", "location_name", "state_code", "zip_prefix", "country_code"]
DAILY_KEYS = ["city", "date"]
DAILY_UPDATED = ["temperature_mean", "rain_sum", "sunshine_sum"]
FACT_KEYS = ["item_id", "collection_timestamp"]
LOCATION_WEATHER_KEYS = ["date", "location_key"]
# What the keyed fact and its dimensions are made from, as columns of the listing fact.
KEYED_FACT_SOURCES = [
    "item_id", "collection_timestamp", "date_key", "location_name", "product_type", "condition_name", "buying_option",
    "price", "shipping_cost", "free_shipping", "title_length",
]

# Stored table -> its member column, its key column, and the members in silver listings.
KEYED_DIMENSIONS = {
    "dim_location": ("location_name", "location_key", gold.dim_location),
    "dim_product": ("product_type", "product_key", gold.dim_product),
    "dim_condition": ("condition_name", "condition_key", gold.dim_condition),
    "dim_buying_option": ("buying_option", "buying_option_key", gold.dim_buying_option),
}


def assign_surrogate_keys(existing: DataFrame, incoming: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Existing members keep their keys (flag ``is_new`` false). Incoming members
    whose natural key (exact text) is new get ``max(existing key) + 1, + 2, ...``
    in binary order of the natural key (flag true)."""
    cols = [c for c in existing.columns]
    new = incoming.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top"))
    keyed = consecutive_ids(combine_single_rows(new, top), [natural_key], F.col("__top"), key).drop("__top")
    return existing.select(*cols).withColumn("is_new", F.lit(False)).unionByName(
        keyed.select(*cols).withColumn("is_new", F.lit(True))
    )


def assign_location_keys(location_keys: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Location dimension with integer keys: stored members unchanged, new ones appended."""
    existing = location_keys.select(*LOCATION_COLUMNS)
    return assign_surrogate_keys(existing, dim_location.select(*LOCATION_COLUMNS[1:]), "location_name", "location_key")


def dim_calendar(fact: DataFrame, days: int = 365) -> DataFrame:
    """``days + 1`` consecutive days ending at the latest listing date; Sunday is 0."""
    end = fact.agg(F.max("date_key").alias("__end"))
    dates = end.select(F.explode(F.sequence(F.date_sub("__end", days), F.col("__end"))).alias("date_key"))
    dow = F.dayofweek("date_key") - 1
    return dates.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def member_keys(dim: DataFrame, member: str, key: str) -> DataFrame:
    """Distinct integer keys, one per member, numbered in binary order of the member."""
    return consecutive_ids(dim.select(member).distinct(), [member], 0, key)


def resolve_dimension_keys(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Replace the fact's text attributes with surrogate keys; rows with any
    member missing from its dimension are dropped. Money becomes decimal(18,2),
    rounded half up to cents. Marketplace, currency and seller keys are 1.

    ``dimensions`` are the keyed location, product, condition and buying option
    dimensions, each with its member and key columns (see ``KEYED_DIMENSIONS``)."""
    joined = fact
    for (member, key, _), keyed in zip(KEYED_DIMENSIONS.values(), dimensions, strict=True):
        joined = joined.join(keyed.select(member, key), member)
    return joined.select(
        "item_id",
        "collection_timestamp",
        "date_key",
        "location_key",
        "product_key",
        "condition_key",
        "buying_option_key",
        F.lit(1).cast("bigint").alias("marketplace_key"),
        F.lit(1).cast("bigint").alias("currency_key"),
        F.lit(1).cast("bigint").alias("seller_key"),
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("shipping_cost").cast("decimal(18,2)").alias("shipping_cost"),
        "free_shipping",
        "title_length",
    )


def upsert_daily_weather(target: DataFrame, batch: DataFrame) -> DataFrame:
    """On a (city, date) in both, replace temperature mean, rain and sunshine with
    the batch values, even NULL; keep the other target columns; insert new keys."""
    return upsert_columns(target, batch, DAILY_KEYS, DAILY_UPDATED)


def _day(c: str):
    return F.date_format(c, "yyyy-MM-dd")


def warehouse_sanity(fact: DataFrame, daily: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Row counts, date ranges and the size of the listing to daily weather join.

    Both sides of the join are counted per (prefix, date) first, so the join
    size is computed without materialising the joined rows.
    """
    listings = gold.location_parts(fact)
    l_stats = fact.agg(
        F.count(F.lit(1)).alias("listing_rows"), F.min("date_key").alias("l_first"), F.max("date_key").alias("l_last")
    )
    w_stats = daily.agg(
        F.count(F.lit(1)).alias("weather_rows"), F.min("date").alias("w_first"), F.max("date").alias("w_last")
    )
    per_listing_day = listings.groupBy("zip_prefix", F.col("date_key").alias("date")).agg(F.count(F.lit(1)).alias("__l"))
    cities = dim_city.where(F.col("postal_prefix").isNotNull()).select("city", F.col("postal_prefix").alias("zip_prefix"))
    per_weather_day = daily.join(cities, "city").groupBy("zip_prefix", "date").agg(F.count(F.lit(1)).alias("__w"))
    joined = per_listing_day.join(per_weather_day, ["zip_prefix", "date"]).agg(
        F.coalesce(F.sum(F.col("__l") * F.col("__w")), F.lit(0)).alias("join_rows")
    )
    stats = combine_single_rows(l_stats, w_stats, joined)
    def check(name: str, value, status):
        return F.struct(F.lit(name).alias("check_name"), value.alias("value"), status.alias("status"))

    ok = F.lit("ok")
    checks = F.array(
        check("listing_rows", F.col("listing_rows").cast("string"), F.when(F.col("listing_rows") < 100, "warn").otherwise("ok")),
        check("weather_rows", F.col("weather_rows").cast("string"), F.when(F.col("weather_rows") < 10, "warn").otherwise("ok")),
        check("listing_first_date", _day("l_first"), ok),
        check("listing_last_date", _day("l_last"), ok),
        check("weather_first_date", _day("w_first"), ok),
        check("weather_last_date", _day("w_last"), ok),
        check("join_rows", F.col("join_rows").cast("string"), F.when(F.col("join_rows") == 0, "fail").otherwise("ok")),
    )
    rows = stats.select(F.explode(checks).alias("c"))
    return rows.select("c.*")


def extend_dimensions(
    spark: SparkSession, root: str, location_keys: DataFrame, silver_listings: DataFrame
) -> list[DataFrame]:
    """Add the members that are new in silver to the keyed dimensions stored under
    ``root``, and return the stored dimensions in the order of ``KEYED_DIMENSIONS``.

    Stored members are never renumbered or rewritten: each load appends its new
    members alone, so the keys in stored facts stay valid. The location dimension
    starts from ``location_keys``, the others start empty.
    """
    stored = []
    for name, (member, key, members_of) in KEYED_DIMENSIONS.items():
        path = os.path.join(root, name)
        incoming = members_of(silver_listings)
        if table_exists(spark, path):
            existing, new_only = spark.read.parquet(path), F.col("is_new")
        elif name == "dim_location":
            existing, new_only = location_keys.select(*LOCATION_COLUMNS), F.lit(True)
        else:
            existing, new_only = spark.createDataFrame([], f"{key} bigint, {member} string"), F.lit(True)
        keyed = assign_surrogate_keys(existing, incoming, member, key)
        keyed.where(new_only).drop("is_new").write.mode("append").parquet(path)
        stored.append(spark.read.parquet(path))
    return stored


def store_listings(silver_listings: DataFrame, path: str) -> DataFrame:
    """Silver listings with the columns that the keyed warehouse needs, written to ``path`` and read back.

    Each dimension and the fact read them; from a stored table that is a scan of a few
    columns, where an unstored one would be cleaned and deduplicated again each time.
    """
    silver_listings.select(*gold.silver_columns_for(KEYED_FACT_SOURCES)).write.parquet(path)
    return silver_listings.sparkSession.read.parquet(path)


def _insert_facts(spark: SparkSession, root: str, silver_listings: DataFrame, dimensions: list[DataFrame]) -> None:
    """Store key-resolved listings whose item and timestamp the fact lacks."""
    resolved = resolve_dimension_keys(gold.fact_listings(silver_listings, KEYED_FACT_SOURCES), *dimensions)
    append_if_absent(spark, os.path.join(root, "fact_listings"), resolved, "date_key", FACT_KEYS)


def load_surrogate_star(
    spark: SparkSession,
    root: str,
    location_keys: DataFrame,
    silver_listings: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Load the keyed warehouse under ``root``: keyed dimensions, the calendar,
    daily weather (column upsert into the stored table) and key-resolved facts
    (inserted when their item and timestamp are new). Rerunning adds nothing.
    Returns (table_name, rows) for locations, calendar, weather and facts."""
    staged = os.path.join(root, "_staging", f"listings-{uuid.uuid4().hex}")
    listings = store_listings(silver_listings, staged)
    dimensions = extend_dimensions(spark, root, location_keys, listings)
    calendar = dim_calendar(gold.fact_listings(listings, ["date_key"]))
    calendar.write.mode("overwrite").parquet(os.path.join(root, "dim_calendar"))
    staging = os.path.join(root, "_staging", "dim_weather")
    upsert_table(spark, os.path.join(root, "dim_weather"), daily, "date", staging, upsert_daily_weather)
    _insert_facts(spark, root, listings, dimensions)
    delete_folder(spark, staged)
    out = None
    for name in ("dim_location", "dim_calendar", "dim_weather", "fact_listings"):
        rows = spark.read.parquet(os.path.join(root, name)).agg(F.count(F.lit(1)).alias("rows"))
        one = rows.select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def load_located_warehouse(
    spark: SparkSession,
    root: str,
    location_keys: DataFrame,
    silver_listings: DataFrame,
    prefix_weather: DataFrame | None = None,
) -> None:
    """Load the keyed warehouse with weather stored by date and location key.

    ``prefix_weather`` has one row per (zip_prefix, date) with rain_sum and
    temperature_mean; every stored location with that prefix gets its values, and
    a later load replaces them. Listings are inserted if absent. Loading the same
    input again changes nothing.
    """
    staged = os.path.join(root, "_staging", f"listings-{uuid.uuid4().hex}")
    listings = store_listings(silver_listings, staged)
    dimensions = extend_dimensions(spark, root, location_keys, listings)
    if prefix_weather is not None:
        located = dimensions[0].select("location_key", "zip_prefix").join(prefix_weather, "zip_prefix")
        upsert_table(
            spark,
            os.path.join(root, "weather_by_location"),
            located.select(*LOCATION_WEATHER_KEYS, "rain_sum", "temperature_mean"),
            "date",
            os.path.join(root, "_staging", "weather_by_location"),
            lambda current, batch: merge_by_key(current, batch, LOCATION_WEATHER_KEYS),
        )
    _insert_facts(spark, root, listings, dimensions)
    delete_folder(spark, staged)


def read_located_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings with each text looked up through its key, and the weather
    of their location on their date (NULL where none is stored)."""
    rows = spark.read.parquet(os.path.join(root, "fact_listings"))
    columns = []
    for name, (member, key, _) in KEYED_DIMENSIONS.items():
        rows = rows.join(spark.read.parquet(os.path.join(root, name)).select(key, member), key)
        columns += [key, member]
    weather = spark.read.parquet(os.path.join(root, "weather_by_location")).withColumnRenamed("date", "date_key")
    joined = rows.join(weather, ["date_key", "location_key"], "left")
    return joined.select(*FACT_KEYS, *columns, "price", "rain_sum", "temperature_mean")
