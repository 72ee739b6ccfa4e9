"""Collection statistics, accounting of landed rows, ZIP prefix naming and SQL over the gold tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.silver import clean_listings


def collection_stats(bronze: DataFrame) -> DataFrame:
    """Total sightings and sightings per raw category and per raw item location.

    One scan with grouping sets; NULL is a value of its own and raw text is
    not cleaned, so '' and padded values are separate values.
    """
    grouped = bronze.groupingSets(
        [["weather_category"], ["item_location"], []], "weather_category", "item_location"
    ).agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("__gid"))
    # grouping_id: 2 marks weather_category aggregated away, 1 marks item_location.
    stat = (
        F.when(F.col("__gid") == 3, "total")
        .when(F.col("__gid") == 1, "category")
        .otherwise("location")
    )
    value = (
        F.when(F.col("__gid") == 1, F.col("weather_category"))
        .when(F.col("__gid") == 2, F.col("item_location"))
    )
    return grouped.select(stat.alias("stat"), value.alias("value"), F.col("rows").cast("bigint").alias("rows"))


def zip_to_city(dim_location: DataFrame, postal_prefixes: DataFrame) -> DataFrame:
    """Each location's ZIP prefix named by the prefix lookup, else 'Unknown'.

    Repeated lookup rows count once; prefixes compare as exact text.
    """
    places = postal_prefixes.select(F.col("postal_prefix").alias("zip_prefix"), "place_name").distinct()
    joined = dim_location.select("location_name", "zip_prefix").join(places, "zip_prefix", "left")
    return joined.select(
        "location_name", "zip_prefix", F.coalesce(F.col("place_name"), F.lit("Unknown")).alias("city")
    )


def query_gold(spark: SparkSession, gold_tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run a user's Spark SQL text over the gold tables, registered by name as views."""
    for name, df in gold_tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def reconcile_listings(bronze: DataFrame) -> DataFrame:
    """What became of the listing rows landed on each load date.

    Every row has one outcome: no item id, no collection time, a price of zero or
    less, superseded by another load of the same sighting, kept without a price, or
    in the listing fact. The kept rows come from the silver cleaning itself; what it
    drops among valid rows is superseded.
    """
    no_item = F.col("item_id").isNull() | (F.col("item_id") == "")
    no_time = ~no_item & F.col("collection_timestamp").isNull()
    bad_price = ~no_item & ~no_time & F.coalesce(F.col("price") <= 0, F.lit(False))
    day = F.to_date("loaded_at").alias("load_date")
    landed = bronze.groupBy(day).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(no_item).alias("no_item"),
        F.count_if(no_time).alias("no_time"),
        F.count_if(bad_price).alias("bad_price"),
    )
    kept = clean_listings(bronze, ["loaded_at", "price_cleaned"]).groupBy(day).agg(
        F.count_if(F.col("price_cleaned").isNull()).alias("unpriced"),
        F.count_if(F.col("price_cleaned").isNotNull()).alias("in_fact"),
    )
    counts = ["landed", "no_item", "no_time", "bad_price", "unpriced", "in_fact"]
    both = landed.unionByName(kept, allowMissingColumns=True).groupBy("load_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    others = F.col("no_item") + F.col("no_time") + F.col("bad_price") + F.col("unpriced") + F.col("in_fact")
    return both.select(
        "load_date", *counts[:4], (F.col("landed") - others).alias("superseded"), "unpriced", "in_fact"
    )
