"""Silver tables: filtered, deduplicated and cleaned copies of bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.functions.stats import first_per_key

LISTING_KEY = ["item_id", "collection_timestamp"]
WEATHER_KEY = ["time", "city"]
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "cloudcover",
    "rain",
    "sunshine_duration",
    "windspeed_10m",
]

SILVER_LISTING_COLUMNS = [
    "item_id",
    "collection_timestamp",
    "item_id_collection_ts",
    "collection_date",
    "timezone",
    "ingest_id",
    "loaded_at",
    "product_type_cleaned",
    "price_cleaned",
    "currency_cleaned",
    "seller_feedback_score_cleaned",
    "seller_feedback_percentage_cleaned",
    "seller_location_cleaned",
    "item_location_cleaned",
    "shipping_cost_cleaned",
    "free_shipping_cleaned",
    "condition_cleaned",
    "buying_options_cleaned",
    "title_length_cleaned",
    "weather_category_cleaned",
    "marketplace_id_cleaned",
]


# Silver listing columns that follow from the key.
KEY_COLUMNS = {
    "item_id_collection_ts": lambda: F.concat(
        F.col("item_id"), F.lit("_"), F.date_format("collection_timestamp", "yyyy-MM-dd HH:mm:ss")
    ),
    "collection_date": lambda: F.to_date("collection_timestamp"),
}


def dedup_snapshots(bronze: DataFrame) -> DataFrame:
    """First-arrived sighting per (item_id, collection_timestamp): smallest ingest_id.

    No filtering; NULL keys group together and item ids compare exactly.
    """
    return first_per_key(bronze, LISTING_KEY, ["ingest_id"])


def latest_per_listing_key(bronze: DataFrame) -> DataFrame:
    """Current row per listing key: the latest loaded_at, then the smallest ingest_id."""
    return first_per_key(
        bronze, LISTING_KEY, [F.col("loaded_at"), -F.col("ingest_id")], largest=True
    )


def keep_valid_listings(bronze: DataFrame) -> DataFrame:
    """Rows with an item id, a collection time and a NULL or positive price."""
    return bronze.where(
        F.col("item_id").isNotNull()
        & (F.col("item_id") != "")
        & F.col("collection_timestamp").isNotNull()
        & (F.col("price").isNull() | (F.col("price") > 0))
    )


def cleaned_listing_columns(df: DataFrame) -> DataFrame:
    """Project bronze listing rows onto the silver columns (no filtering)."""
    d = R.TEXT_DEFAULTS
    fs = F.col("free_shipping")
    cost = F.col("shipping_cost")
    currency = F.col("currency")
    return df.select(
        "item_id",
        "collection_timestamp",
        *[column().alias(name) for name, column in KEY_COLUMNS.items()],
        "timezone",
        "ingest_id",
        "loaded_at",
        R.clean_text("product_type", d["product_type"]).alias("product_type_cleaned"),
        F.col("price").alias("price_cleaned"),
        F.when(currency.isNull() | (currency == ""), F.lit(R.DEFAULT_CURRENCY))
        .otherwise(F.upper(F.trim(currency)))
        .alias("currency_cleaned"),
        R.non_negative("seller_feedback_score").alias("seller_feedback_score_cleaned"),
        F.least(
            F.greatest(F.coalesce(F.col("seller_feedback_percentage"), F.lit(0.0)), F.lit(0.0)),
            F.lit(100.0),
        ).alias("seller_feedback_percentage_cleaned"),
        R.clean_text("seller_location", d["seller_location"]).alias("seller_location_cleaned"),
        R.clean_text("item_location", d["item_location"]).alias("item_location_cleaned"),
        R.non_negative("shipping_cost", 0.0).alias("shipping_cost_cleaned"),
        F.when(fs == 1, True)
        .when(fs == 0, False)
        .otherwise(cost.isNull() | (cost == 0))
        .alias("free_shipping_cleaned"),
        R.clean_text("condition", d["condition"]).alias("condition_cleaned"),
        R.clean_text("buying_options", d["buying_options"]).alias("buying_options_cleaned"),
        R.non_negative("title_length").alias("title_length_cleaned"),
        R.clean_text("weather_category", d["weather_category"]).alias("weather_category_cleaned"),
        R.clean_text("marketplace_id", d["marketplace_id"]).alias("marketplace_id_cleaned"),
    )


def clean_listing_rows(bronze: DataFrame) -> DataFrame:
    """Row-level part of silver listings: valid rows with cleaned copies of each field."""
    return cleaned_listing_columns(keep_valid_listings(bronze))


def clean_listings(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver listings: valid rows, one current row per key, cleaned copies of each field.

    Cleaning is row by row and leaves the key and the load order unchanged, so
    it runs before the deduplication. What the key alone gives is added after it,
    since the deduplication sorts and shuffles all that it carries. With ``columns`` (silver column names)
    only those are kept; the scan then reads only the bronze columns they need,
    because the per-key pick carries nothing else.
    """
    cleaned = clean_listing_rows(bronze)
    wanted = SILVER_LISTING_COLUMNS if columns is None else [c for c in SILVER_LISTING_COLUMNS if c in set(columns)]
    needed = list(dict.fromkeys([*LISTING_KEY, "loaded_at", "ingest_id", *[c for c in wanted if c not in KEY_COLUMNS]]))
    # The smallest ingest_id wins, so it is carried negated: the order then needs no column of its own.
    carried = cleaned.select(*needed).withColumn("ingest_id", -F.col("ingest_id"))
    picked = first_per_key(carried, LISTING_KEY, ["loaded_at", "ingest_id"], largest=True)
    picked = picked.withColumn("ingest_id", -F.col("ingest_id"))
    return picked.select(*[
        KEY_COLUMNS[c]().alias(c) if c in KEY_COLUMNS else c for c in SILVER_LISTING_COLUMNS if c in wanted or c in LISTING_KEY
    ])


def clean_weather_rows(bronze: DataFrame) -> DataFrame:
    """Row-level part of silver weather: NULL times dropped, NaN measures as NULL, time_city."""
    return bronze.where(F.col("time").isNotNull()).select(
        "time",
        "weather_code",
        *[R.nan_to_null(m).alias(m) for m in WEATHER_MEASURES],
        "city",
        "postal_prefix",
        "file_version",
        "ingestion_timestamp",
        F.concat(F.date_format("time", "yyyy-MM-dd HH:mm:ss"), F.lit("_"), F.col("city")).alias(
            "time_city"
        ),
    )


def latest_per_weather_key(rows: DataFrame) -> DataFrame:
    """Current row per (time, city): latest ingestion_timestamp, then greatest file_version."""
    return first_per_key(
        rows, WEATHER_KEY, ["ingestion_timestamp", "file_version"], largest=True
    )


def clean_weather(bronze: DataFrame) -> DataFrame:
    """Silver weather: one current row per station hour with a time_city key."""
    return latest_per_weather_key(clean_weather_rows(bronze))
