"""Gold star schema: two facts and ten dimensions derived from silver.

Dimensions are DISTINCT projections on natural keys, labelled after the
DISTINCT so each label is computed once per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import rules as R

FACT_LISTING_COLUMNS = [
    "item_id",
    "date_key",
    "product_type",
    "location_name",
    "seller_feedback_score",
    "marketplace_id",
    "currency_code",
    "condition_name",
    "buying_option",
    "price",
    "shipping_cost",
    "free_shipping",
    "title_length",
    "collection_timestamp",
    "weather_category",
    "seller_location",
    "seller_feedback_percentage",
    "timezone",
]


# Fact column -> the silver column it comes from.
FACT_SOURCES = {
    "item_id": "item_id",
    "date_key": "collection_date",
    "product_type": "product_type_cleaned",
    "location_name": "item_location_cleaned",
    "seller_feedback_score": "seller_feedback_score_cleaned",
    "marketplace_id": "marketplace_id_cleaned",
    "currency_code": "currency_cleaned",
    "condition_name": "condition_cleaned",
    "buying_option": "buying_options_cleaned",
    "price": "price_cleaned",
    "shipping_cost": "shipping_cost_cleaned",
    "free_shipping": "free_shipping_cleaned",
    "title_length": "title_length_cleaned",
    "collection_timestamp": "collection_timestamp",
    "weather_category": "weather_category_cleaned",
    "seller_location": "seller_location_cleaned",
    "seller_feedback_percentage": "seller_feedback_percentage_cleaned",
    "timezone": "timezone",
}


def silver_columns_for(fact_columns) -> list[str]:
    """Silver columns needed to build the given fact columns (price for the filter)."""
    return list(dict.fromkeys([FACT_SOURCES[c] for c in fact_columns] + ["price_cleaned"]))


def fact_listings(silver: DataFrame, columns=None) -> DataFrame:
    """Priced silver listings with the cleaned fields under their dimension names.

    ``columns`` (fact column names) keeps only those, in fact column order.
    """
    wanted = FACT_LISTING_COLUMNS if columns is None else [c for c in FACT_LISTING_COLUMNS if c in set(columns)]
    return silver.where(F.col("price_cleaned").isNotNull()).select(
        *[F.col(FACT_SOURCES[c]).alias(c) for c in wanted]
    )


def fact_weather(silver: DataFrame) -> DataFrame:
    """Station hours with code and six measures, one per silver weather row."""
    return silver.select(
        "time",
        "city",
        "postal_prefix",
        "weather_code",
        "temperature_2m",
        "relative_humidity_2m",
        "cloudcover",
        "rain",
        "sunshine_duration",
        "windspeed_10m",
    )


# Weather dimensions (from silver weather).


def dim_date(silver_weather: DataFrame) -> DataFrame:
    """One row per observation hour; day_of_week is Monday 1 through Sunday 7."""
    hours = silver_weather.select(F.col("time").alias("date_time")).distinct()
    return hours.select(
        "date_time",
        F.to_date("date_time").alias("date"),
        (F.weekday("date_time") + 1).alias("day_of_week"),
        F.month("date_time").alias("month"),
        F.year("date_time").alias("year"),
    )


def dim_city(silver_weather: DataFrame) -> DataFrame:
    """Distinct (city, postal_prefix) pairs, NULLs included as values."""
    return silver_weather.select("city", "postal_prefix").distinct()


def dim_weather_code(silver_weather: DataFrame) -> DataFrame:
    """Every non-NULL weather code with its WMO description."""
    codes = silver_weather.where(F.col("weather_code").isNotNull()).select("weather_code").distinct()
    return codes.select("weather_code", R.weather_description("weather_code").alias("weather_description"))


# Listing dimensions (from silver listings, priced or not).


def _distinct_member(silver: DataFrame, source: str, name: str, drop_unknown: bool = True) -> DataFrame:
    members = silver.select(F.col(source).alias(name))
    if drop_unknown:
        members = members.where(F.col(name).isNotNull() & (F.col(name) != "Unknown"))
    return members.distinct()


def dim_product(silver: DataFrame) -> DataFrame:
    return _distinct_member(silver, "product_type_cleaned", "product_type")


def dim_condition(silver: DataFrame) -> DataFrame:
    return _distinct_member(silver, "condition_cleaned", "condition_name")


def dim_buying_option(silver: DataFrame) -> DataFrame:
    """Option lists are members as a whole; 'FIXED_PRICE,BEST_OFFER' is not split."""
    return _distinct_member(silver, "buying_options_cleaned", "buying_option")


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct item locations with state, ZIP prefix and country parsed from the text."""
    names = _distinct_member(silver, "item_location_cleaned", "location_name")
    return names.select(
        "location_name",
        R.state_code("location_name").alias("state_code"),
        R.zip_prefix("location_name").alias("zip_prefix"),
        F.lit("US").alias("country_code"),
    )


def dim_seller(silver: DataFrame) -> DataFrame:
    """Distinct feedback (score, percentage) pairs with their bins; there is no seller id."""
    pairs = silver.select(
        F.col("seller_feedback_score_cleaned").alias("feedback_score"),
        F.col("seller_feedback_percentage_cleaned").alias("feedback_percentage"),
    ).distinct()
    return pairs.select(
        "feedback_score",
        "feedback_percentage",
        R.score_bin("feedback_score").alias("feedback_score_bin"),
        R.percentage_bin("feedback_percentage").alias("feedback_percentage_bin"),
    )


def dim_marketplace(silver: DataFrame) -> DataFrame:
    ids = _distinct_member(silver, "marketplace_id_cleaned", "marketplace_id", drop_unknown=False)
    return ids.select("marketplace_id", R.marketplace_name("marketplace_id").alias("marketplace_name"))


def dim_currency(silver: DataFrame) -> DataFrame:
    codes = _distinct_member(silver, "currency_cleaned", "currency_code", drop_unknown=False)
    return codes.select("currency_code", R.currency_name("currency_code").alias("currency_name"))


def location_parts(fact: DataFrame) -> DataFrame:
    """Add dim_location's state_code and zip_prefix to fact rows without a join.

    Both are pure functions of location_name, and dim_location holds every
    cleaned location except 'Unknown', so applying the rule inline gives the
    same values as the left join on location_name and needs no shuffle.
    """
    known = F.col("location_name") != "Unknown"
    return fact.withColumns(
        {
            "state_code": F.when(known, R.state_code("location_name")),
            "zip_prefix": F.when(known, R.zip_prefix("location_name")),
        }
    )


GOLD_DIMENSIONS = {
    "dim_date": ("weather", dim_date),
    "dim_city": ("weather", dim_city),
    "dim_weather_code": ("weather", dim_weather_code),
    "dim_product": ("listings", dim_product),
    "dim_location": ("listings", dim_location),
    "dim_seller": ("listings", dim_seller),
    "dim_marketplace": ("listings", dim_marketplace),
    "dim_currency": ("listings", dim_currency),
    "dim_condition": ("listings", dim_condition),
    "dim_buying_option": ("listings", dim_buying_option),
}

LISTING_MEMBERS = {
    "dim_product": ["product_type_cleaned"],
    "dim_location": ["item_location_cleaned"],
    "dim_seller": ["seller_feedback_score_cleaned", "seller_feedback_percentage_cleaned"],
    "dim_marketplace": ["marketplace_id_cleaned"],
    "dim_currency": ["currency_cleaned"],
    "dim_condition": ["condition_cleaned"],
    "dim_buying_option": ["buying_options_cleaned"],
}


def listing_members(silver: DataFrame) -> DataFrame:
    """How many rows of each day use each member of the listing dimensions: collection_date,
    dimension, first and second (the member's columns as text) and listings.

    It is small beside silver, and days can be replaced one by one. The dimensions made from
    it lose a member with its last use.
    """
    used = [
        F.struct(F.lit(name).alias("dimension"), *[(F.col(columns[k]) if k < len(columns) else F.lit(None)).cast("string").alias(alias)
                                                   for k, alias in enumerate(("first", "second"))])
        for name, columns in LISTING_MEMBERS.items()
    ]
    each = silver.select("collection_date", F.explode(F.array(*used)).alias("used")).select("collection_date", "used.*")
    return each.groupBy("collection_date", "dimension", "first", "second").agg(F.count("*").alias("listings"))


def dimensions_of_members(members: DataFrame, silver: DataFrame) -> dict[str, DataFrame]:
    """The listing dimensions made from :func:`listing_members`; ``silver`` gives the types only."""
    types = dict(silver.dtypes)
    out = {}
    for name, columns in LISTING_MEMBERS.items():
        own = members.where(F.col("dimension") == name)
        texts = zip(columns, ("first", "second"), strict=False)
        out[name] = GOLD_DIMENSIONS[name][1](own.select(*[F.col(text).cast(types[c]).alias(c) for c, text in texts]))
    return out
