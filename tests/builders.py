"""Small hand-built inputs for the tests, in the raw table layouts.

All values (item ids, places, prices, weather) are made up for the tests.
"""

import datetime as dt

BRONZE_SCHEMA = (
    "ingest_id bigint, loaded_at timestamp_ntz, collection_timestamp timestamp_ntz, timezone string, "
    "weather_category string, product_type string, price double, currency string, "
    "seller_feedback_percentage double, seller_feedback_score int, item_location string, seller_location string, "
    "shipping_cost double, free_shipping int, condition string, buying_options string, title_length int, "
    "item_id string, marketplace_id string"
)

WEATHER_SCHEMA = (
    "time timestamp_ntz, weather_code int, temperature_2m double, relative_humidity_2m double, cloudcover double, "
    "rain double, sunshine_duration double, windspeed_10m double, city string, postal_prefix string, "
    "file_version string, ingestion_timestamp timestamp_ntz"
)

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)
L0 = dt.datetime(2025, 10, 1, 12, 30, 0)

DEFAULT_LISTING = {
    "ingest_id": 1,
    "loaded_at": L0,
    "collection_timestamp": T0,
    "timezone": "EDT",
    "weather_category": "rain_products",
    "product_type": "rain poncho",
    "price": 10.0,
    "currency": "USD",
    "seller_feedback_percentage": 99.5,
    "seller_feedback_score": 120,
    "item_location": "{'postalCode': '021**', 'country': 'US'}",
    "seller_location": "US",
    "shipping_cost": 0.0,
    "free_shipping": 1,
    "condition": "New",
    "buying_options": "FIXED_PRICE",
    "title_length": 40,
    "item_id": "v1|1|0",
    "marketplace_id": "MKT_US",
}

COLUMNS = [c.split()[0] for c in BRONZE_SCHEMA.split(", ")]
WEATHER_COLUMNS = [c.split()[0] for c in WEATHER_SCHEMA.split(", ")]


def listings(spark, *overrides):
    """Bronze listing rows: each override dict changes the default row; ingest
    ids default to the row's position."""
    rows = []
    for i, o in enumerate(overrides):
        row = {**DEFAULT_LISTING, "ingest_id": i + 1, **o}
        rows.append(tuple(row[c] for c in COLUMNS))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


DEFAULT_WEATHER = {
    "time": dt.datetime(2025, 10, 1, 0, 0, 0),
    "weather_code": 3,
    "temperature_2m": 15.0,
    "relative_humidity_2m": 80.0,
    "cloudcover": 50.0,
    "rain": 0.0,
    "sunshine_duration": 0.0,
    "windspeed_10m": 10.0,
    "city": "Bayview",
    "postal_prefix": "021",
    "file_version": "v1",
    "ingestion_timestamp": dt.datetime(2025, 10, 2, 6, 0, 0),
}


def weather(spark, *overrides):
    rows = [tuple({**DEFAULT_WEATHER, **o}[c] for c in WEATHER_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, WEATHER_SCHEMA)
