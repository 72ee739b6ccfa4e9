"""Reference SQL (DuckDB dialect) for the row counts the gold and serving jobs report."""

from skymart.operators import gold_sql
from skymart.plans import serving_sql

_GOLD = [
    ("fact_listings", gold_sql.FACT_LISTINGS_SQL),
    ("fact_weather", gold_sql.FACT_WEATHER_SQL),
    ("dim_date", gold_sql.DIM_DATE_SQL),
    ("dim_city", gold_sql.DIM_CITY_SQL),
    ("dim_weather_code", gold_sql.DIM_WEATHER_CODE_SQL),
    ("dim_product", gold_sql.DIM_PRODUCT_SQL),
    ("dim_location", gold_sql.DIM_LOCATION_SQL),
    ("dim_seller", gold_sql.DIM_SELLER_SQL),
    ("dim_marketplace", gold_sql.DIM_MARKETPLACE_SQL),
    ("dim_currency", gold_sql.DIM_CURRENCY_SQL),
    ("dim_condition", gold_sql.DIM_CONDITION_SQL),
    ("dim_buying_option", gold_sql.DIM_BUYING_OPTION_SQL),
]

REBUILD_GOLD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in _GOLD
)

_VIEWS = [
    ("full", "listing_weather_full", serving_sql.LISTING_WEATHER_FULL_SQL),
    ("full", "listing_kpis_full", serving_sql.LISTING_KPIS_FULL_SQL),
    ("limited", "listing_weather_masked", serving_sql.LISTING_WEATHER_MASKED_SQL),
    ("limited", "listing_kpis_masked", serving_sql.LISTING_KPIS_MASKED_SQL),
]

PUBLISH_SERVING_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{aud}' AS audience, '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for aud, name, sql in _VIEWS
)
