"""Reference SQL (DuckDB dialect) for the serving views and their KPIs."""

from skymart.operators.gold_sql import STATE_EXPR, WEATHER_DESCRIPTION_CASE, ZIP_EXPR
from skymart.operators.silver_sql import FACT_LISTINGS_CTE, SILVER_WEATHER_CTE

LISTING_WEATHER_FULL_CTE = FACT_LISTINGS_CTE + "," + SILVER_WEATHER_CTE + """,
located AS (
  SELECT *,
    CASE WHEN location_name <> 'Unknown' THEN """ + STATE_EXPR.format(c="location_name") + """ END AS state_code,
    CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
  FROM fact_listings
),
listing_weather_full AS (
  SELECT l.item_id, l.date_key AS event_date, l.collection_timestamp, l.product_type, l.location_name, l.price,
    l.shipping_cost, l.free_shipping, l.seller_location, l.seller_feedback_percentage, l.weather_category,
    l.state_code, l.zip_prefix, w.weather_code, w.temperature_2m, w.relative_humidity_2m, w.rain,
    w.sunshine_duration, w.windspeed_10m
  FROM located l LEFT JOIN silver_weather w
    ON w.postal_prefix = l.zip_prefix AND CAST(w.time AS DATE) = l.date_key
)"""

LISTING_WEATHER_FULL_SQL = "WITH" + LISTING_WEATHER_FULL_CTE + "\nSELECT * FROM listing_weather_full"

LISTING_KPIS_FULL_SQL = "WITH" + LISTING_WEATHER_FULL_CTE + """
SELECT event_date, product_type, weather_code, """ + WEATHER_DESCRIPTION_CASE.format(c="weather_code") + """ AS weather_description,
  avg(price) AS avg_listing_price, avg(shipping_cost) AS avg_shipping_cost,
  avg(seller_feedback_percentage) AS avg_seller_feedback_pct, CAST(count(*) AS BIGINT) AS listings_cnt,
  CAST(count_if(free_shipping) AS BIGINT) AS free_shipping_cnt
FROM listing_weather_full GROUP BY event_date, product_type, weather_code"""

LISTING_WEATHER_MASKED_CTE = LISTING_WEATHER_FULL_CTE + """,
listing_weather_masked AS (
  SELECT ('0x' || substr(sha256(item_id), 1, 15))::BIGINT AS listing_surrogate, event_date, product_type,
    CAST(round_even(price, -1) AS DOUBLE) AS price_bucket,
    CAST(round_even(shipping_cost, -1) AS DOUBLE) AS shipping_cost_bucket, free_shipping,
    CASE WHEN seller_feedback_percentage < 90 THEN 'LOW_CONFIDENCE' WHEN seller_feedback_percentage < 95 THEN 'MODERATE'
         WHEN seller_feedback_percentage < 98 THEN 'HIGH' ELSE 'EXCELLENT' END AS seller_feedback_band,
    upper(substr(sha256(coalesce(seller_location, 'UNKNOWN')), 1, 12)) AS seller_location_masked,
    'ZIP_' || coalesce(zip_prefix, 'UNK') AS zip_prefix_masked,
    weather_code, temperature_2m, relative_humidity_2m, rain, sunshine_duration, windspeed_10m
  FROM listing_weather_full
)"""

LISTING_WEATHER_MASKED_SQL = "WITH" + LISTING_WEATHER_MASKED_CTE + "\nSELECT * FROM listing_weather_masked"

LISTING_KPIS_MASKED_SQL = "WITH" + LISTING_WEATHER_MASKED_CTE + """
SELECT event_date, product_type, weather_code, seller_feedback_band,
  """ + WEATHER_DESCRIPTION_CASE.format(c="weather_code") + """ AS weather_description,
  avg(price_bucket) AS avg_price_bucket, avg(shipping_cost_bucket) AS avg_shipping_bucket,
  CAST(count(*) AS BIGINT) AS listings_cnt, CAST(count_if(free_shipping) AS BIGINT) AS free_shipping_cnt
FROM listing_weather_masked GROUP BY event_date, product_type, weather_code, seller_feedback_band"""
