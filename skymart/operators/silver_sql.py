"""Reference SQL (DuckDB dialect) stating what the silver and gold operators return.

The tables are views under their own names (listing_snapshots,
weather_observations, ...). The CTE texts are shared by the other reference
queries; each ``*_SQL`` constant is a complete query.
"""

# Silver listings: valid rows, latest load per key, cleaned copies.
SILVER_LISTINGS_CTE = """
silver_listings AS (
  SELECT
    item_id,
    collection_timestamp,
    item_id || '_' || strftime(collection_timestamp, '%Y-%m-%d %H:%M:%S') AS item_id_collection_ts,
    CAST(collection_timestamp AS DATE) AS collection_date,
    timezone,
    ingest_id,
    loaded_at,
    CASE WHEN product_type IS NULL OR product_type = '' THEN 'Unknown' ELSE trim(product_type, ' ') END AS product_type_cleaned,
    price AS price_cleaned,
    CASE WHEN currency IS NULL OR currency = '' THEN 'USD' ELSE upper(trim(currency, ' ')) END AS currency_cleaned,
    CASE WHEN seller_feedback_score IS NULL OR seller_feedback_score < 0 THEN 0 ELSE seller_feedback_score END
      AS seller_feedback_score_cleaned,
    CASE WHEN coalesce(seller_feedback_percentage, 0) < 0 THEN 0.0
         WHEN coalesce(seller_feedback_percentage, 0) > 100 THEN 100.0
         ELSE coalesce(seller_feedback_percentage, 0) END AS seller_feedback_percentage_cleaned,
    CASE WHEN seller_location IS NULL OR seller_location = '' THEN 'Unknown' ELSE trim(seller_location, ' ') END
      AS seller_location_cleaned,
    CASE WHEN item_location IS NULL OR item_location = '' THEN 'Unknown' ELSE trim(item_location, ' ') END
      AS item_location_cleaned,
    CASE WHEN shipping_cost IS NULL OR shipping_cost < 0 THEN 0.0 ELSE shipping_cost END AS shipping_cost_cleaned,
    CASE WHEN free_shipping = 1 THEN true WHEN free_shipping = 0 THEN false
         ELSE (shipping_cost IS NULL OR shipping_cost = 0) END AS free_shipping_cleaned,
    CASE WHEN condition IS NULL OR condition = '' THEN 'Unknown' ELSE trim(condition, ' ') END AS condition_cleaned,
    CASE WHEN buying_options IS NULL OR buying_options = '' THEN 'Unknown' ELSE trim(buying_options, ' ') END
      AS buying_options_cleaned,
    CASE WHEN title_length IS NULL OR title_length < 0 THEN 0 ELSE title_length END AS title_length_cleaned,
    CASE WHEN weather_category IS NULL OR weather_category = '' THEN 'Normal' ELSE trim(weather_category, ' ') END
      AS weather_category_cleaned,
    CASE WHEN marketplace_id IS NULL OR marketplace_id = '' THEN 'MKT_US' ELSE trim(marketplace_id, ' ') END
      AS marketplace_id_cleaned
  FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, collection_timestamp ORDER BY loaded_at DESC, ingest_id ASC) AS rn
    FROM listing_snapshots
    WHERE item_id IS NOT NULL AND item_id <> '' AND collection_timestamp IS NOT NULL AND (price IS NULL OR price > 0)
  ) WHERE rn = 1
)"""

# Gold listing fact: priced silver rows under dimension names.
FACT_LISTINGS_CTE = SILVER_LISTINGS_CTE + """,
fact_listings AS (
  SELECT item_id, collection_date AS date_key, product_type_cleaned AS product_type,
    item_location_cleaned AS location_name, seller_feedback_score_cleaned AS seller_feedback_score,
    marketplace_id_cleaned AS marketplace_id, currency_cleaned AS currency_code, condition_cleaned AS condition_name,
    buying_options_cleaned AS buying_option, price_cleaned AS price, shipping_cost_cleaned AS shipping_cost,
    free_shipping_cleaned AS free_shipping, title_length_cleaned AS title_length, collection_timestamp,
    weather_category_cleaned AS weather_category, seller_location_cleaned AS seller_location,
    seller_feedback_percentage_cleaned AS seller_feedback_percentage, timezone
  FROM silver_listings WHERE price_cleaned IS NOT NULL
)"""

# Silver weather: NaN as NULL, latest load per station hour. Ties beyond the
# load time and version are broken on the remaining columns, descending with
# NULLs last, which is the order the Spark operator uses.
SILVER_WEATHER_CTE = """
weather_rows AS (
  SELECT time, weather_code,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(cloudcover) THEN NULL ELSE cloudcover END AS cloudcover,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(sunshine_duration) THEN NULL ELSE sunshine_duration END AS sunshine_duration,
    CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m,
    city, postal_prefix, file_version, ingestion_timestamp
  FROM weather_observations WHERE time IS NOT NULL
),
silver_weather AS (
  SELECT time, weather_code, temperature_2m, relative_humidity_2m, cloudcover, rain, sunshine_duration,
    windspeed_10m, city, postal_prefix, file_version, ingestion_timestamp,
    strftime(time, '%Y-%m-%d %H:%M:%S') || '_' || city AS time_city
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY time, city
      ORDER BY ingestion_timestamp DESC, file_version DESC, weather_code DESC NULLS LAST,
        temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, cloudcover DESC NULLS LAST,
        rain DESC NULLS LAST, sunshine_duration DESC NULLS LAST, windspeed_10m DESC NULLS LAST,
        postal_prefix DESC NULLS LAST) AS rn
    FROM weather_rows
  ) WHERE rn = 1
)"""

CLEAN_LISTINGS_SQL = "WITH" + SILVER_LISTINGS_CTE + "\nSELECT * FROM silver_listings"

DEDUP_SNAPSHOTS_SQL = """
SELECT ingest_id, loaded_at, collection_timestamp, timezone, weather_category, product_type, price, currency,
  seller_feedback_percentage, seller_feedback_score, item_location, seller_location, shipping_cost, free_shipping,
  condition, buying_options, title_length, item_id, marketplace_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id, collection_timestamp ORDER BY ingest_id) AS rn
  FROM listing_snapshots
) WHERE rn = 1
"""

CLEAN_WEATHER_SQL = "WITH" + SILVER_WEATHER_CTE + "\nSELECT * FROM silver_weather"
