"""Reference SQL (DuckDB dialect) for collection statistics and ZIP prefix naming."""

from skymart.operators.gold_sql import DIM_LOCATION_CTE
from skymart.operators.silver_sql import SILVER_LISTINGS_CTE

COLLECTION_STATS_SQL = """
SELECT 'total' AS stat, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM listing_snapshots
UNION ALL
SELECT 'category', weather_category, CAST(count(*) AS BIGINT) FROM listing_snapshots GROUP BY weather_category
UNION ALL
SELECT 'location', item_location, CAST(count(*) AS BIGINT) FROM listing_snapshots GROUP BY item_location"""

ZIP_TO_CITY_SQL = "WITH" + SILVER_LISTINGS_CTE + DIM_LOCATION_CTE + """,
places AS (SELECT DISTINCT postal_prefix, place_name FROM postal_prefixes)
SELECT d.location_name, d.zip_prefix, coalesce(p.place_name, 'Unknown') AS city
FROM dim_location d LEFT JOIN places p ON p.postal_prefix = d.zip_prefix"""

QUERY_GOLD_SQL = "WITH" + SILVER_LISTINGS_CTE + DIM_LOCATION_CTE + """,
fact AS (SELECT product_type_cleaned AS product_type, item_location_cleaned AS location_name, price_cleaned AS price
         FROM silver_listings WHERE price_cleaned IS NOT NULL)
SELECT f.product_type, d.state_code, CAST(count(*) AS BIGINT) AS listings, avg(f.price) AS avg_price
FROM fact f JOIN dim_location d ON f.location_name = d.location_name
GROUP BY f.product_type, d.state_code"""

CUSTOM_SQL_CHECK_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT 'fact_listings' AS table_name, 'positive_price' AS check_name,
  CAST(count_if(price_cleaned <= 0) AS BIGINT) AS failures, count_if(price_cleaned <= 0) = 0 AS passed
FROM silver_listings WHERE price_cleaned IS NOT NULL"""

RECONCILE_LISTINGS_SQL = """
WITH judged AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, price,
    CASE WHEN item_id IS NULL OR item_id = '' THEN 'no_item' WHEN collection_timestamp IS NULL THEN 'no_time'
         WHEN price <= 0 THEN 'bad_price' ELSE 'valid' END AS fate,
    row_number() OVER (
      PARTITION BY item_id, collection_timestamp, price IS NULL OR price > 0 ORDER BY loaded_at DESC, ingest_id) AS rn
  FROM listing_snapshots
)
SELECT load_date, CAST(count(*) AS BIGINT) AS landed, CAST(count_if(fate = 'no_item') AS BIGINT) AS no_item,
  CAST(count_if(fate = 'no_time') AS BIGINT) AS no_time, CAST(count_if(fate = 'bad_price') AS BIGINT) AS bad_price,
  CAST(count_if(fate = 'valid' AND rn > 1) AS BIGINT) AS superseded,
  CAST(count_if(fate = 'valid' AND rn = 1 AND price IS NULL) AS BIGINT) AS unpriced,
  CAST(count_if(fate = 'valid' AND rn = 1 AND price IS NOT NULL) AS BIGINT) AS in_fact
FROM judged GROUP BY load_date"""
