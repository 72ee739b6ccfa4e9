"""Reference SQL (DuckDB dialect) for the keyed warehouse."""

from skymart.operators.gold_sql import DIM_LOCATION_CTE, ZIP_EXPR
from skymart.operators.silver_sql import FACT_LISTINGS_CTE, SILVER_LISTINGS_CTE
from skymart.plans.weather_sql import DAILY_WEATHER_CTE

DIM_CALENDAR_SQL = "WITH" + FACT_LISTINGS_CTE + """,
days AS (
  SELECT CAST(unnest(generate_series(max(date_key) - INTERVAL 365 DAY, CAST(max(date_key) AS TIMESTAMP), INTERVAL 1 DAY))
    AS DATE) AS date_key
  FROM fact_listings
)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
  CAST(month(date_key) AS INTEGER) AS month, CAST(day(date_key) AS INTEGER) AS day,
  CAST(dayofweek(date_key) AS INTEGER) AS day_of_week, dayofweek(date_key) IN (0, 6) AS is_weekend
FROM days"""

ASSIGN_LOCATION_KEYS_SQL = "WITH" + SILVER_LISTINGS_CTE + DIM_LOCATION_CTE + """,
existing AS (SELECT location_key, location_name, state_code, zip_prefix, country_code FROM location_keys),
fresh AS (SELECT * FROM dim_location WHERE location_name NOT IN (SELECT location_name FROM existing))
SELECT location_key, location_name, state_code, zip_prefix, country_code, false AS is_new FROM existing
UNION ALL
SELECT CAST((SELECT max(location_key) FROM existing) + row_number() OVER (ORDER BY location_name) AS BIGINT),
  location_name, state_code, zip_prefix, country_code, true
FROM fresh"""

WAREHOUSE_SANITY_SQL = "WITH" + FACT_LISTINGS_CTE + "," + DAILY_WEATHER_CTE + """,
cities AS (SELECT DISTINCT city, postal_prefix FROM silver_weather WHERE postal_prefix IS NOT NULL),
located AS (
  SELECT *, CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
  FROM fact_listings
),
joined AS (
  SELECT count(*) AS n FROM located l
  JOIN cities c ON c.postal_prefix = l.zip_prefix
  JOIN daily_weather d ON d.city = c.city AND d.date = l.date_key
),
s AS (
  SELECT (SELECT count(*) FROM fact_listings) AS listing_rows, (SELECT count(*) FROM daily_weather) AS weather_rows,
    (SELECT min(date_key) FROM fact_listings) AS l_first, (SELECT max(date_key) FROM fact_listings) AS l_last,
    (SELECT min(date) FROM daily_weather) AS w_first, (SELECT max(date) FROM daily_weather) AS w_last,
    (SELECT n FROM joined) AS join_rows
)
SELECT 'listing_rows' AS check_name, CAST(listing_rows AS VARCHAR) AS value,
  CASE WHEN listing_rows < 100 THEN 'warn' ELSE 'ok' END AS status FROM s
UNION ALL SELECT 'weather_rows', CAST(weather_rows AS VARCHAR), CASE WHEN weather_rows < 10 THEN 'warn' ELSE 'ok' END FROM s
UNION ALL SELECT 'listing_first_date', strftime(l_first, '%Y-%m-%d'), 'ok' FROM s
UNION ALL SELECT 'listing_last_date', strftime(l_last, '%Y-%m-%d'), 'ok' FROM s
UNION ALL SELECT 'weather_first_date', strftime(w_first, '%Y-%m-%d'), 'ok' FROM s
UNION ALL SELECT 'weather_last_date', strftime(w_last, '%Y-%m-%d'), 'ok' FROM s
UNION ALL SELECT 'join_rows', CAST(join_rows AS VARCHAR), CASE WHEN join_rows = 0 THEN 'fail' ELSE 'ok' END FROM s"""

LOAD_SURROGATE_STAR_SQL = "WITH" + FACT_LISTINGS_CTE + DIM_LOCATION_CTE + "," + DAILY_WEATHER_CTE[1:] + """,
keyed_locations AS (
  SELECT location_name FROM location_keys
  UNION SELECT location_name FROM dim_location
),
resolved AS (
  SELECT f.* FROM fact_listings f
  WHERE f.location_name IN (SELECT location_name FROM keyed_locations)
    AND f.product_type IN (SELECT product_type_cleaned FROM silver_listings WHERE product_type_cleaned <> 'Unknown')
    AND f.condition_name IN (SELECT condition_cleaned FROM silver_listings WHERE condition_cleaned <> 'Unknown')
    AND f.buying_option IN (SELECT buying_options_cleaned FROM silver_listings WHERE buying_options_cleaned <> 'Unknown')
)
SELECT 'dim_location' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM keyed_locations
UNION ALL SELECT 'dim_calendar', 366
UNION ALL SELECT 'dim_weather', CAST(count(*) AS BIGINT) FROM daily_weather
UNION ALL SELECT 'fact_listings', CAST(count(*) AS BIGINT) FROM resolved"""
