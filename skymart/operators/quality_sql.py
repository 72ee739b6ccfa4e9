"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from skymart.operators.gold_sql import DIM_LOCATION_CTE
from skymart.operators.silver_sql import FACT_LISTINGS_CTE, SILVER_WEATHER_CTE

_NAN_FREE = """
normalized AS (
  SELECT time, weather_code,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(cloudcover) THEN NULL ELSE cloudcover END AS cloudcover,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(sunshine_duration) THEN NULL ELSE sunshine_duration END AS sunshine_duration,
    CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m,
    city, postal_prefix, file_version, ingestion_timestamp
  FROM weather_observations
)"""

VALIDATE_WEATHER_SQL = "WITH" + _NAN_FREE + """,
counts AS (
  SELECT
    (SELECT count(*) FROM normalized) - (SELECT count(*) FROM (SELECT DISTINCT * FROM normalized)) AS duplicate_rows,
    count_if(time IS NULL) AS null_time, count_if(weather_code IS NULL) AS null_weather_code,
    count_if(temperature_2m IS NULL) AS null_temperature, count_if(city IS NULL) AS null_city,
    count_if(temperature_2m IS NOT NULL AND (temperature_2m < -40 OR temperature_2m > 50)) AS temperature_range,
    count_if(rain < 0) AS negative_rain
  FROM normalized
)
SELECT 'weather_observations' AS table_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM counts UNPIVOT (failures FOR check_name IN
  (duplicate_rows, null_time, null_weather_code, null_temperature, null_city, temperature_range, negative_rain))"""

CHECK_FEEDBACK_RANGE_SQL = "WITH" + FACT_LISTINGS_CTE + """
SELECT 'fact_listings' AS table_name, 'feedback_percentage_range' AS check_name,
  CAST(count_if(seller_feedback_percentage IS NOT NULL AND (seller_feedback_percentage < 0 OR seller_feedback_percentage > 100))
    AS BIGINT) AS failures,
  count_if(seller_feedback_percentage IS NOT NULL AND (seller_feedback_percentage < 0 OR seller_feedback_percentage > 100)) = 0
    AS passed
FROM fact_listings"""

_GOLD_CTES = FACT_LISTINGS_CTE + DIM_LOCATION_CTE + "," + SILVER_WEATHER_CTE + """,
fact_weather AS (SELECT * FROM silver_weather),
dim_city AS (SELECT DISTINCT city, postal_prefix FROM silver_weather),
dim_date AS (SELECT DISTINCT time AS date_time, CAST(time AS DATE) AS date FROM silver_weather),
dim_weather_code AS (SELECT DISTINCT weather_code FROM silver_weather WHERE weather_code IS NOT NULL),
dim_product AS (SELECT DISTINCT product_type_cleaned AS product_type FROM silver_listings WHERE product_type_cleaned <> 'Unknown'),
dim_seller AS (SELECT DISTINCT seller_feedback_score_cleaned AS s, seller_feedback_percentage_cleaned AS p,
  'bin' AS feedback_score_bin, 'bin' AS feedback_percentage_bin FROM silver_listings),
dim_marketplace AS (SELECT DISTINCT marketplace_id_cleaned AS marketplace_id FROM silver_listings),
dim_currency AS (SELECT DISTINCT currency_cleaned AS currency_code FROM silver_listings),
dim_condition AS (SELECT DISTINCT condition_cleaned AS condition_name FROM silver_listings WHERE condition_cleaned <> 'Unknown'),
dim_buying_option AS (SELECT DISTINCT buying_options_cleaned AS buying_option FROM silver_listings
  WHERE buying_options_cleaned <> 'Unknown')"""

_NOT_NULL = [
    ("fact_weather", "time"), ("fact_weather", "city"), ("fact_weather", "weather_code"), ("dim_city", "city"),
    ("dim_date", "date_time"), ("dim_date", "date"), ("dim_weather_code", "weather_code"),
    ("fact_listings", "item_id"), ("fact_listings", "date_key"), ("fact_listings", "price"),
    ("fact_listings", "product_type"), ("dim_product", "product_type"), ("dim_location", "location_name"),
    ("dim_seller", "feedback_score_bin"), ("dim_seller", "feedback_percentage_bin"),
    ("dim_marketplace", "marketplace_id"), ("dim_currency", "currency_code"), ("dim_condition", "condition_name"),
    ("dim_buying_option", "buying_option"),
]

CHECK_GOLD_NOT_NULL_SQL = "WITH" + _GOLD_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS failures, "
    f"count_if({c} IS NULL) = 0 AS passed FROM {t}"
    for t, c in _NOT_NULL
)

_UNIQUE = [
    ("dim_city", "city"), ("dim_date", "date_time"), ("dim_weather_code", "weather_code"),
    ("dim_product", "product_type"), ("dim_location", "location_name"), ("dim_marketplace", "marketplace_id"),
    ("dim_currency", "currency_code"), ("dim_condition", "condition_name"), ("dim_buying_option", "buying_option"),
]

CHECK_GOLD_UNIQUE_SQL = "WITH" + _GOLD_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed "
    f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in _UNIQUE
)
