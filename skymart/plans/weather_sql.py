"""Reference SQL (DuckDB dialect) for the measured-weather questions."""

from skymart.operators.gold_sql import ZIP_EXPR
from skymart.operators.silver_sql import FACT_LISTINGS_CTE, SILVER_WEATHER_CTE

# Rain, then heat, then cold; a missing input is Unknown.
MEASURED_BUCKET_CASE = """CASE WHEN {r} IS NULL OR {t} IS NULL THEN 'Unknown'
    WHEN {r} > 10 THEN 'Precipitation-Heavy' WHEN {t} >= 32 THEN 'Extreme Heat'
    WHEN {t} <= -5 THEN 'Extreme Cold' ELSE 'Normal' END"""

MEASURED_WEATHER_BUCKET_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT time, city, rain, temperature_2m, """ + MEASURED_BUCKET_CASE.format(r="rain", t="temperature_2m") + """ AS measured_bucket
FROM silver_weather"""

MEASURED_BUCKET_DISTRIBUTION_SQL = """
SELECT measured_bucket, CAST(count(*) AS BIGINT) AS hours, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM (""" + MEASURED_WEATHER_BUCKET_SQL + """) GROUP BY measured_bucket"""

DAILY_WEATHER_CTE = SILVER_WEATHER_CTE + """,
daily_weather AS (
  SELECT city, CAST(time AS DATE) AS date, avg(temperature_2m) AS temperature_mean, min(temperature_2m) AS temperature_min,
    max(temperature_2m) AS temperature_max, sum(rain) AS rain_sum, sum(sunshine_duration) AS sunshine_sum,
    avg(windspeed_10m) AS wind_speed_mean
  FROM silver_weather GROUP BY city, CAST(time AS DATE)
)"""

DAILY_WEATHER_SQL = "WITH" + DAILY_WEATHER_CTE + "\nSELECT * FROM daily_weather"

LISTINGS_BY_MEASURED_WEATHER_SQL = "WITH" + FACT_LISTINGS_CTE + "," + SILVER_WEATHER_CTE + """,
listings AS (
  SELECT date_key AS date, zip_prefix, CAST(count(*) AS BIGINT) AS listings_count
  FROM (SELECT *, CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
        FROM fact_listings)
  WHERE zip_prefix IS NOT NULL GROUP BY date_key, zip_prefix
),
weather AS (
  SELECT postal_prefix AS zip_prefix, CAST(time AS DATE) AS date, sum(rain) AS rain_sum, avg(temperature_2m) AS temperature_mean
  FROM silver_weather WHERE postal_prefix IS NOT NULL GROUP BY postal_prefix, CAST(time AS DATE)
)
SELECT l.date, l.zip_prefix, l.listings_count, w.rain_sum, w.temperature_mean,
  """ + MEASURED_BUCKET_CASE.format(r="w.rain_sum", t="w.temperature_mean") + """ AS measured_bucket
FROM listings l LEFT JOIN weather w ON l.date = w.date AND l.zip_prefix = w.zip_prefix"""

CITY_TEMPERATURE_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS observations,
  avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS avg_temperature
FROM weather_observations GROUP BY city"""

LATEST_OBSERVATIONS_SQL = """
SELECT * FROM weather_observations WHERE time IS NOT NULL
ORDER BY time DESC, city ASC NULLS LAST, ingestion_timestamp DESC, file_version DESC LIMIT 10"""

OVERLAPPING_DATES_SQL = "WITH" + FACT_LISTINGS_CTE + "," + SILVER_WEATHER_CTE + """
SELECT date_key AS date FROM fact_listings INTERSECT SELECT CAST(time AS DATE) FROM silver_weather"""

JOIN_COVERAGE_SQL = "WITH" + FACT_LISTINGS_CTE + "," + SILVER_WEATHER_CTE + """,
l AS (SELECT DISTINCT date_key AS date FROM fact_listings),
w AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM silver_weather)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM l) AS listing_dates,
  (SELECT CAST(count(*) AS BIGINT) FROM w) AS weather_dates,
  (SELECT CAST(count(*) AS BIGINT) FROM l JOIN w USING (date)) AS overlap_dates,
  coalesce(100.0 * (SELECT count(*) FROM l JOIN w USING (date)) / nullif((SELECT count(*) FROM l), 0), 0.0)
    AS coverage_percent"""

MEASURED_HAZARD_COUNTS_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT CAST(count(*) AS BIGINT) AS hours, CAST(count_if(temperature_2m >= 32) AS BIGINT) AS heat_hours,
  CAST(count_if(temperature_2m <= -5) AS BIGINT) AS cold_hours, CAST(count_if(rain > 10) AS BIGINT) AS heavy_rain_hours
FROM silver_weather"""

_LOCATED_CTE = """,
located AS (
  SELECT *, CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
  FROM fact_listings
)"""

LISTINGS_BY_STATION_DAY_SQL = "WITH" + FACT_LISTINGS_CTE + "," + DAILY_WEATHER_CTE + _LOCATED_CTE + """,
listings AS (
  SELECT s.city, l.date_key AS date, CAST(count(*) AS BIGINT) AS listings_count,
    CAST(count(DISTINCT l.item_id) AS BIGINT) AS unique_items
  FROM located l JOIN weather_stations s ON s.postal_prefix = l.zip_prefix
  WHERE s.station_id = (SELECT min(station_id) FROM weather_stations o WHERE o.postal_prefix = s.postal_prefix)
  GROUP BY s.city, l.date_key
)
SELECT l.*, d.rain_sum, d.temperature_mean, """ + MEASURED_BUCKET_CASE.format(r="d.rain_sum", t="d.temperature_mean") + """
FROM listings l LEFT JOIN daily_weather d ON d.city = l.city AND d.date = l.date"""

DEMAND_BY_MEASURED_WEATHER_SQL = "WITH" + FACT_LISTINGS_CTE + "," + SILVER_WEATHER_CTE + _LOCATED_CTE + """,
places AS (
  SELECT zip_prefix, date, """ + MEASURED_BUCKET_CASE.format(r="r", t="t") + """ AS measured_bucket
  FROM (SELECT postal_prefix AS zip_prefix, CAST(time AS DATE) AS date, sum(rain) AS r, avg(temperature_2m) AS t
        FROM silver_weather WHERE postal_prefix IS NOT NULL GROUP BY ALL)
  WHERE date IN (SELECT date_key FROM fact_listings)
),
hits AS (
  SELECT l.product_type, p.measured_bucket, l.price
  FROM located l JOIN places p ON p.zip_prefix = l.zip_prefix AND p.date = l.date_key WHERE l.product_type <> 'Unknown'
),
exposure AS (SELECT measured_bucket, count(*) AS days FROM places GROUP BY measured_bucket),
pairs AS (
  SELECT p.product_type, e.measured_bucket, e.days, count(h.product_type) AS n, avg(h.price) AS avg_price
  FROM (SELECT DISTINCT product_type FROM hits) p CROSS JOIN exposure e
  LEFT JOIN hits h ON h.product_type = p.product_type AND h.measured_bucket = e.measured_bucket
  GROUP BY ALL
)
SELECT product_type, measured_bucket, CAST(days AS BIGINT), CAST(n AS BIGINT), n / days,
  (n / days) / (sum(n) OVER (PARTITION BY product_type) / (SELECT count(*) FROM places)), avg_price
FROM pairs"""

WEATHER_GAPS_SQL = "WITH" + SILVER_WEATHER_CTE + """,
expected AS (
  SELECT city, hour FROM (SELECT DISTINCT city FROM weather_stations)
  CROSS JOIN (SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR)) AS hour FROM silver_weather)
),
missing AS (
  SELECT city, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city ORDER BY hour) AS run
  FROM expected e WHERE NOT EXISTS (
    SELECT 1 FROM silver_weather w WHERE w.city = e.city AND date_trunc('hour', w.time) = e.hour
      AND weather_code IS NOT NULL AND temperature_2m BETWEEN -40 AND 50 AND coalesce(rain, 0) >= 0)
)
SELECT city, min(hour), max(hour), CAST(count(*) AS BIGINT) FROM missing GROUP BY city, run"""
