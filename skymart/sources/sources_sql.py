"""Reference SQL (DuckDB dialect) for parsing landed text: station exports and the CSV store."""

READ_WEATHER_EXPORT_SQL = r"""
WITH headers AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header
  FROM weather_export_lines WHERE starts_with(line, 'time,') GROUP BY file_name
),
data AS (
  SELECT l.file_name, string_split(l.line, ',') AS f,
    list_transform(string_split(h.header, ','), lambda x: regexp_replace(x, ' \(.*$', '')) AS names
  FROM weather_export_lines l JOIN headers h USING (file_name)
  WHERE l.line_no > h.header_no AND regexp_matches(string_split(l.line, ',')[1], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
),
parsed AS (
  SELECT lower(split_part(file_name, '_hourly_', 1)) AS station,
    TRY_CAST(strptime(f[1], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
    CAST(nullif(TRY_CAST(nullif(trim(f[list_position(names, 'weather_code')]), '') AS DOUBLE), 'NaN'::DOUBLE) AS INTEGER)
      AS weather_code,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'temperature_2m')]), '') AS DOUBLE), 'NaN'::DOUBLE) AS temperature_2m,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'relative_humidity_2m')]), '') AS DOUBLE), 'NaN'::DOUBLE)
      AS relative_humidity_2m,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'cloudcover')]), '') AS DOUBLE), 'NaN'::DOUBLE) AS cloudcover,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'rain')]), '') AS DOUBLE), 'NaN'::DOUBLE) AS rain,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'sunshine_duration')]), '') AS DOUBLE), 'NaN'::DOUBLE)
      AS sunshine_duration,
    nullif(TRY_CAST(nullif(trim(f[list_position(names, 'windspeed_10m')]), '') AS DOUBLE), 'NaN'::DOUBLE) AS windspeed_10m
  FROM data
)
SELECT p.time, p.weather_code, p.temperature_2m, p.relative_humidity_2m, p.cloudcover, p.rain, p.sunshine_duration,
  p.windspeed_10m, s.city, s.postal_code, s.postal_prefix, s.station_id AS location_id
FROM parsed p JOIN weather_stations s ON lower(s.city) = p.station"""

# One CSV field: a double-quoted run (a doubled quote is a quote) or a run
# without commas, each preceded by its separator (a comma is put in front of
# the line so the first field has one too).
_STORE_ROWS = r"""
WITH headers AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM listing_csv_lines GROUP BY file_name
),
rows AS (
  SELECT l.line_id,
    list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f,
    string_split(h.header, ',') AS names
  FROM listing_csv_lines l JOIN headers h USING (file_name)
  WHERE trim(l.line, ' ') <> '' AND l.line <> h.header
),
typed AS (
  SELECT line_id, len(f) AS field_count, len(f) <> len(names) AS malformed,
    TRY_CAST(nullif(regexp_extract(f[list_position(names, 'collection_timestamp')],
      '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}:?\d{2})?$', 1), '') AS TIMESTAMP)
      AS collection_timestamp,
    f[list_position(names, 'timezone')] AS timezone,
    f[list_position(names, 'weather_category')] AS weather_category,
    f[list_position(names, 'product_type')] AS product_type,
    TRY_CAST(nullif(f[list_position(names, 'price')], '') AS DOUBLE) AS price,
    f[list_position(names, 'currency')] AS currency,
    TRY_CAST(nullif(f[list_position(names, 'seller_feedback_percentage')], '') AS DOUBLE) AS seller_feedback_percentage,
    TRY_CAST(nullif(f[list_position(names, 'seller_feedback_score')], '') AS INTEGER) AS seller_feedback_score,
    f[list_position(names, 'item_location')] AS item_location,
    f[list_position(names, 'seller_location')] AS seller_location,
    TRY_CAST(nullif(f[list_position(names, 'shipping_cost')], '') AS DOUBLE) AS shipping_cost,
    CASE f[list_position(names, 'free_shipping')] WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS free_shipping,
    f[list_position(names, 'condition')] AS condition,
    f[list_position(names, 'buying_options')] AS buying_options,
    TRY_CAST(nullif(f[list_position(names, 'title_length')], '') AS INTEGER) AS title_length,
    f[list_position(names, 'item_id')] AS item_id,
    f[list_position(names, 'marketplace_id')] AS marketplace_id
  FROM rows
)"""

READ_LISTINGS_CSV_SQL = _STORE_ROWS + """
SELECT line_id, collection_timestamp, CAST(collection_timestamp AS DATE) AS collection_date, timezone, weather_category,
  product_type, price, currency, seller_feedback_percentage, seller_feedback_score, item_location, seller_location,
  shipping_cost, free_shipping, condition, buying_options, title_length, item_id, marketplace_id
FROM typed WHERE NOT malformed"""

READ_RAGGED_CSV_SQL = _STORE_ROWS + """
SELECT line_id, CAST(field_count AS INTEGER) AS field_count, malformed, collection_timestamp, product_type, price,
  item_location, item_id, marketplace_id
FROM typed"""

WRITE_LANDING_BATCH_SQL = """
SELECT CAST(time AS DATE) + 1 AS run_date, 'v1' AS file_version, CAST(count(*) AS BIGINT) AS rows
FROM (""" + READ_WEATHER_EXPORT_SQL + """) GROUP BY CAST(time AS DATE) + 1"""

ARCHIVE_WEATHER_SQL = """
SELECT time AS event_time, CAST(time AS DATE) AS event_date, city, CAST(location_id AS INTEGER) AS location_id,
  postal_code, postal_prefix, weather_code, temperature_2m, relative_humidity_2m, cloudcover, rain,
  sunshine_duration, windspeed_10m, TIMESTAMP '2025-12-31 00:00:00' AS ingested_at
FROM (""" + READ_WEATHER_EXPORT_SQL + ")"

APPEND_BRONZE_WEATHER_SQL = """
SELECT time, weather_code, temperature_2m, relative_humidity_2m, cloudcover, rain, sunshine_duration, windspeed_10m,
  city, postal_prefix, 'v1' AS file_version, TIMESTAMP '2025-12-31 00:00:00' AS ingestion_timestamp
FROM (""" + READ_WEATHER_EXPORT_SQL + ")"
