"""Reference SQL (DuckDB dialect) for the gold facts and dimensions."""

from skymart.operators.silver_sql import FACT_LISTINGS_CTE, SILVER_LISTINGS_CTE, SILVER_WEATHER_CTE

FACT_LISTINGS_SQL = "WITH" + FACT_LISTINGS_CTE + "\nSELECT * FROM fact_listings"

FACT_WEATHER_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT time, city, postal_prefix, weather_code, temperature_2m, relative_humidity_2m, cloudcover, rain,
  sunshine_duration, windspeed_10m
FROM silver_weather"""

DIM_DATE_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT DISTINCT time AS date_time, CAST(time AS DATE) AS date, isodow(time) AS day_of_week,
  month(time) AS month, year(time) AS year
FROM silver_weather"""

DIM_CITY_SQL = "WITH" + SILVER_WEATHER_CTE + "\nSELECT DISTINCT city, postal_prefix FROM silver_weather"

# WMO code descriptions; inclusive ranges, first match wins.
WEATHER_DESCRIPTION_CASE = """CASE
    WHEN {c} = 0 THEN 'Clear sky'
    WHEN {c} = 1 THEN 'Mainly clear'
    WHEN {c} = 2 THEN 'Partly cloudy'
    WHEN {c} = 3 THEN 'Overcast'
    WHEN {c} BETWEEN 45 AND 49 THEN 'Fog'
    WHEN {c} BETWEEN 51 AND 55 THEN 'Drizzle'
    WHEN {c} BETWEEN 56 AND 57 THEN 'Freezing drizzle'
    WHEN {c} BETWEEN 61 AND 65 THEN 'Rain'
    WHEN {c} BETWEEN 66 AND 67 THEN 'Freezing rain'
    WHEN {c} BETWEEN 71 AND 75 THEN 'Snow'
    WHEN {c} BETWEEN 77 AND 82 THEN 'Snow grains/rain showers'
    WHEN {c} BETWEEN 85 AND 86 THEN 'Snow showers'
    WHEN {c} BETWEEN 95 AND 99 THEN 'Thunderstorm'
    ELSE 'Unknown' END"""

DIM_WEATHER_CODE_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT weather_code, """ + WEATHER_DESCRIPTION_CASE.format(c="weather_code") + """ AS weather_description
FROM (SELECT DISTINCT weather_code FROM silver_weather WHERE weather_code IS NOT NULL)"""

DIM_PRODUCT_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT DISTINCT product_type_cleaned AS product_type FROM silver_listings WHERE product_type_cleaned <> 'Unknown'"""

DIM_CONDITION_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT DISTINCT condition_cleaned AS condition_name FROM silver_listings WHERE condition_cleaned <> 'Unknown'"""

DIM_BUYING_OPTION_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT DISTINCT buying_options_cleaned AS buying_option FROM silver_listings WHERE buying_options_cleaned <> 'Unknown'"""

# State: first two adjacent capitals; prefix: first five-digit run's first
# three digits, else the first three-digit run.
STATE_EXPR = "nullif(regexp_extract({c}, '[A-Z]{{2}}'), '')"
ZIP_EXPR = "coalesce(nullif(substr(regexp_extract({c}, '[0-9]{{5}}'), 1, 3), ''), nullif(regexp_extract({c}, '[0-9]{{3}}'), ''))"

DIM_LOCATION_CTE = """,
dim_location AS (
  SELECT location_name, """ + STATE_EXPR.format(c="location_name") + """ AS state_code,
    """ + ZIP_EXPR.format(c="location_name") + """ AS zip_prefix, 'US' AS country_code
  FROM (SELECT DISTINCT item_location_cleaned AS location_name FROM silver_listings
        WHERE item_location_cleaned <> 'Unknown')
)"""

DIM_LOCATION_SQL = "WITH" + SILVER_LISTINGS_CTE + DIM_LOCATION_CTE + "\nSELECT * FROM dim_location"

DIM_SELLER_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT feedback_score, feedback_percentage,
  CASE WHEN feedback_score = 0 THEN 'No_Feedback' WHEN feedback_score < 10 THEN 'Low_0-9'
       WHEN feedback_score < 100 THEN 'Medium_10-99' WHEN feedback_score < 1000 THEN 'High_100-999'
       WHEN feedback_score < 10000 THEN 'Very_High_1000-9999' ELSE 'Excellent_10000+' END AS feedback_score_bin,
  CASE WHEN feedback_percentage < 90 THEN 'Poor_0-89' WHEN feedback_percentage < 95 THEN 'Good_90-94'
       WHEN feedback_percentage < 98 THEN 'Very_Good_95-97' ELSE 'Excellent_98-100' END AS feedback_percentage_bin
FROM (SELECT DISTINCT seller_feedback_score_cleaned AS feedback_score,
        seller_feedback_percentage_cleaned AS feedback_percentage FROM silver_listings)"""

DIM_MARKETPLACE_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT marketplace_id,
  CASE marketplace_id WHEN 'MKT_US' THEN 'Marketplace United States' WHEN 'MKT_GB' THEN 'Marketplace United Kingdom'
       WHEN 'MKT_CA' THEN 'Marketplace Canada' ELSE 'Marketplace ' || marketplace_id END AS marketplace_name
FROM (SELECT DISTINCT marketplace_id_cleaned AS marketplace_id FROM silver_listings)"""

DIM_CURRENCY_SQL = "WITH" + SILVER_LISTINGS_CTE + """
SELECT currency_code,
  CASE currency_code WHEN 'USD' THEN 'US Dollar' WHEN 'GBP' THEN 'British Pound' WHEN 'EUR' THEN 'Euro'
       WHEN 'CAD' THEN 'Canadian Dollar' ELSE currency_code || ' Currency' END AS currency_name
FROM (SELECT DISTINCT currency_cleaned AS currency_code FROM silver_listings)"""
