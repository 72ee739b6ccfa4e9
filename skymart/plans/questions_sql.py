"""Reference SQL (DuckDB dialect) for the business questions and their variants."""

from skymart.operators.gold_sql import ZIP_EXPR
from skymart.operators.silver_sql import FACT_LISTINGS_CTE

# Fact rows with a non-empty category and their weather bucket.
BUCKETED_CTE = FACT_LISTINGS_CTE + """,
bucketed AS (
  SELECT *, CASE weather_category WHEN 'rain_products' THEN 'Precipitation-Heavy'
      WHEN 'heat_products' THEN 'Extreme Heat' WHEN 'cold_products' THEN 'Extreme Cold' ELSE 'Normal' END
      AS weather_bucket
  FROM fact_listings WHERE weather_category <> ''
)"""

LISTING_IMPACT_SQL = "WITH" + BUCKETED_CTE + """
SELECT date_key AS date, weather_bucket, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items, avg(price) AS avg_price
FROM bucketed GROUP BY date_key, weather_bucket"""

LISTING_IMPACT_EAST_COAST_SQL = "WITH" + BUCKETED_CTE + """,
in_states AS (
  SELECT DISTINCT postal_prefix FROM postal_prefixes
  WHERE state_code IN ('ME','NH','VT','MA','RI','CT','NY','NJ','PA','DE','MD','DC','VA','NC','SC','GA','FL')
),
located AS (
  SELECT *, CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
  FROM bucketed
)
SELECT date_key AS date, weather_bucket, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items, avg(price) AS avg_price
FROM located WHERE zip_prefix IN (SELECT postal_prefix FROM in_states)
GROUP BY date_key, weather_bucket"""

PRICING_BEHAVIOR_SQL = "WITH" + BUCKETED_CTE + """
SELECT product_type, weather_bucket, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
  CAST(count(*) AS BIGINT) AS listings, stddev_pop(price) AS price_stddev, median(price) AS median_price
FROM bucketed WHERE product_type <> 'Unknown'
GROUP BY product_type, weather_bucket"""

SHIPPING_CHOICES_SQL = "WITH" + BUCKETED_CTE + """
SELECT weather_bucket,
  CAST(count_if(free_shipping) AS DOUBLE) / count(*) AS free_shipping_rate,
  CAST(count_if(free_shipping) AS BIGINT) AS free_shipping_count,
  CAST(count_if(NOT free_shipping) AS BIGINT) AS paid_shipping_count,
  avg(CASE WHEN NOT free_shipping THEN shipping_cost END) AS avg_paid_shipping_cost,
  min(CASE WHEN NOT free_shipping THEN shipping_cost END) AS min_shipping_cost,
  max(CASE WHEN NOT free_shipping THEN shipping_cost END) AS max_shipping_cost,
  CAST(count(*) AS BIGINT) AS total_listings
FROM bucketed GROUP BY weather_bucket"""

CATEGORY_DEMAND_SQL = "WITH" + BUCKETED_CTE + """,
groups AS (
  SELECT product_type, weather_bucket, CAST(count(*) AS BIGINT) AS listings, avg(price) AS avg_price,
    min(price) AS min_price, max(price) AS max_price
  FROM bucketed WHERE product_type <> 'Unknown' GROUP BY product_type, weather_bucket
)
SELECT product_type, weather_bucket, listings,
  100.0 * listings / sum(listings) OVER (PARTITION BY weather_bucket) AS percentage_of_weather_bucket,
  100.0 * listings / sum(listings) OVER (PARTITION BY product_type) AS percentage_of_product_type,
  avg_price, min_price, max_price
FROM groups"""

_TIERS = """
  CASE WHEN seller_feedback_score < 100 THEN 'Low (0-99)' WHEN seller_feedback_score < 1000 THEN 'Medium (100-999)'
       WHEN seller_feedback_score < 5000 THEN 'High (1000-4999)' ELSE 'Very High (5000+)' END AS feedback_score_tier,
  CASE WHEN seller_feedback_percentage < 95 THEN 'Poor (<95%)' WHEN seller_feedback_percentage < 97 THEN 'Fair (95-97%)'
       WHEN seller_feedback_percentage < 99 THEN 'Good (97-99%)' ELSE 'Excellent (99%+)' END AS feedback_percentage_tier"""

# The literal weight: each row counts once per fact row sharing its score and
# percentage (the self-join), counted over the whole fact.
SELLER_PERFORMANCE_SQL = "WITH" + BUCKETED_CTE + """,
weights AS (
  SELECT seller_feedback_score, seller_feedback_percentage, count(*) AS m
  FROM fact_listings GROUP BY seller_feedback_score, seller_feedback_percentage
),
tiered AS (
  SELECT b.*, w.m, """ + _TIERS + """
  FROM bucketed b JOIN weights w USING (seller_feedback_score, seller_feedback_percentage)
),
groups AS (
  SELECT feedback_score_tier, feedback_percentage_tier, weather_bucket, CAST(sum(m) AS BIGINT) AS listings,
    CAST(count(DISTINCT item_id) AS BIGINT) AS unique_sellers, sum(price * m) / sum(m) AS avg_price
  FROM tiered GROUP BY feedback_score_tier, feedback_percentage_tier, weather_bucket
)
SELECT *, 100.0 * listings / sum(listings) OVER (PARTITION BY weather_bucket) AS market_share_percent FROM groups"""

SELLER_PERFORMANCE_UNWEIGHTED_SQL = "WITH" + BUCKETED_CTE + """,
tiered AS (SELECT *, """ + _TIERS + """ FROM bucketed),
groups AS (
  SELECT feedback_score_tier, feedback_percentage_tier, weather_bucket, CAST(count(*) AS BIGINT) AS listings,
    CAST(count(DISTINCT item_id) AS BIGINT) AS unique_sellers, avg(price) AS avg_price
  FROM tiered GROUP BY feedback_score_tier, feedback_percentage_tier, weather_bucket
)
SELECT *, 100.0 * listings / sum(listings) OVER (PARTITION BY weather_bucket) AS market_share_percent FROM groups"""

LISTING_QUALITY_SQL = "WITH" + BUCKETED_CTE + """,
labelled AS (
  SELECT *, CASE WHEN buying_option = 'FIXED_PRICE' THEN 'Simple' WHEN contains(buying_option, 'BEST_OFFER') THEN 'Complex'
      WHEN buying_option = 'AUCTION' THEN 'Auction' ELSE 'Other' END AS option_complexity
  FROM bucketed WHERE buying_option IS NOT NULL AND buying_option <> ''
)
SELECT weather_bucket, option_complexity, avg(title_length) AS avg_title_length, min(title_length) AS min_title_length,
  max(title_length) AS max_title_length, stddev_pop(title_length) AS title_length_stddev,
  CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items,
  avg(title_length) * count(*) / 1000.0 AS quality_score
FROM labelled GROUP BY weather_bucket, option_complexity"""

_ZIP_TAIL = """
groups AS (
  SELECT zip_prefix, weather_bucket, avg(price) AS avg_price, CAST(count(*) AS BIGINT) AS listings,
    {std}(price) AS price_stddev
  FROM zipped GROUP BY zip_prefix, weather_bucket HAVING count(*) >= 2
)
SELECT zip_prefix, weather_bucket, avg_price, listings, price_stddev,
  price_stddev / avg_price AS price_variation_coefficient,
  {std}(avg_price) OVER (PARTITION BY zip_prefix) AS cross_weather_price_variability,
  100.0 * listings / sum(listings) OVER (PARTITION BY weather_bucket) AS market_share_percent
FROM groups"""

ZIP_VARIATION_SQL = "WITH" + BUCKETED_CTE + """,
zipped AS (
  SELECT * FROM (
    SELECT *, CASE WHEN location_name <> 'Unknown' THEN """ + ZIP_EXPR.format(c="location_name") + """ END AS zip_prefix
    FROM bucketed
  ) WHERE zip_prefix IS NOT NULL OR contains(location_name, 'postalCode')
),""" + _ZIP_TAIL.format(std="stddev_pop")

# Known ZIP patterns, tested in this order.
_KNOWN = ["331", "112", "113", "114", "103", "100", "111", "191", "021", "022", "104"]
KNOWN_ZIP_CASE = "CASE " + " ".join(
    f"WHEN contains(location_name, '{p}**') THEN '{p}'" for p in _KNOWN
) + " ELSE 'Unknown' END"

ZIP_VARIATION_KNOWN_PREFIXES_SQL = "WITH" + BUCKETED_CTE + """,
zipped AS (SELECT *, """ + KNOWN_ZIP_CASE + """ AS zip_prefix FROM bucketed),""" + _ZIP_TAIL.format(std="stddev_samp")

GUARDED_GROUP_STATS_SQL = "WITH" + BUCKETED_CTE + """,
groups AS (
  SELECT product_type, weather_bucket, CAST(count(*) AS BIGINT) AS listings,
    avg(CASE WHEN price > 0 THEN price END) AS avg_price,
    count(CASE WHEN price > 0 THEN price END) AS priced,
    stddev_samp(CASE WHEN price > 0 THEN price END) AS std,
    avg(CASE WHEN title_length > 0 THEN title_length END) AS avg_title_length,
    avg(CASE WHEN shipping_cost > 0 THEN shipping_cost END) AS ship,
    count(CASE WHEN title_length > 0 THEN 1 END) AS titled
  FROM bucketed GROUP BY product_type, weather_bucket
)
SELECT product_type, weather_bucket, listings, avg_price,
  CASE WHEN priced = 1 THEN 0.0 ELSE std END AS price_stddev, avg_title_length,
  coalesce(ship, 0.0) AS avg_paid_shipping, 100.0 * titled / listings AS title_completeness
FROM groups WHERE listings >= 5"""


SELLER_PERFORMANCE_BY_STATE_SQL = "WITH" + BUCKETED_CTE + """,
states AS (SELECT DISTINCT postal_prefix, state_code FROM postal_prefixes WHERE state_code IS NOT NULL),
tiered AS (
  SELECT b.*, s.state_code, """ + _TIERS + """
  FROM bucketed b JOIN states s ON s.postal_prefix = """ + ZIP_EXPR.format(c="b.location_name") + """
  WHERE b.location_name <> 'Unknown'
),
groups AS (
  SELECT state_code, feedback_score_tier, feedback_percentage_tier, weather_bucket, CAST(count(*) AS BIGINT) AS listings,
    CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items, avg(price) AS avg_price,
    avg(seller_feedback_score) AS avg_feedback_score
  FROM tiered GROUP BY ALL
)
SELECT *, 100.0 * listings / sum(listings) OVER (PARTITION BY state_code, weather_bucket) AS market_share_percent FROM groups"""
