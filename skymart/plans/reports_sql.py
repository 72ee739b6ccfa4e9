"""Reference SQL (DuckDB dialect) for the report tables built on the business questions."""

from skymart.plans.questions_sql import (
    CATEGORY_DEMAND_SQL,
    LISTING_IMPACT_SQL,
    PRICING_BEHAVIOR_SQL,
    SELLER_PERFORMANCE_SQL,
    ZIP_VARIATION_SQL,
)


def _over(sql: str) -> str:
    return "(" + sql + ")"


BUCKET_SUMMARY_SQL = """
SELECT weather_bucket, CAST(sum(listings) AS BIGINT) AS listings, sum(avg_price * listings) / sum(listings) AS avg_price
FROM """ + _over(LISTING_IMPACT_SQL) + """ q1
GROUP BY ROLLUP (weather_bucket)"""

TOP_PRODUCTS_PER_BUCKET_SQL = """
SELECT weather_bucket, rank, product_type, replace(product_type, '_', ' ') AS product_name, listings,
  percentage_of_weather_bucket AS share_percent
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY weather_bucket ORDER BY listings DESC, product_type ASC) AS INTEGER) AS rank
  FROM """ + _over(CATEGORY_DEMAND_SQL) + """ q4
) WHERE rank <= 5"""

TOP_PRICED_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listings DESC, product_type, weather_bucket) AS INTEGER) AS rank, *
FROM """ + _over(PRICING_BEHAVIOR_SQL) + """ q2
ORDER BY listings DESC, product_type, weather_bucket LIMIT 10"""

TOP_SELLER_TIERS_SQL = """
SELECT weather_bucket, rank, feedback_score_tier, feedback_percentage_tier, listings, market_share_percent
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY weather_bucket
      ORDER BY market_share_percent DESC, feedback_score_tier, feedback_percentage_tier) AS INTEGER) AS rank
  FROM """ + _over(SELLER_PERFORMANCE_SQL) + """ q5
) WHERE rank <= 5"""

TOP_ZIPS_PER_BUCKET_SQL = """
SELECT weather_bucket, rank, zip_prefix, listings, avg_price, market_share_percent
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY weather_bucket ORDER BY listings DESC, zip_prefix) AS INTEGER) AS rank
  FROM """ + _over(ZIP_VARIATION_SQL) + """ q7
  WHERE zip_prefix IS NOT NULL AND zip_prefix <> ''
) WHERE rank <= 5"""
