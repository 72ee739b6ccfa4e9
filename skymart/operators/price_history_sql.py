"""Reference SQL for the price history of items."""

from skymart.operators.silver_sql import FACT_LISTINGS_CTE

ITEM_PRICE_HISTORY_SQL = "WITH" + FACT_LISTINGS_CTE + """, marked AS (
  SELECT *, CASE WHEN lag(collection_timestamp) OVER w IS NOT NULL AND lag(price) OVER w = price
                  AND lag(currency_code) OVER w IS NOT DISTINCT FROM currency_code THEN 0 ELSE 1 END AS begins
  FROM fact_listings WINDOW w AS (PARTITION BY item_id ORDER BY collection_timestamp)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY item_id ORDER BY collection_timestamp) AS run FROM marked
), periods AS (
  SELECT item_id, run, min(collection_timestamp) AS valid_from, any_value(price) AS price,
    any_value(currency_code) AS currency_code, count(*) AS sightings
  FROM runs GROUP BY item_id, run
)
SELECT item_id, valid_from, lead(valid_from) OVER w AS valid_to, price, currency_code, sightings,
  CASE WHEN lag(currency_code) OVER w = currency_code THEN price - lag(price) OVER w END AS price_change
FROM periods WINDOW w AS (PARTITION BY item_id ORDER BY valid_from)"""
