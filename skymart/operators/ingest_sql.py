"""Reference SQL (DuckDB dialect) for payload extraction, search scope and unseen items."""

PAYLOADS_CTE = """
payloads AS (
  SELECT page_id, search_term, search_city, fetched_at, landed_at, page_offset, i - 1 AS item_pos,
    item_summaries[i] AS item
  FROM (SELECT *, generate_subscripts(item_summaries, 1) AS i FROM search_pages)
)"""

EXTRACT_LISTINGS_CTE = PAYLOADS_CTE + """,
scoped AS (
  SELECT p.*, t.weather_category
  FROM payloads p JOIN search_terms t ON t.search_term = p.search_term
  WHERE TRY_CAST(p.item['price']['value'] AS DOUBLE) IS NOT NULL
    AND contains(lower(p.item['title']), lower(p.search_term))
    AND substr(p.item['itemLocation']['postalCode'], 1, 3) IN
        (SELECT postal_prefix FROM postal_prefixes WHERE in_scope)
),
shipped AS (
  SELECT *,
    item['shippingOptions'] IS NULL OR len(item['shippingOptions']) = 0 AS no_option,
    TRY_CAST(item['shippingOptions'][1]['shippingCost']['value'] AS DOUBLE) AS first_cost
  FROM scoped
),
extracted AS (
  SELECT page_id, item_pos, fetched_at AS collection_timestamp, 'EDT' AS timezone, weather_category,
    search_term AS product_type, TRY_CAST(item['price']['value'] AS DOUBLE) AS price,
    coalesce(item['price']['currency'], 'USD') AS currency,
    coalesce(TRY_CAST(item['seller']['feedbackPercentage'] AS DOUBLE), 0.0) AS seller_feedback_percentage,
    coalesce(TRY_CAST(item['seller']['feedbackScore'] AS INTEGER), 0) AS seller_feedback_score,
    '{''postalCode'': ''' || item['itemLocation']['postalCode'] || ''', ''country'': ''' || item['itemLocation']['country']
      || '''}' AS item_location,
    coalesce(item['seller']['location'], 'Unknown') AS seller_location,
    CASE WHEN no_option THEN 0.0 ELSE coalesce(first_cost, 0.0) END AS shipping_cost,
    CASE WHEN no_option THEN 0 WHEN first_cost IS NULL THEN 1 WHEN first_cost = 0 THEN 1 ELSE 0 END AS free_shipping,
    coalesce(item['condition'], '') AS condition,
    coalesce(array_to_string(item['buyingOptions'], ','), '') AS buying_options,
    CAST(length(item['title']) AS INTEGER) AS title_length,
    item['itemId'] AS item_id, 'MKT_US' AS marketplace_id
  FROM shipped
)"""

EXTRACT_LISTINGS_SQL = "WITH" + EXTRACT_LISTINGS_CTE + "\nSELECT * FROM extracted"

FILTER_SEARCH_SCOPE_SQL = "WITH" + PAYLOADS_CTE + """
SELECT page_id, item_pos, item['itemId'] AS item_id FROM payloads
WHERE coalesce(list_contains(item['buyingOptions'], 'FIXED_PRICE'), false)
  AND coalesce(list_contains(item['categoryIds'], '11450'), false)"""

NEW_ITEMS_SQL = "WITH" + PAYLOADS_CTE + """,
batch AS (
  SELECT item['itemId'] AS item_id, page_id, item_pos, fetched_at FROM payloads
  WHERE item['itemId'] IS NOT NULL AND item['itemId'] <> ''
),
fresh AS (
  SELECT * FROM batch WHERE item_id NOT IN
    (SELECT trim(item_id, ' ') FROM listing_snapshots WHERE item_id IS NOT NULL)
)
SELECT item_id, page_id, item_pos, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY fetched_at, page_id, item_pos) AS rn FROM fresh
) WHERE rn = 1"""
