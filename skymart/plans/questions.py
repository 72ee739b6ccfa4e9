"""The seven business questions over the listing fact, with their dialect variants.

Every question starts from the gold listing fact, drops rows whose cleaned
category is empty and labels the searched category with its weather bucket.
All aggregation is hash aggregation with map-side partial results; windows run
only on already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.functions.stats import cross_group_variability, exact_median, share_of_total
from skymart.operators.gold import location_parts

BUCKET = "weather_bucket"

# Relative standard error of the HLL sketch behind approximate distinct counts:
# lgK = 14 gives about 0.8%, and small groups are counted exactly in list mode.
HLL_LG_K = 14


def bucketed(fact: DataFrame) -> DataFrame:
    """Fact rows with a non-empty category, labelled with their weather bucket."""
    return fact.where(F.col("weather_category") != "").withColumn(
        BUCKET, R.category_bucket("weather_category")
    )


def _known_products(rows: DataFrame, dim_product: DataFrame | None) -> DataFrame:
    """Keep rows whose product is a member of the product dimension.

    The dimension holds every cleaned product except 'Unknown', and the fact is
    a subset of silver, so without an explicit dimension the semi-join reduces
    to dropping 'Unknown'.
    """
    if dim_product is None:
        return rows.where(F.col("product_type") != "Unknown")
    return rows.join(dim_product.select("product_type"), "product_type", "left_semi")


def listing_impact(fact: DataFrame, approx: bool = False) -> DataFrame:
    """Q1: listings, distinct items and mean price per date and weather bucket.

    With ``approx`` the distinct count comes from a mergeable HLL sketch.
    """
    rows = bucketed(fact)
    if approx:
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg("item_id", HLL_LG_K))
    else:
        distinct = F.count_distinct("item_id")
    return rows.groupBy(F.col("date_key").alias("date"), BUCKET).agg(
        F.count(F.lit(1)).alias("listings"),
        distinct.cast("bigint").alias("unique_items"),
        F.avg("price").alias("avg_price"),
    )


def in_region(fact: DataFrame, postal_prefixes: DataFrame, states=R.EAST_COAST_STATES) -> DataFrame:
    """Fact rows whose ZIP prefix lies in one of the given states.

    The prefix comes from the location dimension's rule; the state from the
    prefix lookup (repeated lookup rows count once). Rows without a prefix or
    lookup match are dropped.
    """
    in_states = (
        postal_prefixes.where(F.col("state_code").isin(list(states)))
        .select(F.col("postal_prefix").alias("zip_prefix"))
        .distinct()
    )
    located = location_parts(fact).where(F.col("zip_prefix").isNotNull())
    kept = located.join(in_states, "zip_prefix", "left_semi")
    return kept.select(*fact.columns)


def listing_impact_east_coast(fact: DataFrame, postal_prefixes: DataFrame) -> DataFrame:
    """Q1 over listings in the East Coast states."""
    return listing_impact(in_region(fact, postal_prefixes))


def pricing_behavior(
    fact: DataFrame, dim_product: DataFrame | None = None, approx: bool = False, sample: bool = False
) -> DataFrame:
    """Q2: price level and spread per product and weather bucket.

    The median is exact by default (mean of the two middle prices); with
    ``approx`` it is a price whose rank is within 1/10000 of the middle. With
    ``sample`` the deviation is the sample one, NULL for a single row.
    """
    rows = _known_products(bucketed(fact), dim_product)
    keys = ["product_type", BUCKET]
    measures = [
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("listings"),
        (F.stddev_samp if sample else F.stddev_pop)("price").alias("price_stddev"),
    ]
    if approx:
        return rows.groupBy(*keys).agg(
            *measures, F.percentile_approx("price", 0.5, 10000).alias("median_price")
        )
    stats = rows.groupBy(*keys).agg(*measures)
    median = exact_median(rows, keys, "price", "median_price")
    return stats.join(median, keys, "left").select(
        *keys, "avg_price", "min_price", "max_price", "listings", "price_stddev", "median_price"
    )


def shipping_choices(fact: DataFrame) -> DataFrame:
    """Q3: free versus paid shipping per bucket; paid cost statistics use paid rows only."""
    rows = bucketed(fact)
    free = F.col("free_shipping")
    paid_cost = F.when(~free, F.col("shipping_cost"))
    return rows.groupBy(BUCKET).agg(
        (F.count_if(free) / F.count(F.lit(1))).alias("free_shipping_rate"),
        F.count_if(free).alias("free_shipping_count"),
        F.count_if(~free).alias("paid_shipping_count"),
        F.avg(paid_cost).alias("avg_paid_shipping_cost"),
        F.min(paid_cost).alias("min_shipping_cost"),
        F.max(paid_cost).alias("max_shipping_cost"),
        F.count(F.lit(1)).alias("total_listings"),
    )


def category_demand(fact: DataFrame, dim_product: DataFrame | None = None) -> DataFrame:
    """Q4: each product's share of its bucket and each bucket's share of its product."""
    rows = _known_products(bucketed(fact), dim_product)
    groups = rows.groupBy("product_type", BUCKET).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return groups.select(
        "product_type",
        BUCKET,
        "listings",
        share_of_total("listings", [BUCKET]).alias("percentage_of_weather_bucket"),
        share_of_total("listings", ["product_type"]).alias("percentage_of_product_type"),
        "avg_price",
        "min_price",
        "max_price",
    )


def seller_performance(fact: DataFrame, weighted: bool = True, whole: DataFrame | None = None) -> DataFrame:
    """Q5: listings, items, price and bucket share per seller score and percentage tier.

    The weighted form reproduces a self-join of the fact on (score, percentage)
    without DISTINCT: every row counts ``m`` times, where ``m`` is the number of
    fact rows (before the category filter) sharing its pair. Instead of
    materialising that join, rows are aggregated per (pair, bucket) first and
    the weight is applied to the aggregates, so the work stays linear in the
    fact however many rows share a pair. ``weighted=False`` gives true counts.
    When ``fact`` is a part of all listings, ``whole`` are the rows that ``m`` counts.
    """
    score, pct = "seller_feedback_score", "seller_feedback_percentage"
    tiers = [
        R.score_tier(score).alias("feedback_score_tier"),
        R.percentage_tier(pct).alias("feedback_percentage_tier"),
    ]
    keys = ["feedback_score_tier", "feedback_percentage_tier", BUCKET]
    rows = bucketed(fact)
    distinct_items = rows.groupBy(*tiers, BUCKET).agg(F.count_distinct("item_id").alias("unique_sellers"))
    if weighted:
        in_scope = F.col("weather_category") != ""
        per_pair = fact.groupBy(score, pct, in_scope.alias("in_scope"), R.category_bucket().alias(BUCKET)).agg(
            F.count(F.lit(1)).alias("n"), F.sum("price").alias("s")
        )
        if whole is None:
            weights = per_pair.groupBy(score, pct).agg(F.sum("n").alias("m"))
        else:
            weights = whole.groupBy(score, pct).agg(F.count(F.lit(1)).alias("m"))
        weighted_rows = per_pair.where("in_scope").join(weights, [score, pct])
        totals = weighted_rows.groupBy(*tiers, BUCKET).agg(
            F.sum(F.col("n") * F.col("m")).alias("listings"),
            (F.sum(F.col("s") * F.col("m")) / F.sum(F.col("n") * F.col("m"))).alias("avg_price"),
        )
    else:
        totals = rows.groupBy(*tiers, BUCKET).agg(
            F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
        )
    joined = totals.join(distinct_items, keys)
    return joined.select(
        *keys,
        F.col("listings").cast("bigint").alias("listings"),
        "unique_sellers",
        "avg_price",
        share_of_total("listings", [BUCKET]).alias("market_share_percent"),
    )


def seller_performance_by_state(fact: DataFrame, postal_prefixes: DataFrame) -> DataFrame:
    """Listings, items, price, feedback and share per state, seller tiers and bucket.

    The state is the one the prefix lookup names (repeated lookup rows count once);
    listings without a known state are left out. Each listing counts once.
    """
    states = postal_prefixes.where(F.col("state_code").isNotNull()).select(
        F.col("postal_prefix").alias("zip_prefix"), "state_code"
    )
    rows = location_parts(bucketed(fact)).drop("state_code").join(states.distinct(), "zip_prefix")
    keys = ["state_code", "feedback_score_tier", "feedback_percentage_tier", BUCKET]
    tiered = rows.withColumns(
        {
            "feedback_score_tier": R.score_tier("seller_feedback_score"),
            "feedback_percentage_tier": R.percentage_tier("seller_feedback_percentage"),
        }
    )
    groups = tiered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("item_id").alias("unique_items"),
        F.avg("price").alias("avg_price"),
        F.avg("seller_feedback_score").alias("avg_feedback_score"),
    )
    return groups.withColumn("market_share_percent", share_of_total("listings", ["state_code", BUCKET]))


def listing_quality(fact: DataFrame, sample: bool = False) -> DataFrame:
    """Q6: title length statistics and a quality score per bucket and option complexity.

    With ``sample`` the deviation is the sample one, NULL for a single row."""
    rows = bucketed(fact).where(F.col("buying_option").isNotNull() & (F.col("buying_option") != ""))
    groups = rows.groupBy(BUCKET, R.option_complexity("buying_option").alias("option_complexity")).agg(
        F.avg("title_length").alias("avg_title_length"),
        F.min("title_length").alias("min_title_length"),
        F.max("title_length").alias("max_title_length"),
        (F.stddev_samp if sample else F.stddev_pop)("title_length").alias("title_length_stddev"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("item_id").alias("unique_items"),
    )
    return groups.withColumn("quality_score", F.col("avg_title_length") * F.col("listings") / 1000.0)


def _zip_groups(rows: DataFrame, sample: bool) -> DataFrame:
    """Per (zip_prefix, bucket) price statistics, groups under two rows dropped,
    then variability across the prefix's buckets and share within the bucket."""
    std = F.stddev_samp if sample else F.stddev_pop
    groups = (
        rows.groupBy("zip_prefix", BUCKET)
        .agg(
            F.avg("price").alias("avg_price"),
            F.count(F.lit(1)).alias("listings"),
            std("price").alias("price_stddev"),
        )
        .where(F.col("listings") >= 2)
    )
    return groups.select(
        "zip_prefix",
        BUCKET,
        "avg_price",
        "listings",
        "price_stddev",
        F.try_divide(F.col("price_stddev"), F.col("avg_price")).alias("price_variation_coefficient"),
        cross_group_variability("avg_price", ["zip_prefix"], sample=sample).alias("cross_weather_price_variability"),
        share_of_total("listings", [BUCKET]).alias("market_share_percent"),
    )


def zip_variation(fact: DataFrame) -> DataFrame:
    """Q7: price level and variation per ZIP prefix and bucket.

    Rows keep a NULL prefix only when the location text mentions a postal code,
    and that NULL prefix is a group of its own.
    """
    rows = location_parts(bucketed(fact)).where(
        F.col("zip_prefix").isNotNull() | F.col("location_name").contains("postalCode")
    )
    return _zip_groups(rows, sample=False)


def zip_variation_known_prefixes(fact: DataFrame) -> DataFrame:
    """Q7 variant: the prefix is the first known ``NNN**`` pattern in the text, else
    'Unknown', and both standard deviations are sample ones."""
    rows = bucketed(fact).withColumn("zip_prefix", R.known_zip_prefix("location_name"))
    return _zip_groups(rows, sample=True)


def guarded_group_stats(fact: DataFrame, keys=("product_type", BUCKET), min_rows: int = 5) -> DataFrame:
    """Robust group statistics: positive values only, safe defaults for tiny groups.

    A one-price group has stddev 0, a group with no paid shipping has paid mean
    0, and groups under ``min_rows`` listings are dropped.
    """
    rows = bucketed(fact)
    price = F.when(F.col("price") > 0, F.col("price"))
    title = F.when(F.col("title_length") > 0, F.col("title_length"))
    ship = F.when(F.col("shipping_cost") > 0, F.col("shipping_cost"))
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(price).alias("avg_price"),
        F.count(price).alias("__priced"),
        F.stddev_samp(price).alias("__std"),
        F.avg(title).alias("avg_title_length"),
        F.avg(ship).alias("__ship"),
        F.count(title).alias("__titled"),
    )
    return groups.where(F.col("listings") >= min_rows).select(
        *keys,
        "listings",
        "avg_price",
        F.when(F.col("__priced") == 1, F.lit(0.0)).otherwise(F.col("__std")).alias("price_stddev"),
        "avg_title_length",
        F.coalesce(F.col("__ship"), F.lit(0.0)).alias("avg_paid_shipping"),
        (F.lit(100.0) * F.col("__titled") / F.col("listings")).alias("title_completeness"),
    )
