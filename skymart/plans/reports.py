"""Report tables built from the business-question results: summaries and top-k lists.

Top-k per bucket uses ``row_number`` filtered to k, which Spark plans as a
per-partition group limit before the shuffle; a global top-k is an ordered
``limit`` (TakeOrderedAndProject), never a single-partition window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.plans import questions

BUCKET = "weather_bucket"


def bucket_summary(q1: DataFrame) -> DataFrame:
    """Listings and mean price per bucket over all dates, plus a grand-total row
    whose bucket is NULL. The mean is weighted by each date's listings."""
    return q1.rollup(BUCKET).agg(
        F.sum("listings").cast("bigint").alias("listings"),
        (F.sum(F.col("avg_price") * F.col("listings")) / F.sum("listings")).alias("avg_price"),
    )


def _top_per_bucket(df: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy(BUCKET).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_bucket(q4: DataFrame, k: int = 5) -> DataFrame:
    """Top products by listings in each bucket with their share of the bucket."""
    ranked = _top_per_bucket(q4, [F.desc("listings"), F.asc("product_type")], k)
    return ranked.select(
        BUCKET,
        "rank",
        "product_type",
        F.replace(F.col("product_type"), F.lit("_"), F.lit(" ")).alias("product_name"),
        "listings",
        F.col("percentage_of_weather_bucket").alias("share_percent"),
    )


def top_priced_groups(q2: DataFrame, k: int = 10) -> DataFrame:
    """The k pricing groups with the most listings, ranked 1 to k."""
    order = [F.desc("listings"), F.asc("product_type"), F.asc(BUCKET)]
    top = q2.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *q2.columns)


def top_seller_tiers(q5: DataFrame, k: int = 5) -> DataFrame:
    """Top seller tier pairs per bucket by market share."""
    order = [F.desc("market_share_percent"), F.asc("feedback_score_tier"), F.asc("feedback_percentage_tier")]
    ranked = _top_per_bucket(q5, order, k)
    return ranked.select(
        BUCKET, "rank", "feedback_score_tier", "feedback_percentage_tier", "listings", "market_share_percent"
    )


def top_zips_per_bucket(q7: DataFrame, k: int = 5) -> DataFrame:
    """Top non-empty ZIP prefixes per bucket by listings."""
    rows = q7.where(F.col("zip_prefix").isNotNull() & (F.col("zip_prefix") != ""))
    ranked = _top_per_bucket(rows, [F.desc("listings"), F.asc("zip_prefix")], k)
    return ranked.select(BUCKET, "rank", "zip_prefix", "listings", "avg_price", "market_share_percent")


def sort_result(df: DataFrame, order) -> DataFrame:
    """Multi-key sort with mixed directions; descending keys put NULLs last.

    ``order`` is a list of ``(column, ascending)`` pairs.
    """
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    return df.orderBy(*cols)


def regional_report(
    spark: SparkSession, fact: DataFrame, postal_prefixes: DataFrame, root: str, states=R.EAST_COAST_STATES
) -> DataFrame:
    """The first six questions over the listings of a region, as one table of measures.

    Each question's result is written to its own folder under ``root``. The returned
    table has a row per result row and measure: question, weather_bucket, the other
    key columns as text (group_1, group_2), measure and value. Totals behind shares
    are regional, deviations are sample ones, and a seller pair's weight counts the
    listings of all regions. ``fact`` is read once per question, so pass a stored one.
    """
    region = questions.in_region(fact, postal_prefixes, states)
    # question: its result and its key columns beside the bucket.
    answers = {
        "listing_impact": (questions.listing_impact(region), ["date"]),
        "pricing_behavior": (questions.pricing_behavior(region, sample=True), ["product_type"]),
        "shipping_choices": (questions.shipping_choices(region), []),
        "category_demand": (questions.category_demand(region), ["product_type"]),
        "seller_performance": (
            questions.seller_performance(region, whole=fact), ["feedback_score_tier", "feedback_percentage_tier"],
        ),
        "listing_quality": (questions.listing_quality(region, sample=True), ["option_complexity"]),
    }
    report = None
    for name, (answer, groups) in answers.items():
        path = os.path.join(root, name)
        answer.write.mode("overwrite").parquet(path)
        measures = [c for c in answer.columns if c not in groups and c != questions.BUCKET]
        texts = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")] * (2 - len(groups))
        rows = spark.read.parquet(path).select(
            F.lit(name).alias("question"),
            questions.BUCKET,
            *[t.alias(f"group_{i}") for i, t in enumerate(texts, 1)],
            *[F.col(c).cast("double").alias(c) for c in measures],
        )
        keys = ["question", questions.BUCKET, "group_1", "group_2"]
        long = rows.unpivot(keys, measures, "measure", "value")
        report = long if report is None else report.unionByName(long)
    return report
