"""Laws the results must obey over the snapshot tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skymart import queries
from skymart.functions import rules as R
from skymart.operators import gold, silver
from skymart.plans import jobs
from skymart.plans import questions as Q
from skymart.session import table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def _sums(df, by, col):
    grouped = df.groupBy(by) if by else df.groupBy()
    return [r.s for r in grouped.agg(F.sum(col).alias("s")).collect()]


@pytest.mark.parametrize(
    "name,by,col",
    [
        ("category_demand", "weather_bucket", "percentage_of_weather_bucket"),
        ("category_demand", "product_type", "percentage_of_product_type"),
        ("seller_performance", "weather_bucket", "market_share_percent"),
        ("zip_variation", "weather_bucket", "market_share_percent"),
        ("measured_bucket_distribution", None, "percentage"),
    ],
)
def test_shares_sum_to_one_hundred(spark, sf01, name, by, col):
    for s in _sums(getattr(queries, name)(spark, sf01), by, col):
        assert s == pytest.approx(100.0)


def test_free_plus_paid_is_total(spark, sf01):
    for r in queries.shipping_choices(spark, sf01).collect():
        assert r.free_shipping_count + r.paid_shipping_count == r.total_listings
        assert 0.0 <= r.free_shipping_rate <= 1.0


def test_weighted_sellers_equal_a_literal_self_join(spark, sf001):
    fact = queries.fact_listings(spark, sf001)
    pair = ["seller_feedback_score", "seller_feedback_percentage"]
    partners = fact.select(*pair)
    literal = (
        Q.bucketed(fact).join(partners, pair)
        .groupBy(R.score_tier().alias("feedback_score_tier"), R.percentage_tier().alias("feedback_percentage_tier"),
                 "weather_bucket")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))
    )
    want = {(r[0], r[1], r[2]): (r.listings, r.avg_price) for r in literal.collect()}
    got = {(r[0], r[1], r[2]): (r.listings, r.avg_price) for r in Q.seller_performance(fact).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_unweighted_sellers_count_each_listing_once(spark, sf01):
    total = queries.seller_performance_unweighted(spark, sf01).agg(F.sum("listings")).first()[0]
    fact = queries.fact_listings(spark, sf01)
    assert total == fact.where(F.col("weather_category") != "").count()


def test_bucket_summary_total_row_sums_the_buckets(spark, sf01):
    rows = queries.bucket_summary(spark, sf01).collect()
    total = [r for r in rows if r.weather_bucket is None][0]
    assert total.listings == sum(r.listings for r in rows if r.weather_bucket is not None)


def test_rebuilding_gold_twice_gives_the_same_tables(spark, sf001, scratch):
    s_l = silver.clean_listings(table(spark, sf001, "listing_snapshots"))
    s_w = silver.clean_weather(table(spark, sf001, "weather_observations"))
    root = os.path.join(scratch, "gold")
    first = {r.table_name: r.row_count for r in jobs.rebuild_gold(spark, s_l, s_w, root).collect()}
    fact_once = _sorted(spark.read.parquet(os.path.join(root, "fact_listings")).collect())
    second = {r.table_name: r.row_count for r in jobs.rebuild_gold(spark, s_l, s_w, root).collect()}
    assert first == second and len(first) == 12
    assert _sorted(spark.read.parquet(os.path.join(root, "fact_listings")).collect()) == fact_once
