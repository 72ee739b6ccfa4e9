"""Building blocks against brute-force Python, and approximate variants against exact ones."""

import csv
import io
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymart import queries
from skymart.functions.stats import consecutive_ids, exact_median, first_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"]))
row = st.tuples(keys, st.integers(0, 3), st.integers(-5, 5), st.text(max_size=3))


def _null_first(r):
    return tuple((x is not None, x) for x in r)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_first_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, t int, o int, v string")
    picked = first_per_key(df, ["k", "t"], [F.col("o"), F.col("v")], largest=True)
    best = {}
    for k, t, o, v in data:
        cur = best.get((k, t))
        if cur is None or (o, v) > (cur[2], cur[3]):
            best[(k, t)] = (k, t, o, v)
    assert sorted((tuple(r) for r in picked.collect()), key=_null_first) == sorted(best.values(), key=_null_first)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-50, 50)), min_size=1, max_size=60))
def test_exact_median_matches_statistics(spark, data):
    df = spark.createDataFrame([(g, float(v)) for g, v in data], "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {g: statistics.median([float(v) for gg, v in data if gg == g]) for g in {g for g, _ in data}}
    assert got == pytest.approx(want)
    overall = exact_median(df, [], "v", "m").first().m
    assert overall == pytest.approx(statistics.median([float(v) for _, v in data]))


field = st.text(alphabet=st.sampled_from(list("ab ,\"'x1")), max_size=6)


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=200, unique=True), st.integers(0, 10**6))
def test_consecutive_ids_number_in_order(spark, values, start):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [(r.v, r.n) for r in consecutive_ids(df, ["v"], start, "n").collect()]
    assert sorted(got) == [(v, start + i + 1) for i, v in enumerate(sorted(values))]


def test_approximate_distinct_counts_stay_within_bounds(spark, sf01):
    exact = {(r.date, r.weather_bucket): r for r in queries.listing_impact(spark, sf01).collect()}
    approx = {(r.date, r.weather_bucket): r for r in queries.listing_impact_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.listings == e.listings and a.avg_price == pytest.approx(e.avg_price)
        if e.unique_items <= 100:
            assert a.unique_items == e.unique_items
        else:
            assert abs(a.unique_items - e.unique_items) <= 0.05 * e.unique_items


def test_approximate_median_is_a_price_near_the_middle_rank(spark, sf01):
    fact = queries.fact_listings(spark, sf01)
    from skymart.plans.questions import bucketed

    prices = {}
    for r in bucketed(fact).where(F.col("product_type") != "Unknown").select("product_type", "weather_bucket", "price").collect():
        prices.setdefault((r.product_type, r.weather_bucket), []).append(r.price)
    for r in queries.pricing_behavior_approx(spark, sf01).collect():
        group = sorted(prices[(r.product_type, r.weather_bucket)])
        n = len(group)
        ranks = [i + 1 for i, p in enumerate(group) if p == r.median_price]
        assert ranks, "the approximate median is one of the group's prices"
        middle, slack = (n + 1) / 2, max(1, 0.01 * n)
        assert any(abs(rank - middle) <= slack for rank in ranks)
