"""Refreshes that replace only what a load touches, and branches that fail apart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skymart.operators import gold, silver
from skymart.operators.maintenance import write_partitioned
from skymart.plans import jobs
from skymart.plans.forecast import forecast_demand
from skymart.session import table

LOADED = dt.datetime(2025, 12, 31)


def contents(df):
    return sorted(map(str, (r.asDict() for r in df.collect())))


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs}


def test_gold_follows_the_touched_days_alone(spark, sf001, scratch):
    silver_path, root = scratch + "/silver", scratch + "/gold"
    rows = silver.clean_listings(table(spark, sf001, "listing_snapshots")).cache()
    write_partitioned(rows, silver_path, "collection_date")
    jobs.refresh_listing_gold(spark, silver_path, root, [])
    before = files(root + "/fact_listings")
    # One day loses all prices and gets a product of its own, another loses its rarest members.
    days = [dt.date(2025, 10, 3), dt.date(2025, 10, 4)]
    first = F.col("collection_date") == F.lit(days[0])
    changed = rows.where(F.col("collection_date").isin(days)).withColumns(
        {"price_cleaned": F.when(~first, F.col("price_cleaned")), "product_type_cleaned": F.when(first, "kite").otherwise("lamp")}
    )
    write_partitioned(changed, silver_path, "collection_date")
    jobs.refresh_listing_gold(spark, silver_path, root, days)
    current = spark.read.parquet(silver_path).select(*silver.SILVER_LISTING_COLUMNS)
    assert contents(jobs.read_fact_listings(spark, root)) == contents(gold.fact_listings(current))
    for name in gold.LISTING_MEMBERS:
        assert contents(spark.read.parquet(f"{root}/{name}")) == contents(gold.GOLD_DIMENSIONS[name][1](current))
    after = files(root + "/fact_listings")
    moved = {p for p in before.keys() ^ after.keys() | {p for p in before.keys() & after.keys() if before[p] != after[p]} if "date_key=" in p}
    assert moved and all(any(f"date_key={d}" in p for d in days) for p in moved)


@pytest.mark.parametrize("later", [0, 50])
def test_forecast_learns_from_the_past_alone(spark, later):
    """Invented counts: umbrellas sell on wet days, lamps always, and later sales change nothing."""
    first, start = dt.date(2025, 9, 1), dt.date(2025, 10, 11)
    days = [first + dt.timedelta(days=k) for k in range(44)]
    sold = [("umbrella", d, 12 if k % 4 == 0 else 2) for k, d in enumerate(days)] + [("lamp", d, 5) for d in days]
    sold = [(p, d, n + (later if d >= start else 0)) for p, d, n in sold] + [("Unknown", first, 3), ("kite", start, 4)]
    fact = spark.createDataFrame([(p, d) for p, d, n in sold for _ in range(n)], "product_type string, date_key date")
    hours = [(dt.datetime.combine(d, dt.time(h)), 10.0 + h, 1.0 if k % 4 == 0 else 0.0) for k, d in enumerate(days) if k != 42 for h in (1, 2)]
    weather = spark.createDataFrame(hours, "time timestamp_ntz, temperature_2m double, rain double")
    found = {(r["product_type"], r["date"]): r for r in forecast_demand(fact, weather, first, start, 4).collect()}
    assert {p for p, _ in found} == {"umbrella", "lamp"} and len(found) == 8
    # The slope is half of the true one: 4.5 + 7.5 / 2 on wet days.
    expected = {40: 4.5 + 3.75, 41: 4.5 - 1.25, 42: 4.5, 43: 4.5 - 1.25}
    for k, value in expected.items():
        assert found["umbrella", days[k]]["forecast"] == pytest.approx(value)
        assert found["lamp", days[k]]["forecast"] == pytest.approx(5) and found["lamp", days[k]]["listings"] == 5 + later
