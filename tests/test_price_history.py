"""The price history of items against plain loops, and under late, corrected and lost sightings."""

import datetime as dt
import itertools
import os
import random

import pytest
from py4j.protocol import Py4JJavaError

from skymart.operators.maintenance import table_exists, upsert_table, write_partitioned
from skymart.operators.price_history import update_price_history

SCHEMA = "item_id string, date_key date, collection_timestamp timestamp_ntz, price double, currency_code string"
START = dt.datetime(2025, 10, 1)


def sighting(item, hour, price, currency="USD"):
    at = START + dt.timedelta(hours=hour)
    return item, at.date(), at, price, currency


def periods(rows):
    out = []
    for item, seen in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        runs = [(key, list(run)) for key, run in itertools.groupby(seen, key=lambda r: r[3:])]
        for k, ((price, currency), run) in enumerate(runs):
            after = runs[k + 1][1][0][2] if k + 1 < len(runs) else None
            before = runs[k - 1][0] if k else (None, None)
            change = price - before[0] if before[1] == currency else None
            out.append((item, run[0][2], after, price, currency, len(run), change))
    return sorted(out, key=str)


def test_stored_history_follows_every_change(spark, scratch):
    """Invented prices; each load adds, corrects and removes sightings of some days."""
    rng = random.Random(4)
    rows = {(i, h): sighting(f"i{i}", h, rng.choice([5.0, 6.0]), rng.choice(["USD", "USD", "EUR"])) for i in range(9) for h in rng.sample(range(200), 40)}
    for load in range(3):
        fact = spark.createDataFrame(list(rows.values()), SCHEMA)
        dates = None if load == 0 else changed
        found = update_price_history(spark, fact, scratch + "/history", f"{scratch}/staging{load}", dates)
        assert sorted((tuple(r) for r in found.collect()), key=str) == periods(rows.values())
        day, item = rng.randrange(8), rng.randrange(9)
        changed = {START.date() + dt.timedelta(days=day), START.date() + dt.timedelta(days=20)}
        for i, h in [k for k in rows if k[1] // 24 == day]:
            del rows[i, h]
        rows = {k: r for k, r in rows.items() if k[0] != item or k[1] // 24 == day or load} | {(3, 490): sighting("i3", 490, 7.0)}
        if load == 0:  # one item is gone for good, so every day has changed
            changed |= {START.date() + dt.timedelta(days=d) for d in range(9)}


def test_a_table_that_cannot_be_read_is_not_taken_for_a_new_one(spark, scratch):
    path = scratch + "/table"
    assert not table_exists(spark, path)
    write_partitioned(spark.createDataFrame([(1, "a")], "n int, part string").limit(0), path, "part")
    assert not table_exists(spark, path)
    write_partitioned(spark.createDataFrame([(1, "a")], "n int, part string"), path, "part")
    with open(path + "/part=a/broken.parquet", "w") as file:
        file.write("not a table")
    assert table_exists(spark, path)
    batch = spark.createDataFrame([(2, "a")], "n int, part string")
    with pytest.raises(Py4JJavaError):
        upsert_table(spark, path, batch, "part", scratch + "/staging", lambda stored, new: stored.union(new)).collect()
    assert os.path.exists(path + "/part=a/broken.parquet")


def test_nothing_seen_no_history(spark, scratch):
    fact = spark.createDataFrame([sighting("i", 1, 5.0)], SCHEMA)
    assert update_price_history(spark, fact, scratch + "/history", scratch + "/staging").count() == 1
    assert update_price_history(spark, fact.limit(0), scratch + "/history", scratch + "/staging2").count() == 0


def test_partition_values_that_look_like_numbers_keep_their_rows(spark, scratch):
    path, schema = scratch + "/table", "n int, part string"
    for n in (1, 2):
        batch = spark.createDataFrame([(n, "007"), (n, "x")], schema)
        upsert_table(spark, path, batch, "part", scratch + "/staging", lambda stored, new: stored.select("n", "part").union(new))
    assert sorted(r[0] for r in spark.read.schema(schema).parquet(path).where("part = '007'").collect()) == [1, 2]
