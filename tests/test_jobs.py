"""Keyed maintenance, sinks, landing batches, the archive, the CSV store and streams."""

import datetime as dt
import os

import pytest
from builders import listings, weather
from pyspark.sql import functions as F

from skymart.functions.stats import consecutive_ids, exact_median, first_per_key
from skymart.operators import silver
from skymart.operators.maintenance import insert_if_absent, merge_by_key, upsert_columns, upsert_table, write_partitioned
from skymart.sources import  landing
from skymart.sources.export import export_results
from skymart.streaming.ingest import stream_silver_upsert


def rows(df, *cols):
    """Rows as tuples, sorted with NULLs first."""
    got = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(got, key=lambda r: tuple((v is not None, v) for v in r))


def test_merge_by_key_batch_wins_and_null_keys_match(spark):
    current = spark.createDataFrame([(1, None, "old"), (2, "x", "keep")], "k int, c string, v string")
    batch = spark.createDataFrame([(1, None, "new"), (3, "y", "add")], "k int, c string, v string")
    merged = merge_by_key(current, batch, ["k", "c"])
    assert rows(merged) == [(1, None, "new"), (2, "x", "keep"), (3, "y", "add")]


def test_ordered_merge_is_replay_safe(spark):
    current = spark.createDataFrame([(1, 5, "late")], "k int, t int, v string")
    batch = spark.createDataFrame([(1, 3, "early"), (2, 1, "new")], "k int, t int, v string")
    once = merge_by_key(current, batch, ["k"], [F.col("t")])
    twice = merge_by_key(once, batch, ["k"], [F.col("t")])
    assert rows(once) == rows(twice) == [(1, 5, "late"), (2, 1, "new")]


def test_upsert_columns_replaces_only_named_columns_even_with_null(spark):
    target = spark.createDataFrame(
        [("A", 1, 10.0, 1.0), ("B", 1, 20.0, 2.0), (None, 1, 30.0, 3.0)], "city string, d int, upd double, keep double"
    )
    batch = spark.createDataFrame(
        [("A", 1, None, 9.0), ("C", 1, 40.0, 4.0), (None, 1, 31.0, 9.0)], "city string, d int, upd double, keep double"
    )
    got = rows(upsert_columns(target, batch, ["city", "d"], ["upd"]))
    assert got == [(None, 1, 31.0, 3.0), ("A", 1, None, 1.0), ("B", 1, 20.0, 2.0), ("C", 1, 40.0, 4.0)]


def test_insert_if_absent_twice_adds_nothing(spark):
    target = spark.createDataFrame([(1, "t")], "k int, v string")
    batch = spark.createDataFrame([(1, "b"), (2, "b")], "k int, v string")
    once = insert_if_absent(target, batch, ["k"])
    assert rows(once) == [(1, "t"), (2, "b")]
    assert rows(insert_if_absent(once, batch, ["k"])) == rows(once)


def test_insert_if_absent_matches_null_keys(spark):
    target = spark.createDataFrame([(1, None, "t"), (2, "x", "t")], "k int, c string, v string")
    batch = spark.createDataFrame([(1, None, "b"), (None, "x", "b"), (2, "x", "b"), (3, "y", "b")], "k int, c string, v string")
    got = rows(insert_if_absent(target, batch, ["k", "c"]))
    assert got == [(None, "x", "b"), (1, None, "t"), (2, "x", "t"), (3, "y", "b")]


def test_insert_if_absent_joins_on_the_plain_key(spark, capsys):
    """Rows that are grouped by the key stay where they are for the join."""
    target = spark.range(5).withColumnRenamed("id", "k").groupBy("k").count()
    batch = spark.range(9).withColumnRenamed("id", "k").groupBy("k").count()
    capsys.readouterr()
    insert_if_absent(target, batch, ["k"]).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "LeftAnti" in line]
    assert any("coalesce" not in line for line in joins)


def test_first_per_key_takes_the_order_by_name(spark):
    seen = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 3, "y"), ("a", 2, 4, "z"), (None, 1, 1, "n")], "k string, t int, i int, v string")
    assert rows(first_per_key(seen, ["k"], ["t", "i"], largest=True)) == [(None, 1, 1, "n"), ("a", 2, 4, "z")]
    assert rows(first_per_key(seen, ["k"], ["t", F.col("i")])) == [(None, 1, 1, "n"), ("a", 1, 5, "x")]


def test_upsert_table_rewrites_only_touched_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    day1, day2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
    stored = spark.createDataFrame([(1, day1, "a"), (2, day2, "b")], "k int, d date, v string")
    write_partitioned(stored, path, "d")
    untouched = os.path.join(path, "d=2025-10-02")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    batch = spark.createDataFrame([(1, day1, "a2"), (3, day1, "c")], "k int, d date, v string")

    def merge(current, b):
        return merge_by_key(current, b, ["k"])

    upsert_table(spark, path, batch, "d", os.path.join(scratch, "s1"), merge)
    result = upsert_table(spark, path, batch, "d", os.path.join(scratch, "s2"), merge)
    assert rows(result, "k", "d", "v") == [(1, day1, "a2"), (2, day2, "b"), (3, day1, "c")]
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == before


def test_consecutive_ids_are_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = [r.n for r in consecutive_ids(df, ["v"], 100, "n").orderBy("v").collect()]
    assert got == list(range(101, 1101))


def test_global_and_grouped_exact_median(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vs in (("a", [1, 2, 3, 4]), ("b", [5, 5, 9])) for v in vs],
                               "g string, v double")
    assert rows(exact_median(df, ["g"], "v", "m")) == [("a", 2.5), ("b", 5.0)]
    assert exact_median(df, [], "v", "m").first().m == 4.0


def _export_rows(spark, day):
    return spark.createDataFrame(
        [(dt.datetime.combine(day, dt.time(h)), 3, 10.0 + h, 80.0, 50.0, 0.0, 0.0, 5.0, "Bayview", "02109", "021", 2)
         for h in range(3)],
        "time timestamp_ntz, weather_code int, temperature_2m double, relative_humidity_2m double, cloudcover double, "
        "rain double, sunshine_duration double, windspeed_10m double, city string, postal_code string, "
        "postal_prefix string, location_id bigint",
    )


def test_landing_batches_rerun_replaces_only_its_batch(spark, scratch):
    root = os.path.join(scratch, "landing")
    d1, d2 = dt.date(2025, 11, 18), dt.date(2025, 11, 19)
    landing.write_landing_batch(_export_rows(spark, d1).unionByName(_export_rows(spark, d2)), root, "v1")
    landing.write_landing_batch(_export_rows(spark, d2).limit(1), root, "v1")
    assert landing.read_landing_batch(spark, root, "v1", dt.date(2025, 11, 19)).count() == 3
    latest = landing.read_landing_batch(spark, root, "v1")
    assert latest.count() == 1 and latest.first().run_date == dt.date(2025, 11, 20)
    assert latest.first().postal_code == "02109"
    with pytest.raises(landing.LandingBatchError):
        landing.read_landing_batch(spark, root, "v1", dt.date(2025, 1, 1))


def test_export_continues_after_a_failing_query(spark, scratch):
    good = spark.createDataFrame([(1,)], "a int")
    manifest = export_results(spark, {"good": lambda: good, "bad": lambda: good.select("missing")}, scratch)
    got = {r.query_name: (r.status, r.row_count) for r in manifest.collect()}
    assert got == {"good": ("ok", 1), "bad": ("error", None)}


def test_weather_gaps_join_hours_without_a_usable_reading(spark):
    from skymart.plans.weather import weather_gaps

    def at(hour, **changes):
        return {"time": dt.datetime(2025, 10, 1) + dt.timedelta(hours=hour), **changes}

    observed = weather(spark, at(0), at(1, rain=None), at(22, temperature_2m=63.0), at(24, rain=-1.0), at(25), at(26, city="Elsewhere"))
    stations = spark.createDataFrame([("Bayview",), ("Hilltop",)], "city string")
    start = dt.datetime(2025, 10, 1)
    assert rows(weather_gaps(silver.clean_weather(observed), stations)) == [
        ("Bayview", start + dt.timedelta(hours=2), start + dt.timedelta(hours=24), 23),
        ("Bayview", start + dt.timedelta(hours=26), start + dt.timedelta(hours=26), 1),
        ("Hilltop", start, start + dt.timedelta(hours=26), 27),
    ]


def test_regional_report_weighs_sellers_by_listings_of_all_regions(spark, scratch):
    from skymart.operators import gold
    from skymart.plans.reports import regional_report

    fact = gold.fact_listings(silver.clean_listings(listings(
        spark, {"item_id": "a", "price": 10.0}, {"item_id": "b", "price": 20.0},
        {"item_id": "c", "item_location": "Elsewhere, TX 75001"},
    )))
    prefixes = spark.createDataFrame([("021", "MA"), ("021", "MA"), ("750", "TX")], "postal_prefix string, state_code string")
    report = {(r.question, r.measure): r for r in regional_report(spark, fact, prefixes, scratch).collect()}
    assert report["listing_impact", "listings"].value == 2 and report["listing_impact", "listings"].group_1 == "2025-10-01"
    assert report["seller_performance", "listings"].value == 2 * 3
    assert report["pricing_behavior", "price_stddev"].value == pytest.approx(50**0.5)
    assert report["shipping_choices", "avg_paid_shipping_cost"].value is None
    assert report["shipping_choices", "avg_paid_shipping_cost"].group_1 is None


def test_every_landed_row_has_one_outcome(spark):
    from skymart.operators.collection import reconcile_listings

    later = dt.datetime(2025, 10, 3)
    bronze = listings(
        spark, {"item_id": "a"}, {"item_id": "a", "loaded_at": later}, {"item_id": ""}, {"item_id": None, "price": 0.0},
        {"item_id": "b", "collection_timestamp": None}, {"item_id": "c", "price": -1.0}, {"item_id": "a ", "price": None},
    )
    assert rows(reconcile_listings(bronze)) == [
        (dt.date(2025, 10, 1), 6, 2, 1, 1, 1, 1, 0),
        (dt.date(2025, 10, 3), 1, 0, 0, 0, 0, 0, 1),
    ]


def test_streamed_silver_upsert_equals_batch_and_survives_replay(spark, scratch):
    source, table_path = os.path.join(scratch, "landing"), os.path.join(scratch, "silver")
    later = dt.datetime(2025, 10, 20)
    first = listings(spark, {"item_id": "a", "price": 1.0}, {"item_id": "b", "price": 2.0})
    second = listings(spark, {"item_id": "a", "price": 3.0, "loaded_at": later, "ingest_id": 10},
                      {"item_id": "c", "price": 4.0, "ingest_id": 11})
    order = [F.col("loaded_at"), -F.col("ingest_id")]
    # Late-loaded row arrives first; the older one arrives after it and must lose.
    second.write.mode("append").parquet(source)
    first.write.mode("append").parquet(source)

    def run(checkpoint):
        stream_silver_upsert(spark, source, first.schema, table_path, checkpoint, os.path.join(scratch, "stg"),
                             silver.clean_listings, silver.LISTING_KEY, order, "collection_date",
                             max_files_per_trigger=1).awaitTermination()

    run(os.path.join(scratch, "ckpt"))
    expected = rows(silver.clean_listings(first.unionByName(second)), "item_id", "price_cleaned", "ingest_id")
    assert rows(spark.read.parquet(table_path), "item_id", "price_cleaned", "ingest_id") == expected
    run(os.path.join(scratch, "ckpt-replay"))
    assert rows(spark.read.parquet(table_path), "item_id", "price_cleaned", "ingest_id") == expected


def test_second_surrogate_star_load_changes_no_counts(spark, sf001, scratch):
    from skymart.operators.warehouse import load_surrogate_star
    from skymart.plans.weather import daily_weather
    from skymart.session import table

    s_l = silver.clean_listings(table(spark, sf001, "listing_snapshots"))
    daily = daily_weather(silver.clean_weather(table(spark, sf001, "weather_observations")))
    keys = table(spark, sf001, "location_keys")
    first = {r.table_name: r.rows for r in load_surrogate_star(spark, scratch, keys, s_l, daily).collect()}
    second = {r.table_name: r.rows for r in load_surrogate_star(spark, scratch, keys, s_l, daily).collect()}
    assert first == second and set(first) == {"dim_location", "dim_calendar", "dim_weather", "fact_listings"}
    assert first["dim_calendar"] == 366


def test_members_keep_their_keys_when_the_warehouse_grows(spark, scratch):
    from skymart.operators.warehouse import load_located_warehouse, read_located_listings

    place = "{'postalCode': '021**', 'country': 'US'}"
    keys = spark.createDataFrame([(7, place, None, "021", "US")],
                                 "location_key bigint, location_name string, state_code string, zip_prefix string, country_code string")
    first = listings(spark, {"item_id": "b", "product_type": "rain poncho"})
    both = first.unionByName(listings(
        spark,
        {"item_id": "a", "product_type": "air cooler", "ingest_id": 2},  # sorts before the stored product
        {"item_id": "b", "price": 99.0, "ingest_id": 3},  # already stored, so its price stays
        {"item_id": "c", "condition": None, "ingest_id": 4},  # no condition to look up
        {"item_id": "d", "item_location": "Elsewhere, TX 75001", "price": 1.005, "ingest_id": 5},
    ))
    rain = spark.createDataFrame([("021", dt.date(2025, 10, 1), 3.5, 12.0)],
                                 "zip_prefix string, date date, rain_sum double, temperature_mean double")
    load_located_warehouse(spark, scratch, keys, silver.clean_listings(first))
    for _ in range(2):  # the second time changes nothing
        load_located_warehouse(spark, scratch, keys, silver.clean_listings(both), rain)
        got = {r.item_id: r for r in read_located_listings(spark, scratch).collect()}
        assert {i: (r.location_key, r.product_key, r.product_type, float(r.price), r.rain_sum) for i, r in got.items()} == {
            "a": (7, 2, "air cooler", 10.0, 3.5),
            "b": (7, 1, "rain poncho", 10.0, 3.5),
            "d": (8, 1, "rain poncho", 1.01, None),
        }
        assert read_located_listings(spark, scratch).count() == 3
