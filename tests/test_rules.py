"""Edge cases of the cleaning, labelling and aggregation rules on hand-built rows."""

import datetime as dt

import pytest
from builders import listings, weather
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.operators import gold, quality, silver
from skymart.operators.profiling import readiness_score
from skymart.plans import questions as Q
from skymart.plans.weather import measured_weather_bucket


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_text_cleaning_defaults_and_spaces(spark):
    bronze = listings(
        spark,
        {"item_id": "a", "product_type": None},
        {"item_id": "b", "product_type": ""},
        {"item_id": "c", "product_type": "   "},
        {"item_id": "d", "product_type": "  Rain Poncho "},
    )
    got = {r.item_id: r.product_type_cleaned for r in silver.clean_listings(bronze).collect()}
    assert got == {"a": "Unknown", "b": "Unknown", "c": "", "d": "Rain Poncho"}


def test_price_rules_between_silver_and_fact(spark):
    bronze = listings(spark, {"item_id": "null", "price": None}, {"item_id": "zero", "price": 0.0},
                      {"item_id": "neg", "price": -1.0}, {"item_id": "ok", "price": 5.0})
    s = silver.clean_listings(bronze)
    assert sorted(_values(s, "item_id")) == ["null", "ok"]
    assert _values(gold.fact_listings(s), "item_id") == ["ok"]


def test_percentage_clamp_and_numeric_defaults(spark):
    bronze = listings(
        spark,
        {"item_id": "a", "seller_feedback_percentage": None, "seller_feedback_score": -1, "shipping_cost": -5.0},
        {"item_id": "b", "seller_feedback_percentage": -3.0, "title_length": None},
        {"item_id": "c", "seller_feedback_percentage": 104.0},
    )
    rows = {r.item_id: r for r in silver.clean_listings(bronze).collect()}
    assert [rows[k].seller_feedback_percentage_cleaned for k in "abc"] == [0.0, 0.0, 100.0]
    assert rows["a"].seller_feedback_score_cleaned == 0
    assert rows["a"].shipping_cost_cleaned == 0.0
    assert rows["b"].title_length_cleaned == 0


def test_free_shipping_flag(spark):
    bronze = listings(
        spark,
        {"item_id": "a", "free_shipping": 0, "shipping_cost": 0.0},
        {"item_id": "b", "free_shipping": None, "shipping_cost": 0.0},
        {"item_id": "c", "free_shipping": None, "shipping_cost": -1.0},
        {"item_id": "d", "free_shipping": None, "shipping_cost": None},
    )
    got = {r.item_id: r.free_shipping_cleaned for r in silver.clean_listings(bronze).collect()}
    assert got == {"a": False, "b": True, "c": False, "d": True}


def test_currency_is_trimmed_and_upper_cased(spark):
    bronze = listings(spark, {"item_id": "a", "currency": " usd "}, {"item_id": "b", "currency": ""},
                      {"item_id": "c", "currency": "jpy"})
    got = {r.item_id: r.currency_cleaned for r in silver.clean_listings(bronze).collect()}
    assert got == {"a": "USD", "b": "USD", "c": "JPY"}


def test_latest_load_wins_then_smallest_ingest_id(spark):
    later = dt.datetime(2025, 10, 20)
    bronze = listings(
        spark,
        {"ingest_id": 5, "price": 1.0},
        {"ingest_id": 7, "price": 2.0, "loaded_at": later},
        {"ingest_id": 6, "price": 3.0, "loaded_at": later},
        {"ingest_id": 9, "item_id": "v1|1|0 ", "price": 4.0},
    )
    got = sorted((r.item_id, r.price_cleaned, r.ingest_id) for r in silver.clean_listings(bronze).collect())
    assert got == [("v1|1|0", 3.0, 6), ("v1|1|0 ", 4.0, 9)]


def test_dedup_snapshots_keeps_smallest_ingest_id_with_null_keys(spark):
    bronze = listings(
        spark,
        {"ingest_id": 3, "item_id": None, "collection_timestamp": None},
        {"ingest_id": 2, "item_id": None, "collection_timestamp": None},
        {"ingest_id": 4, "item_id": ""},
        {"ingest_id": 1, "item_id": ""},
    )
    assert sorted(_values(silver.dedup_snapshots(bronze), "ingest_id")) == [1, 2]


def test_measured_bucket_rule(spark):
    rows = weather(
        spark,
        {"time": dt.datetime(2025, 10, 1, 1), "rain": 10.0, "temperature_2m": 20.0},
        {"time": dt.datetime(2025, 10, 1, 2), "rain": 11.0, "temperature_2m": 35.0},
        {"time": dt.datetime(2025, 10, 1, 3), "rain": 0.0, "temperature_2m": 32.0},
        {"time": dt.datetime(2025, 10, 1, 4), "rain": 0.0, "temperature_2m": -5.0},
        {"time": dt.datetime(2025, 10, 1, 5), "rain": float("nan"), "temperature_2m": 20.0},
    )
    got = [r.measured_bucket for r in measured_weather_bucket(silver.clean_weather(rows)).orderBy("time").collect()]
    assert got == ["Normal", "Precipitation-Heavy", "Extreme Heat", "Extreme Cold", "Unknown"]


def test_clean_weather_latest_load_then_version(spark):
    t = dt.datetime(2025, 10, 1, 7)
    late = dt.datetime(2025, 10, 20)
    rows = weather(
        spark,
        {"time": t, "temperature_2m": 1.0, "file_version": "v1"},
        {"time": t, "temperature_2m": 2.0, "file_version": "v1", "ingestion_timestamp": late},
        {"time": t, "temperature_2m": 3.0, "file_version": "v2", "ingestion_timestamp": late},
        {"time": t, "temperature_2m": 4.0, "city": None},
        {"time": None, "temperature_2m": 5.0},
    )
    got = sorted((r.city or "", r.temperature_2m, r.time_city) for r in silver.clean_weather(rows).collect())
    assert got == [("", 4.0, None), ("Bayview", 3.0, "2025-10-01 07:00:00_Bayview")]


def test_weekday_conventions(spark):
    sunday = dt.datetime(2025, 11, 2, 10)
    d = gold.dim_date(silver.clean_weather(weather(spark, {"time": sunday}))).first()
    assert d.day_of_week == 7
    from skymart.operators.warehouse import dim_calendar

    cal = dim_calendar(spark.createDataFrame([(sunday.date(),)], "date_key date"), days=0).first()
    assert (cal.day_of_week, cal.is_weekend) == (0, True)


def test_weather_codes_outside_ranges_are_unknown(spark):
    df = spark.createDataFrame([(c,) for c in (4, 50, 76, 83, 45, 99)], "weather_code int")
    got = {r.weather_code: r.d for r in df.select("weather_code", R.weather_description().alias("d")).collect()}
    assert got == {4: "Unknown", 50: "Unknown", 76: "Unknown", 83: "Unknown", 45: "Fog", 99: "Thunderstorm"}


def test_location_parsing(spark):
    names = ["Boston, MA 02108", "{'postalCode': '112**', 'country': 'US'}", "nowhere", "ZIP 123456"]
    df = spark.createDataFrame([(n,) for n in names], "location_name string")
    got = {r.location_name: (r.s, r.z) for r in df.select("location_name", R.state_code().alias("s"), R.zip_prefix().alias("z")).collect()}
    assert got == {
        "Boston, MA 02108": ("MA", "021"),
        "{'postalCode': '112**', 'country': 'US'}": ("US", "112"),
        "nowhere": (None, None),
        "ZIP 123456": ("ZI", "123"),
    }


def test_known_prefix_order(spark):
    df = spark.createDataFrame([("near 104** and 331**",), ("021**",), ("none",)], "location_name string")
    assert _values(df.select(R.known_zip_prefix().alias("z")), "z") == ["331", "021", "Unknown"]


def _fact(spark, *rows):
    return gold.fact_listings(silver.clean_listings(listings(spark, *rows)))


def test_median_and_standard_deviations(spark):
    fact = _fact(spark, {"item_id": "a", "price": 10.0}, {"item_id": "b", "price": 20.0})
    row = Q.pricing_behavior(fact).first()
    assert row.median_price == 15.0
    assert row.price_stddev == pytest.approx(5.0)
    approx = Q.pricing_behavior(fact, approx=True).first()
    assert approx.median_price in (10.0, 20.0)


def test_shipping_without_paid_rows_gives_null_costs(spark):
    fact = _fact(spark, {"item_id": "a", "free_shipping": 1}, {"item_id": "b", "free_shipping": 1})
    row = Q.shipping_choices(fact).first()
    assert (row.free_shipping_rate, row.paid_shipping_count) == (1.0, 0)
    assert (row.avg_paid_shipping_cost, row.min_shipping_cost, row.max_shipping_cost) == (None, None, None)


def test_seller_weighting(spark):
    rows = [{"item_id": f"i{i}", "collection_timestamp": dt.datetime(2025, 10, 1, i)} for i in range(3)]
    fact = _fact(spark, *rows)
    assert Q.seller_performance(fact).first().listings == 9
    assert Q.seller_performance(fact, weighted=False).first().listings == 3


def test_seller_weight_counts_rows_outside_the_category_filter(spark):
    rows = [
        {"item_id": "a", "collection_timestamp": dt.datetime(2025, 10, 1, 1)},
        {"item_id": "b", "collection_timestamp": dt.datetime(2025, 10, 1, 2), "weather_category": "   "},
    ]
    assert Q.seller_performance(_fact(spark, *rows)).first().listings == 2


def test_zip_groups_under_two_dropped_before_shares(spark):
    rows = []
    for n, zipcode in ((1, "100"), (2, "112"), (2, "331")):
        for i in range(n):
            rows.append({"item_id": f"{zipcode}-{i}", "item_location": f"{{'postalCode': '{zipcode}**', 'country': 'US'}}"})
    got = sorted((r.zip_prefix, r.market_share_percent) for r in Q.zip_variation(_fact(spark, *rows)).collect())
    assert got == [("112", 50.0), ("331", 50.0)]


def test_option_complexity_labels(spark):
    df = spark.createDataFrame(
        [(o,) for o in ("FIXED_PRICE", "FIXED_PRICE,BEST_OFFER", "AUCTION", "AUCTION,FIXED_PRICE", "Unknown")], "o string"
    )
    assert _values(df.select(R.option_complexity("o").alias("c")), "c") == ["Simple", "Complex", "Auction", "Other", "Other"]


def test_price_rounding_to_tens_is_half_even(spark):
    df = spark.createDataFrame([(5.0,), (25.0,), (35.0,)], "price double")
    assert _values(df.select(F.bround("price", -1).alias("b")), "b") == [0.0, 20.0, 40.0]


def test_unique_check_counts_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert quality.check_unique({"t": df}, [("t", "v")]).first().failures == 1


def test_readiness_with_all_columns_and_no_shared_dates(spark):
    coverage = spark.createDataFrame(
        [("listings", "a", True, 100.0), ("weather", "b", True, 100.0)],
        "dataset string, column_name string, present boolean, coverage_percent double",
    )
    join_cov = spark.createDataFrame([(10, 10, 0, 0.0)], "listing_dates bigint, weather_dates bigint, overlap_dates bigint, coverage_percent double")
    row = readiness_score(coverage, join_cov).first()
    assert (row.quality_score, row.compatibility_score, row.readiness) == (75.0, 100.0, "Needs Minor Adjustments")


def test_weather_gate_quarantines_failing_rows(spark):
    rows = weather(
        spark,
        {"time": dt.datetime(2025, 10, 1, 1)},
        {"time": dt.datetime(2025, 10, 1, 1)},
        {"time": dt.datetime(2025, 10, 1, 2), "temperature_2m": 63.0},
        {"time": dt.datetime(2025, 10, 1, 3), "rain": -1.0},
        {"time": dt.datetime(2025, 10, 1, 4), "city": None},
    )
    checks = {r.check_name: r.failures for r in quality.validate_weather(rows).collect()}
    assert checks["duplicate_rows"] == 1 and checks["temperature_range"] == 1 and checks["negative_rain"] == 1
    passing, quarantined = quality.enforce_weather_checks(rows, quarantine=True)
    assert passing.count() == 1 and quarantined.count() == 3
    with pytest.raises(quality.WeatherValidationError):
        quality.enforce_weather_checks(rows, quarantine=False)


def test_export_as_tab_separated_text(spark, scratch):
    from skymart.sources.export import export_results

    df = spark.createDataFrame([("a b", 1)], "x string, n int")
    manifest = export_results(spark, {"t": lambda: df}, scratch, fmt="tsv").first()
    assert manifest.status == "ok" and manifest.row_count == 1
    back = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/t").first()
    assert (back.x, back.n) == ("a b", "1")
