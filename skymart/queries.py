"""Runnable queries: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

``tables_dir`` is a snapshot folder holding the raw tables as
``<table>.parquet``. Each runnable wires the raw tables through the silver and
gold operators into one question, report, check or job, so Catalyst sees and
optimizes the whole plan from the Parquet scans on. Jobs that write tables put
them in a fresh folder under the session's shared scratch location.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from skymart.operators import gold, profiling, quality, silver, warehouse
from skymart.operators.collection import collection_stats as _collection_stats
from skymart.operators.collection import query_gold as _query_gold
from skymart.operators.collection import reconcile_listings as _reconcile_listings
from skymart.operators.collection import zip_to_city as _zip_to_city
from skymart.plans import questions as Q
from skymart.plans import jobs, reports
from skymart.plans import weather as W
from skymart.plans.forecast import forecast_demand
from skymart.session import new_run_dir, table
from skymart.sources import  landing


# Fixed load time of the example loads, so reruns are reproducible.
LOADED_AT = dt.datetime(2025, 12, 31, 0, 0, 0)


# Fact columns each family of questions reads.
IMPACT = ("date_key", "weather_category", "item_id", "price")
PRICING = ("product_type", "weather_category", "price")
SELLERS = ("seller_feedback_score", "seller_feedback_percentage", "weather_category", "item_id", "price")
ZIPS = ("weather_category", "location_name", "price")
KPIS = (
    "date_key", "product_type", "location_name", "price", "shipping_cost", "free_shipping", "seller_feedback_percentage",
)
SERVING = (
    "item_id", "date_key", "collection_timestamp", "product_type", "location_name", "price", "shipping_cost",
    "free_shipping", "seller_location", "seller_feedback_percentage", "weather_category",
)


# Shared inputs.


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "listing_snapshots")


def _silver_listings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Silver listings; naming the needed silver columns lets the scan prune the rest."""
    return silver.clean_listings(_bronze(spark, root), list(columns) or None)


def _fact(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The listing fact; naming the needed fact columns prunes the bronze scan."""
    if not columns:
        return gold.fact_listings(_silver_listings(spark, root))
    return gold.fact_listings(_silver_listings(spark, root, *gold.silver_columns_for(columns)), list(columns))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "weather_observations")


def _silver_weather(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_weather(_observations(spark, root))


# Silver and gold.


def clean_listings(spark, root):
    return _silver_listings(spark, root)


def dedup_snapshots(spark, root):
    return silver.dedup_snapshots(_bronze(spark, root))


def fact_listings(spark, root):
    return _fact(spark, root)


def clean_weather(spark, root):
    return _silver_weather(spark, root)


def fact_weather(spark, root):
    return gold.fact_weather(_silver_weather(spark, root))


def dim_date(spark, root):
    return gold.dim_date(_silver_weather(spark, root))


def dim_city(spark, root):
    return gold.dim_city(_silver_weather(spark, root))


def dim_weather_code(spark, root):
    return gold.dim_weather_code(_silver_weather(spark, root))


def dim_product(spark, root):
    return gold.dim_product(_silver_listings(spark, root, "product_type_cleaned"))


def dim_location(spark, root):
    return gold.dim_location(_silver_listings(spark, root, "item_location_cleaned"))


def dim_seller(spark, root):
    return gold.dim_seller(_silver_listings(spark, root, "seller_feedback_score_cleaned", "seller_feedback_percentage_cleaned"))


def dim_marketplace(spark, root):
    return gold.dim_marketplace(_silver_listings(spark, root, "marketplace_id_cleaned"))


def dim_currency(spark, root):
    return gold.dim_currency(_silver_listings(spark, root, "currency_cleaned"))


def dim_condition(spark, root):
    return gold.dim_condition(_silver_listings(spark, root, "condition_cleaned"))


def dim_buying_option(spark, root):
    return gold.dim_buying_option(_silver_listings(spark, root, "buying_options_cleaned"))


# Business questions.


def listing_impact(spark, root):
    return Q.listing_impact(_fact(spark, root, *IMPACT))


def listing_impact_approx(spark, root):
    return Q.listing_impact(_fact(spark, root, *IMPACT), approx=True)


def listing_impact_east_coast(spark, root):
    return Q.listing_impact_east_coast(_fact(spark, root, *IMPACT, "location_name"), table(spark, root, "postal_prefixes"))


def pricing_behavior(spark, root):
    return Q.pricing_behavior(_fact(spark, root, *PRICING))


def pricing_behavior_approx(spark, root):
    return Q.pricing_behavior(_fact(spark, root, *PRICING), approx=True)


def shipping_choices(spark, root):
    return Q.shipping_choices(_fact(spark, root, "weather_category", "free_shipping", "shipping_cost"))


def category_demand(spark, root):
    return Q.category_demand(_fact(spark, root, *PRICING))


def seller_performance(spark, root):
    return Q.seller_performance(_fact(spark, root, *SELLERS))


def seller_performance_unweighted(spark, root):
    return Q.seller_performance(_fact(spark, root, *SELLERS), weighted=False)


def seller_performance_by_state(spark, root):
    return Q.seller_performance_by_state(_fact(spark, root, *SELLERS, "location_name"), table(spark, root, "postal_prefixes"))


def listing_quality(spark, root):
    return Q.listing_quality(_fact(spark, root, "weather_category", "buying_option", "title_length", "item_id"))


def zip_variation(spark, root):
    return Q.zip_variation(_fact(spark, root, *ZIPS))


def zip_variation_known_prefixes(spark, root):
    return Q.zip_variation_known_prefixes(_fact(spark, root, *ZIPS))


def guarded_group_stats(spark, root):
    return Q.guarded_group_stats(_fact(spark, root, *PRICING, "title_length", "shipping_cost"), min_rows=5)


# Reports.


def bucket_summary(spark, root):
    return reports.bucket_summary(listing_impact(spark, root))


def top_products_per_bucket(spark, root):
    return reports.top_products_per_bucket(category_demand(spark, root), k=5)


def top_priced_groups(spark, root):
    return reports.top_priced_groups(pricing_behavior(spark, root), k=10)


def top_seller_tiers(spark, root):
    return reports.top_seller_tiers(seller_performance(spark, root), k=5)


def top_zips_per_bucket(spark, root):
    return reports.top_zips_per_bucket(zip_variation(spark, root), k=5)


def regional_report(spark, root):
    run = new_run_dir(spark, "regional-report")
    fact_path = os.path.join(run, "fact_listings")
    columns = {*IMPACT, *PRICING, *SELLERS, "location_name", "free_shipping", "shipping_cost", "buying_option", "title_length"}
    _fact(spark, root, *columns).write.parquet(fact_path)
    return reports.regional_report(
        spark, spark.read.parquet(fact_path), table(spark, root, "postal_prefixes"), os.path.join(run, "report")
    )


# Serving views.


# Measured weather.


def measured_weather_bucket(spark, root):
    return W.measured_weather_bucket(_silver_weather(spark, root))


def measured_bucket_distribution(spark, root):
    return W.measured_bucket_distribution(_silver_weather(spark, root))


def measured_hazard_counts(spark, root):
    return W.measured_hazard_counts(_silver_weather(spark, root))


def daily_weather(spark, root):
    return W.daily_weather(_silver_weather(spark, root))


def listings_by_measured_weather(spark, root):
    return W.listings_by_measured_weather(_fact(spark, root, "date_key", "location_name"), _silver_weather(spark, root))


def listings_by_station_day(spark, root):
    fact = _fact(spark, root, "item_id", "date_key", "location_name")
    return W.listings_by_station_day(fact, _silver_weather(spark, root), table(spark, root, "weather_stations"))


def demand_by_measured_weather(spark, root):
    fact = _fact(spark, root, "date_key", "product_type", "location_name", "price")
    return W.demand_by_measured_weather(fact, _silver_weather(spark, root))


def weather_gaps(spark, root):
    return W.weather_gaps(_silver_weather(spark, root), table(spark, root, "weather_stations"))


def city_temperature(spark, root):
    return W.city_temperature(_observations(spark, root))


def latest_observations(spark, root):
    return W.latest_observations(_observations(spark, root), n=10)


def overlapping_dates(spark, root):
    return W.overlapping_dates(_fact(spark, root, "date_key"), _silver_weather(spark, root))


def join_coverage(spark, root):
    return W.join_coverage(_fact(spark, root, "date_key"), _silver_weather(spark, root))


# Quality checks.


def _gold_tables(spark, root) -> dict:
    s_l, s_w = _silver_listings(spark, root), _silver_weather(spark, root)
    tables = {"fact_listings": gold.fact_listings(s_l), "fact_weather": gold.fact_weather(s_w)}
    for name, (side, build) in gold.GOLD_DIMENSIONS.items():
        tables[name] = build(s_w if side == "weather" else s_l)
    return tables


def validate_weather(spark, root):
    return quality.validate_weather(_observations(spark, root))


def check_gold_not_null(spark, root):
    return quality.check_not_null(_gold_tables(spark, root))


def check_gold_unique(spark, root):
    return quality.check_unique(_gold_tables(spark, root))


def check_feedback_range(spark, root):
    return quality.check_range(
        _fact(spark, root, "seller_feedback_percentage"), "seller_feedback_percentage", 0.0, 100.0, "fact_listings", "feedback_percentage_range"
    )


# Profiles.


def profile_columns(spark, root):
    return profiling.profile_columns(_bronze(spark, root))


def profile_numeric(spark, root):
    return profiling.profile_numeric(
        [("price", _bronze(spark, root), "price"), ("temperature_2m", _observations(spark, root), "temperature_2m")]
    )


def profile_frequencies(spark, root):
    b, o = _bronze(spark, root), _observations(spark, root)
    return profiling.profile_frequencies([(b, "product_type"), (b, "weather_category"), (o, "weather_code")], k=10)


def profile_time_range(spark, root):
    return profiling.profile_time_range(
        [
            ("listing_snapshots", _bronze(spark, root), "collection_timestamp"),
            ("weather_observations", _observations(spark, root), "time"),
        ]
    )


def profile_locations(spark, root):
    return profiling.profile_locations(_bronze(spark, root), k=10)


def profile_precipitation(spark, root):
    return profiling.profile_precipitation(_silver_weather(spark, root))


def schema_coverage(spark, root):
    return profiling.schema_coverage(spark, _bronze(spark, root).columns, table(spark, root, "weather_export_lines"))


def readiness_score(spark, root):
    return profiling.readiness_score(schema_coverage(spark, root), join_coverage(spark, root))


def quality_findings(spark, root):
    return profiling.quality_findings(
        schema_coverage(spark, root), join_coverage(spark, root), measured_bucket_distribution(spark, root)
    )


# Raw sources.


def collection_stats(spark, root):
    return _collection_stats(_bronze(spark, root))


def reconcile_listings(spark, root):
    return _reconcile_listings(_bronze(spark, root))


def zip_to_city(spark, root):
    return _zip_to_city(gold.dim_location(_silver_listings(spark, root, "item_location_cleaned")), table(spark, root, "postal_prefixes"))


# Keyed warehouse.


def assign_location_keys(spark, root):
    return warehouse.assign_location_keys(
        table(spark, root, "location_keys"), gold.dim_location(_silver_listings(spark, root, "item_location_cleaned"))
    )


def dim_calendar(spark, root):
    return warehouse.dim_calendar(_fact(spark, root, "date_key"), days=365)


def resolve_dimension_keys(spark, root):
    run = new_run_dir(spark, "dimension-keys")
    columns = gold.silver_columns_for(warehouse.KEYED_FACT_SOURCES)
    s_l = warehouse.store_listings(_silver_listings(spark, root, *columns), os.path.join(run, "listings"))
    keyed = {
        "dim_location": warehouse.assign_location_keys(table(spark, root, "location_keys"), gold.dim_location(s_l)),
        "dim_product": warehouse.member_keys(gold.dim_product(s_l), "product_type", "product_key"),
        "dim_condition": warehouse.member_keys(gold.dim_condition(s_l), "condition_name", "condition_key"),
        "dim_buying_option": warehouse.member_keys(gold.dim_buying_option(s_l), "buying_option", "buying_option_key"),
    }
    # Stored dimensions have a known size, so that small ones are broadcast and the fact isn't shuffled.
    for name, members in keyed.items():
        members.write.parquet(os.path.join(run, name))
    stored = [spark.read.parquet(os.path.join(run, name)) for name in keyed]
    return warehouse.resolve_dimension_keys(gold.fact_listings(s_l, warehouse.KEYED_FACT_SOURCES), *stored)


def warehouse_sanity(spark, root):
    s_w = _silver_weather(spark, root)
    return warehouse.warehouse_sanity(_fact(spark, root, "date_key", "location_name"), W.daily_weather(s_w), gold.dim_city(s_w))


def load_surrogate_star(spark, root):
    run = new_run_dir(spark, "surrogate-star")
    columns = gold.silver_columns_for(warehouse.KEYED_FACT_SOURCES)
    return warehouse.load_surrogate_star(
        spark, run, table(spark, root, "location_keys"), _silver_listings(spark, root, *columns), W.daily_weather(_silver_weather(spark, root))
    )


# Jobs and sinks.


def _stored_silver(spark, root, run: str):
    """Write silver listings and weather once under ``run`` and read them back."""
    s_l, s_w = os.path.join(run, "silver_listings"), os.path.join(run, "silver_weather")
    _silver_listings(spark, root).write.mode("overwrite").parquet(s_l)
    _silver_weather(spark, root).write.mode("overwrite").parquet(s_w)
    return spark.read.parquet(s_l), spark.read.parquet(s_w)


def rebuild_gold(spark, root):
    run = new_run_dir(spark, "rebuild-gold")
    s_l, s_w = _stored_silver(spark, root, run)
    return jobs.rebuild_gold(spark, s_l, s_w, os.path.join(run, "gold"))


def export_query_results(spark, root):
    run = new_run_dir(spark, "export")
    fact_path = os.path.join(run, "fact_listings")
    _fact(spark, root).write.mode("overwrite").parquet(fact_path)
    return jobs.export_query_results(spark, spark.read.parquet(fact_path), os.path.join(run, "results"))


# SQL over gold.


EXAMPLE_GOLD_QUERY = """
SELECT f.product_type, d.state_code, count(*) AS listings, avg(f.price) AS avg_price
FROM fact_listings f JOIN dim_location d ON f.location_name = d.location_name
GROUP BY f.product_type, d.state_code
"""

# A check that must return no rows: cleaned prices are always positive.
EXAMPLE_CHECK_QUERY = "SELECT item_id, price FROM fact_listings WHERE price <= 0"


def query_gold(spark, root):
    return _query_gold(spark, _gold_tables(spark, root), EXAMPLE_GOLD_QUERY)


def custom_sql_check(spark, root):
    for name, df in _gold_tables(spark, root).items():
        df.createOrReplaceTempView(name)
    return quality.check_sql(spark, "positive_price", EXAMPLE_CHECK_QUERY, table_name="fact_listings")


def forecast_product_demand(spark, root):
    """Listings of each product over two weeks, beside what was expected from the weather."""
    fact = _fact(spark, root, "product_type", "date_key")
    return forecast_demand(fact, _silver_weather(spark, root), dt.date(2025, 9, 1), dt.date(2025, 11, 17), 14)
