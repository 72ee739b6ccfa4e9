"""Index of the reference SQL (DuckDB dialect) by query name, plus a comparer.

Each statement reads the raw snapshot tables, registered as views under their
own names, and states what the query of the same name returns. Queries whose
result cannot be stated exactly in SQL (approximate estimates, generated
surrogate keys, jobs that write) have no entry.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

from skymart.operators import collection_sql, gold_sql, ingest_sql, profiling_sql, quality_sql, silver_sql, warehouse_sql
from skymart.plans import jobs_sql, questions_sql, reports_sql, serving_sql, weather_sql
from skymart.session import TABLES
from skymart.sources import sources_sql


def oracle_queries() -> dict[str, str]:
    return {
        "clean_listings": silver_sql.CLEAN_LISTINGS_SQL,
        "dedup_snapshots": silver_sql.DEDUP_SNAPSHOTS_SQL,
        "clean_weather": silver_sql.CLEAN_WEATHER_SQL,
        "fact_listings": gold_sql.FACT_LISTINGS_SQL,
        "fact_weather": gold_sql.FACT_WEATHER_SQL,
        "dim_date": gold_sql.DIM_DATE_SQL,
        "dim_city": gold_sql.DIM_CITY_SQL,
        "dim_weather_code": gold_sql.DIM_WEATHER_CODE_SQL,
        "dim_product": gold_sql.DIM_PRODUCT_SQL,
        "dim_location": gold_sql.DIM_LOCATION_SQL,
        "dim_seller": gold_sql.DIM_SELLER_SQL,
        "dim_marketplace": gold_sql.DIM_MARKETPLACE_SQL,
        "dim_currency": gold_sql.DIM_CURRENCY_SQL,
        "dim_condition": gold_sql.DIM_CONDITION_SQL,
        "dim_buying_option": gold_sql.DIM_BUYING_OPTION_SQL,
        "dim_calendar": warehouse_sql.DIM_CALENDAR_SQL,
        "listing_impact": questions_sql.LISTING_IMPACT_SQL,
        "listing_impact_east_coast": questions_sql.LISTING_IMPACT_EAST_COAST_SQL,
        "pricing_behavior": questions_sql.PRICING_BEHAVIOR_SQL,
        "shipping_choices": questions_sql.SHIPPING_CHOICES_SQL,
        "category_demand": questions_sql.CATEGORY_DEMAND_SQL,
        "seller_performance": questions_sql.SELLER_PERFORMANCE_SQL,
        "seller_performance_unweighted": questions_sql.SELLER_PERFORMANCE_UNWEIGHTED_SQL,
        "listing_quality": questions_sql.LISTING_QUALITY_SQL,
        "zip_variation": questions_sql.ZIP_VARIATION_SQL,
        "zip_variation_known_prefixes": questions_sql.ZIP_VARIATION_KNOWN_PREFIXES_SQL,
        "guarded_group_stats": questions_sql.GUARDED_GROUP_STATS_SQL,
        "bucket_summary": reports_sql.BUCKET_SUMMARY_SQL,
        "top_products_per_bucket": reports_sql.TOP_PRODUCTS_PER_BUCKET_SQL,
        "top_priced_groups": reports_sql.TOP_PRICED_GROUPS_SQL,
        "top_seller_tiers": reports_sql.TOP_SELLER_TIERS_SQL,
        "top_zips_per_bucket": reports_sql.TOP_ZIPS_PER_BUCKET_SQL,
        "measured_weather_bucket": weather_sql.MEASURED_WEATHER_BUCKET_SQL,
        "measured_bucket_distribution": weather_sql.MEASURED_BUCKET_DISTRIBUTION_SQL,
        "measured_hazard_counts": weather_sql.MEASURED_HAZARD_COUNTS_SQL,
        "daily_weather": weather_sql.DAILY_WEATHER_SQL,
        "listings_by_measured_weather": weather_sql.LISTINGS_BY_MEASURED_WEATHER_SQL,
        "city_temperature": weather_sql.CITY_TEMPERATURE_SQL,
        "latest_observations": weather_sql.LATEST_OBSERVATIONS_SQL,
        "overlapping_dates": weather_sql.OVERLAPPING_DATES_SQL,
        "join_coverage": weather_sql.JOIN_COVERAGE_SQL,
        "zip_to_city": collection_sql.ZIP_TO_CITY_SQL,
        "collection_stats": collection_sql.COLLECTION_STATS_SQL,
        "validate_weather": quality_sql.VALIDATE_WEATHER_SQL,
        "check_gold_not_null": quality_sql.CHECK_GOLD_NOT_NULL_SQL,
        "check_gold_unique": quality_sql.CHECK_GOLD_UNIQUE_SQL,
        "check_feedback_range": quality_sql.CHECK_FEEDBACK_RANGE_SQL,
        "profile_numeric": profiling_sql.PROFILE_NUMERIC_SQL,
        "profile_frequencies": profiling_sql.PROFILE_FREQUENCIES_SQL,
        "profile_time_range": profiling_sql.PROFILE_TIME_RANGE_SQL,
        "profile_locations": profiling_sql.PROFILE_LOCATIONS_SQL,
        "profile_precipitation": profiling_sql.PROFILE_PRECIPITATION_SQL,
        "profile_columns": profiling_sql.PROFILE_COLUMNS_SQL,
        "schema_coverage": profiling_sql.SCHEMA_COVERAGE_SQL,
        "readiness_score": profiling_sql.READINESS_SCORE_SQL,
        "quality_findings": profiling_sql.QUALITY_FINDINGS_SQL,
        "assign_location_keys": warehouse_sql.ASSIGN_LOCATION_KEYS_SQL,
        "warehouse_sanity": warehouse_sql.WAREHOUSE_SANITY_SQL,
        "load_surrogate_star": warehouse_sql.LOAD_SURROGATE_STAR_SQL,
        "rebuild_gold": jobs_sql.REBUILD_GOLD_SQL,
        "query_gold": collection_sql.QUERY_GOLD_SQL,
        "custom_sql_check": collection_sql.CUSTOM_SQL_CHECK_SQL,
        "reconcile_listings": collection_sql.RECONCILE_LISTINGS_SQL,
        "seller_performance_by_state": questions_sql.SELLER_PERFORMANCE_BY_STATE_SQL,
        "listings_by_station_day": weather_sql.LISTINGS_BY_STATION_DAY_SQL,
        "demand_by_measured_weather": weather_sql.DEMAND_BY_MEASURED_WEATHER_SQL,
        "weather_gaps": weather_sql.WEATHER_GAPS_SQL,
    }


def duckdb_connection(tables_dir: str):
    """An in-memory DuckDB connection with each snapshot table as a view."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_float(value) -> bool:
    return isinstance(value, float | Decimal)


def _coarse(value):
    """Grouping form of a value: floats to 6 significant digits, NaN as text."""
    if _is_float(value):
        v = float(value)
        return "NaN" if math.isnan(v) else float(f"{v:.6g}") + 0.0
    if isinstance(value, list | tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b, rel: float) -> bool:
    if _is_float(a) and _is_float(b):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, oracle_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two row multisets (floats equal within ``rel``);
    an empty list means equal."""

    def ordered(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(_coarse(v) for v in r)))

    a, b = ordered(spark_rows), ordered(oracle_rows)
    if len(a) != len(b):
        return [f"rows {len(a)} vs {len(b)}", f"first spark rows: {a[:3]}", f"first oracle rows: {b[:3]}"]
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
    if not bad:
        return []
    return [f"{len(bad)} of {len(a)} rows differ"] + [f"spark {x} | oracle {y}" for x, y in bad[:4]]
