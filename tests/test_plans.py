"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skymart import queries
from skymart.oracles import oracle_queries

READ_ONLY = sorted(set(oracle_queries()) | {"listing_impact_approx", "pricing_behavior_approx", "schema_coverage",
                                            "readiness_score", "quality_findings", "profile_columns",
                                            "resolve_dimension_keys", "custom_sql_check", "query_gold"})
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_operators(spark, sf001, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, sf001), capsys)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_question_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = plan_of(queries.shipping_choices(spark, sf001), capsys)
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("seller_location", "condition", "currency", "title_length"):
        assert unused not in schema


def test_time_filter_reaches_the_listing_scan(spark, sf001, capsys):
    fact = queries.fact_listings(spark, sf001).where(F.col("collection_timestamp") >= F.lit(dt.datetime(2025, 10, 1)))
    plan = plan_of(fact, capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "collection_timestamp" in pushed


def test_seller_weight_never_joins_the_raw_fact_to_itself(spark, sf001, capsys):
    plan = plan_of(queries.seller_performance(spark, sf001), capsys, mode="simple")
    joins = [line for line in plan.splitlines() if "Join" in line and "Exchange" not in line]
    # Two joins, both between aggregates: pair weights onto per-pair totals,
    # and distinct item counts onto the weighted totals.
    assert len(joins) == 2
    for line in joins:
        assert "Inner" in line


def test_deduplication_combines_map_side(spark, sf001, capsys):
    plan = plan_of(queries.clean_listings(spark, sf001), capsys, mode="simple")
    # A partial pick before the exchange collapses copies of a key per task.
    assert "partial_max(struct(" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(item_id")


def test_grouped_median_ranks_are_range_partitioned(spark, sf001, capsys):
    from skymart.functions.stats import exact_median

    median = exact_median(queries.fact_listings(spark, sf001), ["product_type"], "price", "m")
    # The ranks are computed from a checkpoint of (product, price) counts that
    # was range-partitioned on both, so one product's prices span many tasks;
    # the remaining plan reads that checkpoint instead of sorting per product.
    plan = plan_of(median, capsys, mode="simple")
    assert "ExistingRDD" in plan or "LogicalRDD" in plan
    assert median.count() > 0
