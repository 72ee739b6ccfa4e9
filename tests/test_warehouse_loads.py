"""Loads of the keyed warehouse read their listings once and leave stored facts as they are."""

import glob
import os

import pytest

from skymart import queries
from skymart.operators import silver, warehouse
from skymart.plans.weather import daily_weather
from skymart.session import table


def _counted(frame, seen):
    """The same rows; ``seen`` counts how often one is computed."""

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(count, frame.schema)


def _files(root):
    return {(f, os.path.getmtime(f)) for f in glob.glob(f"{root}/fact_listings/*/*.parquet")}


@pytest.mark.parametrize("load", ["located", "star"])
def test_a_load_computes_each_listing_once_and_rewrites_no_fact(spark, sf001, scratch, load):
    keys, days = table(spark, sf001, "location_keys"), "2025-09-04"
    rows = silver.clean_listings(table(spark, sf001, "listing_snapshots")).where(f"collection_date < '{days}'")
    daily = daily_weather(silver.clean_weather(table(spark, sf001, "weather_observations"))).where(f"date < '{days}'")

    def run(listings):
        if load == "star":
            return warehouse.load_surrogate_star(spark, scratch, keys, listings, daily).collect()
        return warehouse.load_located_warehouse(spark, scratch, keys, listings)

    run(rows.where("ingest_id % 2 = 0"))
    before = _files(scratch)
    seen = spark.sparkContext.accumulator(0)
    run(_counted(rows, seen))
    assert seen.value == rows.count()
    assert before and before < _files(scratch)
    facts = spark.read.parquet(f"{scratch}/fact_listings")
    assert facts.count() == facts.select(*warehouse.FACT_KEYS).distinct().count()
    known = " and ".join(f"{c} <> 'Unknown'" for c in (
        "item_location_cleaned", "product_type_cleaned", "condition_cleaned", "buying_options_cleaned"))
    assert facts.count() == rows.where(f"price_cleaned is not null and {known}").count()


def test_dimension_keys_are_resolved_over_stored_listings(spark, sf001):
    read = queries.resolve_dimension_keys(spark, sf001).inputFiles()
    assert read and not [f for f in read if "listing_snapshots" in f]
