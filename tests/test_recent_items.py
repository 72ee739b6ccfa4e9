"""Items of a stream with expiring state: what is emitted, again, and how much is held."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skymart.streaming.ingest import stream_recent_items


def test_items_come_again_after_the_horizon_and_state_stays_small(spark, scratch):
    source, out = os.path.join(scratch, "pages"), os.path.join(scratch, "items")
    page = "page_id long, search_term string, search_city string, fetched_at timestamp_ntz, landed_at timestamp_ntz, page_offset int"
    schema = spark.createDataFrame([], page + ", item_summaries array<struct<itemId: string>>").schema

    def land(day, *items):
        """Land one page and return the items emitted so far with their days, and the state's rows."""
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
        spark.createDataFrame([(day, "t", "c", at, at, 0, [(i,) for i in items])], schema).write.mode("append").parquet(source)
        query = stream_recent_items(spark, source, schema, out, os.path.join(scratch, "checkpoint"), horizon="7 days")
        query.awaitTermination()
        found = sorted(tuple(r) for r in spark.read.parquet(out).select("item_id", F.col("page_id")).collect())
        return found, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert land(0, "a", "a", "", None)[0] == [("a", 0)]
    assert land(5, "a", "b")[0] == [("a", 0), ("b", 5)]
    for day in range(10, 60, 5):
        found, held = land(day, f"item {day}")
        assert held <= 4
    found, _ = land(60, "a", "item 55")
    assert [f for f in found if f[0] in ("a", "item 55")] == [("a", 0), ("a", 60), ("item 55", 55)]
    assert land(20, "late")[0] == found
