"""Inputs that once lost rows or history: each keeps what it should."""

import glob
import os

from builders import listings
from pyspark.sql import functions as F

from skymart.operators.maintenance import merge_by_key, upsert_table, write_partitioned
from skymart.streaming.ingest import stream_new_items


def test_upsert_keeps_rows_without_partition_value(spark, scratch):
    path = os.path.join(scratch, "table")
    schema = "id long, v string, day string"
    write_partitioned(spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", "d1")], schema), path, "day")
    batch = spark.createDataFrame([(4, "new", None), (3, "new", "d1")], schema)
    merge = lambda current, new: merge_by_key(current, new, ["id"])
    out = upsert_table(spark, path, batch, "day", os.path.join(scratch, "staging"), merge)
    assert {(r["id"], r["v"]) for r in out.collect()} == {(1, "a"), (2, "b"), (3, "new"), (4, "new")}


def test_second_stream_keeps_the_history(spark, scratch, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "search_pages.parquet"))
    source, history = os.path.join(scratch, "pages"), os.path.join(scratch, "history")
    seed = spark.createDataFrame([], "item_id string")

    def run(checkpoint):
        stream_new_items(spark, source, pages.schema, seed, history, os.path.join(scratch, checkpoint)).awaitTermination()
        return spark.read.parquet(os.path.join(history, "emitted"))

    pages.where("page_id % 2 = 0").write.parquet(source)
    before = {r["item_id"] for r in run("one").collect()}
    pages.where("page_id % 2 = 1").write.mode("append").parquet(source)
    after = run("two")
    assert before < {r["item_id"] for r in after.collect()}
    assert after.groupBy("item_id").count().where(F.col("count") > 1).count() == 0
