"""Picking the current row of each key and laying it out for the table in one shuffle."""

import datetime as dt

from builders import listings
from pyspark.sql import functions as F

from skymart.operators.maintenance import merge_by_key
from skymart.operators.silver import clean_listings


def test_ordered_merge_for_a_partitioned_table_shuffles_once(spark, capsys):
    days = [dt.date(2025, 10, 1), dt.date(2025, 10, 2), None]
    stored = [(k, days[k % 3], 1, "old") for k in range(30)]
    new = [(k, days[k % 3], k % 2 * 2, "new") for k in range(20, 40)] * 2
    schema = "k int, day date, version int, text string"
    current, batch = spark.createDataFrame(stored, schema), spark.createDataFrame(new, schema)
    order = [F.col("version")]

    merged = merge_by_key(current, batch, ["k"], order, "day")

    assert sorted(merged.collect(), key=lambda r: r.k) == sorted(merge_by_key(current, batch, ["k"], order).collect(), key=lambda r: r.k)
    capsys.readouterr()
    merged.sortWithinPartitions("day").explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_columns_that_follow_from_the_key_are_added_after_the_pick(spark, capsys):
    capsys.readouterr()
    clean_listings(listings(spark, {})).explain()
    pick = capsys.readouterr().out.split("partial_max(struct(")[1].split("\n")[0]
    assert "loaded_at" in pick and "item_id_collection_ts" not in pick
    packed = clean_listings(listings(spark, {})).first()
    assert packed.item_id_collection_ts == "v1|1|0_2025-10-01 12:00:00" and packed.collection_date == dt.date(2025, 10, 1)
