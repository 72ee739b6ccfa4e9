"""Exact copies in a table that grows, against a dictionary of whole texts."""

import re

from pyspark.sql import functions as F

from skymart.llm.exact_copies import mark_copies, remember_texts

SCHEMA = "doc_id long, text string, digest string, keep string, _metadata string"
# Invented texts: copies that differ in white space, empty and missing ones, a repeated row, no id.
FIRST = [(5, "a b"), (6, "a  b\n"), (7, None), (8, ""), (9, "A b"), (9, "A b"), (None, "only"), (None, "lost")]
LATER = [(1, "a\tb"), (2, " "), (3, "x" * 300_000), (4, "x" * 300_000), (10, "lost"), (11, "a b")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    out = []
    for ids in groups.values():
        keep = min(ids, key=lambda i: (i is None, i or 0))
        copies = sorted(ids, key=lambda i: (i != keep, i is None, i or 0))
        out += [(i, keep, len(ids), k == 0) for k, i in enumerate(copies)]
    return sorted(out, key=str)


def marks(df):
    return sorted((tuple(r) for r in df.drop("digest").collect()), key=str)


def test_copies_are_found_across_loads(spark, scratch):
    path, store = scratch + "/docs", scratch + "/store"
    for rows in (FIRST, LATER):
        load = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
        load.repartition(2).write.mode("append").parquet(path)
        remember_texts(spark, path, store, files_per_step=1)
    assert marks(mark_copies(spark, path, store)) == expected(FIRST + LATER)


def test_texts_that_share_a_digest_stay_apart(spark, scratch):
    def first_letter(text):
        return F.substring(text, 1, 1).cast("binary")

    path = scratch + "/docs"
    spark.createDataFrame([(*r, "x", "y", "z") for r in FIRST + LATER], SCHEMA).write.parquet(path)
    remember_texts(spark, path, scratch + "/store", first_letter)
    assert marks(mark_copies(spark, path, scratch + "/store", first_letter)) == expected(FIRST + LATER)


def test_an_empty_table_has_no_copies(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(scratch + "/docs")
    remember_texts(spark, scratch + "/docs", scratch + "/store")
    assert marks(mark_copies(spark, scratch + "/docs", scratch + "/store")) == []
