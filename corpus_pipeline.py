"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is written
before the next begins, so a lost executor never sets the work back by more than a
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.decontamination import without_passages
from skymart.llm.near_duplicates import near_duplicates
from skymart.llm.packing import pack
from skymart.llm.queries import tokenizer_json
from skymart.llm.repeated_passages import without_repeats
from skymart.llm.tables import DOCUMENT_COLUMNS, stored
from skymart.llm.toxicity import fit_toxicity, score_toxicity
from skymart.session import table


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars of the text as it is now, without those that
    lost all their text."""
    blank = (F.coalesce(F.col("n_chars"), F.lit(0)) > 0) & (F.trim(F.coalesce("text", F.lit(""))) == "")
    return docs.where(~blank).withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic. The model learns from all labels."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs.select(*DOCUMENT_COLUMNS), model).where("toxicity < 0.5").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles, and one
    row of each document. Rows without doc_id all stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)
    once = left.where("doc_id is not null").withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
    return once.select(*DOCUMENT_COLUMNS).union(left.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines and sentences that an earlier one has."""
    return _measured(without_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of evaluation items."""
    return _measured(without_passages(docs, table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 ids."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
