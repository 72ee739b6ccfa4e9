"""One runnable per operator: ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import packing
from skymart.llm.decontamination import contamination
from skymart.llm.divergence import source_divergence
from skymart.llm.exact_copies import exact_copies
from skymart.llm.fingerprints import fingerprints
from skymart.llm.language_model import score_documents
from skymart.llm.licences import find_licences
from skymart.llm.near_duplicates import near_duplicates
from skymart.llm.repeated_passages import without_repeats
from skymart.llm.toxicity import fit_toxicity, held_out, score_toxicity
from skymart.llm.url_filter import judge_urls
from skymart.llm.web_text import extract_main_text
from skymart.session import table


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 ids that hold all documents: a row per piece."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_json())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=80)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), size=10)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and sentences that came before, and what was cut."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = without_repeats(docs)
    removed = F.coalesce("removed", F.array().cast("array<struct<start: bigint, stop: bigint>>"))
    return cut.select("doc_id", "text", removed.alias("removed"), F.size(removed).alias("n_removed"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of all but the held-out seventh."""
    apart = held_out(F.col("doc_id"), 7, 2)
    scored = score_documents(table(spark, tables_dir, "documents"), ~apart)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents, compared with an edit and with the next."""
    return fingerprints(table(spark, tables_dir, "documents"))


# Verdicts for parts of the web: a host with its subdomains, and the start of a path.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by its likeness to blocked ones."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents, by family."""
    return find_licences(table(spark, tables_dir, "documents"))


def source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(table(spark, tables_dir, "documents"))


def documents_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    marked = exact_copies(spark, os.path.join(tables_dir, "documents.parquet"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
