"""Allow or block urls: by rules for hosts and paths, else by boosted trees.

The urls that a rule covers are the labelled ones. Trees learn from their lexical
features how blocked urls look, and judge the urls that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled urls that the trees are fitted on, at most: those with the smallest hashes.
TRAINING_URLS = 20_000
TREES, DEPTH = 12, 4
# Labelled urls that a suffix's share of blocked ones is smoothed by.
PRIOR = 10
SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = "length host_length depth labels digits entropy parameters hyphens suffix_share".split()


def host_of(url: Column) -> Column:
    """Host of a url with A-Z in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, SPLIT, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, SPLIT, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (text, verdict) for a host and path, or null. ``rules`` are texts
    like ``example.com/en/`` that also hold for subdomains."""
    found = []
    for text, verdict in rules:
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(len(text)).alias("n"), F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<n: int, rule: string, verdict: string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need no labels, and the suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    # Entropy from the count of each character: what is left out when it is removed.
    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda h, p: h - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "length": F.char_length(url).cast("double"),
            "host_length": F.char_length("host").cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
            "labels": F.size(F.split("host", "[.]")).cast("double"),
            "digits": F.char_length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": entropy,
            "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^&#]+"), F.lit(0))).cast("double"),
            "hyphens": (F.char_length("host") - F.char_length(F.replace(F.col("host"), F.lit("-"), F.lit("")))).cast("double"),
        }
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge each url of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    A null url, or one without ``://``, has an empty host and path and is judged like
    others. If rules label no url, or all alike, urls without a rule get that verdict,
    or allow.
    """
    parts = pages.select("page_id", F.col("url").cast("string").alias("url"))
    parts = parts.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = lexical_features(parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = (F.col("found.verdict") == "block").cast("double")
    labelled = known.where("found is not null").withColumn("label", blocked)
    # One row a url, so that a url of very many pages doesn't fill the sample.
    sample = labelled.drop("page_id").dropDuplicates(["url"]).orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    # One row a suffix in the sample, so at most TRAINING_URLS rows.
    shares = sample.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).collect()
    total, bad = sum(r["n"] for r in shares), sum(r["blocked"] for r in shares)
    share = bad / total if total else 0.0
    columns = ["page_id", "host", "path", F.col("found.rule").alias("rule")]
    if share in (0.0, 1.0):
        return known.select(*columns, F.coalesce("found.verdict", F.lit("block" if share else "allow")).alias("verdict"))
    spark = pages.sparkSession
    # Both verdicts weigh the same: how many urls the rules happen to cover says nothing of the rest.
    block, allow = total / (2 * bad), total / (2 * (total - bad))
    smoothed = [
        (r["suffix"], (r["blocked"] * block + PRIOR / 2) / (r["blocked"] * block + (r["n"] - r["blocked"]) * allow + PRIOR))
        for r in shares
    ]
    suffixes = F.broadcast(spark.createDataFrame(smoothed, "suffix string, suffix_share double"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def featured(urls: DataFrame) -> DataFrame:
        return assembler.transform(urls.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_share"]))

    weighted = featured(sample).select("features", "label", F.when(F.col("label") == 1, block).otherwise(allow).alias("weight"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=0, weightCol="weight").fit(weighted)
    judged = trees.transform(featured(known)).withColumn("score", vector_to_array("probability")[1])
    learnt = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select(*columns, F.coalesce("found.verdict", learnt).alias("verdict"), "score")
