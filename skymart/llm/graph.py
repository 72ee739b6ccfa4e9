"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.tables import stored


def _stars(links: DataFrame) -> DataFrame:
    """Tie the larger, then the smaller neighbours of each node to the least node it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lower = large.groupBy("a").agg(F.min("b").alias("m"))
    tied = large.join(lower, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(lower.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the least node of its component.

    Returns (id, component) for each node that is linked to a smaller one; any
    other node is the least of its own component. Links with a null or equal ends
    are left out. Each round moves all nodes closer to their least node, so the
    number of rounds grows with the logarithm of the component size, and a node
    with very many links is spread over the join's tasks.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if not state["n"] or state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links, seen = stored(_stars(links), "links"), state
