"""Saving query results with a manifest of name, columns, row count and status."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "query_name string, column_names array<string>, row_count bigint, status string, run_seconds double"


def export_results(
    spark: SparkSession,
    queries: Mapping[str, Callable[[], DataFrame]],
    root: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Run each query, write its rows to ``root/<name>`` and return the manifest.

    ``fmt`` is a Spark data source name, or ``tsv`` for tab-separated text
    with a header.

    A failing query is recorded with status 'error' and a NULL row count; the
    others still run. The row count comes from an observation taken while the
    rows are written, so each result is computed once. The manifest is also
    written to ``root/_manifest``.
    """
    entries = []
    for name, build in queries.items():
        started = time.perf_counter()
        try:
            df = build()
            observation = Observation(f"export_{name}")
            writer = df.observe(observation, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
            if fmt == "tsv":
                writer = writer.format("csv").option("sep", "\t").option("header", True)
            else:
                writer = writer.format(fmt)
            writer.save(os.path.join(root, name))
            entries.append((name, list(df.columns), int(observation.get["n"]), "ok", time.perf_counter() - started))
        except Exception:
            entries.append((name, None, None, "error", time.perf_counter() - started))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.write.mode("overwrite").json(os.path.join(root, "_manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(root, "_manifest"))
