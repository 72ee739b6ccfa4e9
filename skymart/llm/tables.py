"""Intermediate tables and small expressions that the operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.session import new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of ``df``, and
    several readers share one computation of it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """What lies between the spans of each text, in one pass over it."""
    out = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        whole = text.as_py()
        if whole is not None:
            edges = zip([0, *stop.as_py()], [*start.as_py(), len(whole)], strict=True)
            whole = "".join([whole[a:b] for a, b in edges])
        out.append(whole)
    return pa.array(out, pa.string())


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``: ordered, disjoint structs (start, stop) in code
    points, from 0. An empty or NULL list leaves the text as it is."""
    some = F.coalesce(F.size(spans), F.lit(0)) > 0
    # Only texts that lose something go through Python.
    return F.when(some, F.arrow_udf(_cut, "string")(F.when(some, text), spans["start"], spans["stop"])).otherwise(text)
