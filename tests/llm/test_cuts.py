"""Cutting spans from texts, and which repeats are long enough to be cut."""

import time

from pyspark.sql import functions as F

from skymart.llm.repeated_passages import without_repeats
from skymart.llm.tables import without_spans


def test_a_long_text_with_many_cuts_takes_seconds(spark):
    text = "".join(f"{k:09d}é" for k in range(1_000_000))
    rows = spark.createDataFrame([(1, text), (2, None), (3, "whole")], "doc_id long, text string").cache()
    rows.count()
    spans = F.transform(F.sequence(F.lit(0), F.lit(99_999)), lambda k: F.struct((k * 100).alias("start"), (k * 100 + 90).alias("stop")))
    began = time.time()
    cut = {r[0]: r[1] for r in rows.select("doc_id", without_spans(F.col("text"), F.when(F.col("doc_id") < 3, spans))).collect()}
    assert time.time() - began < 30
    assert cut == {1: "".join(text[k + 90 : k + 100] for k in range(0, len(text), 100)), 2: None, 3: "whole"}


def test_only_long_runs_of_repeats_are_cut(spark):
    """Invented sentences; short ones that two documents share stay."""
    def sentence(k, n=9):
        return " ".join(f"w{k}x{i}" for i in range(n)) + ". "

    passage = "".join(sentence(k) for k in range(4))
    texts = [sentence("a") + passage, sentence("a") + "New. " + passage + "End of it.", sentence("b") + sentence(1) + sentence("c")]
    rows = [(k, t, 5, "key") for k, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, id long, key string")
    out = without_repeats(table).collect()
    kept = {r["doc_id"]: r["text"] for r in out}
    assert len(out) == 4 and {(r["id"], r["key"]) for r in out} == {(5, "key")}
    assert kept[0] == texts[0] and kept[2] == texts[2] and passage not in kept[1]
    assert kept[1].startswith(sentence("a")) and kept[1].endswith("End of it.")
