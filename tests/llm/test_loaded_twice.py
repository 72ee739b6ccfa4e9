"""The corpus pipeline over a table that was loaded twice."""

import corpus_pipeline


def test_each_document_is_kept_once(spark):
    texts = [(1, "one two three four five six"), (2, "seven eight nine ten eleven twelve"), (None, "no id here")]
    rows = [(k, t, "en", "s", len(t)) for k, t in texts]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 2]
