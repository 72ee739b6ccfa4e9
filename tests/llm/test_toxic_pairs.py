"""Texts that are toxic only by two words together. All words are made up for the test."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from skymart.llm.toxicity import FactorisationMachine, fit_toxicity, pair_terms, score_toxicity

WORDS, TOXIC = ["amber", "birch", "cedar", "delta"], [(0, 1), (2, 3)]


def test_pairs_are_learnt_that_no_single_word_tells(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(1500):
        pair = tuple(sorted(map(int, rng.choice(4, 2, replace=False)))) if k % 3 == 0 else ()
        words = [f"w{n:03}" for n in rng.integers(0, 400, 40)] + [WORDS[i] for i in pair]
        rows.append((k, " ".join(rng.permutation(words)), int(pair in TOXIC)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    held = score_toxicity(docs.where("doc_id >= 1000"), model)
    counts = held.groupBy("toxic").agg(F.count_if(F.col("toxicity") >= 0.5).alias("found"), F.count("*").alias("n")).collect()
    found = {r["toxic"]: r["found"] / r["n"] for r in counts}
    assert found[1] >= 0.95 and found[0] <= 0.01


def test_words_without_meaning_form_no_pairs():
    rng = np.random.default_rng(4)
    present = rng.random((800, 300)) < 0.1
    owner, number = np.nonzero(present)
    labels = (rng.random(800) < 0.2).astype(float)
    assert not pair_terms(number, owner, labels, 300).any()
    present[:, 0] = present[:, 1] = False
    present[:200, 0] = present[100:300, 1] = True
    labels[:] = present[:, 0] & present[:, 1]
    owner, number = np.nonzero(present)
    assert {0, 1} <= set(np.flatnonzero(pair_terms(number, owner, labels, 300)))
    nothing = np.zeros(0, np.int64)
    assert not pair_terms(nothing, nothing, np.zeros(0), 0).any()


def test_the_fit_holds_few_bytes_for_each_term_of_a_text():
    rng = np.random.default_rng(5)
    owner = np.repeat(np.arange(5000, dtype=np.int32), 800)
    term = rng.integers(0, 1 << 18, len(owner)).astype(np.int32)
    tracemalloc.start()
    FactorisationMachine.fit(term, owner, (np.arange(5000) % 20 == 0).astype(float))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * len(owner)
