"""Divergence of sources against plain loops over exact integers."""

import re
from collections import Counter

import numpy as np
import pytest

from skymart.llm import divergence
from skymart.llm.divergence import rates, source_divergence

SCHEMA = "text string, lang string, source string, term string, n long"


def brute(rows, reported):
    found = [re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode().lower()) for t, *_ in rows]
    groups, out = sorted({(lang or "", source or "") for _, lang, source in rows}), set()
    for lang in {g[0] for g in groups}:
        docs = [(s or "", words) for (_, at, s), words in zip(rows, found, strict=True) if (at or "") == lang]
        spread = Counter(w for _, words in docs for w in set(words))
        kept = [w for w in spread if spread[w] >= 3]
        counts = {s: Counter(w for at, words in docs if at == s for w in words) for _, s in (g for g in groups if g[0] == lang)}
        whole = sum(counts.values(), Counter())

        def rate(c, kept=kept):
            total = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 1) // (total + len(kept)) for w in kept}

        p, usual = {s: rate(c) for s, c in counts.items()}, rate(whole)
        for s in counts:
            pairs = [(o, sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept)) for o in counts if o != s]
            terms = [(w.decode(), (p[s][w] - usual[w]) ** 2 // usual[w]) for w in kept if counts[s][w] and p[s][w] > usual[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, reported)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize(("sources", "terms"), [(100, 1000), (2, 7)])
def test_divergence_equals_loops(spark, monkeypatch, sources, terms):
    """Invented words, in one cell and in many."""
    for name, value in (("SOURCES", sources), ("TERMS", terms), ("REPORTED", 5)):
        monkeypatch.setattr(divergence, name, value)
    rng = np.random.default_rng(3)
    words = np.array([a + b for a in ("Ab", "ñ", "日", "zz", "Q") for b in ("", "x", "é", "Y", "\U0001f600")])
    texts = [" 7_".join(rng.choice(words, rng.integers(0, 40), p=rng.dirichlet(np.ones(25)))) for _ in range(120)]
    rows = [(t, str(rng.choice(["en", "de"])), f"s{rng.integers(7)}") for t in texts]
    rows += [(None, "en", "bare"), ("", None, None), ("alone", "xx", "one"), (None, "xx", "two"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert {tuple(r) for r in source_divergence(table).collect()} == brute(rows, 5)


def test_no_documents_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rates_of_huge_counts_are_exact():
    counts, total, terms = np.array([0, 7, 3 * 10**14]), np.array(10**15), 10**9
    assert rates(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 1) // (10**15 + terms) for c in counts]
