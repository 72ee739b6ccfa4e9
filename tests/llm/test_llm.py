"""The text collection operators against brute force, on small tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skymart.llm import queries
from skymart.llm.decontamination import contamination, without_passages
from skymart.llm.fingerprints import fingerprints
from skymart.llm.fm_index import FMIndex
from skymart.llm.graph import components
from skymart.llm.language_model import score_documents
from skymart.llm.licences import find_licences
from skymart.llm.near_duplicates import linked_groups, near_duplicates
from skymart.llm.packing import pack, plan_best_fit
from skymart.llm.repeated_passages import without_repeats
from skymart.llm.toxicity import fit_toxicity, score_toxicity
from skymart.llm.url_filter import judge_urls
from skymart.llm.web_text import extract_main_text, main_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, toxicity string"
RNG = np.random.default_rng(7)


def sentence(n: int) -> str:
    return " ".join("".join(RNG.choice(list("abcdeé"), 4)) for _ in range(n)) + "."


PASSAGE, LONG = sentence(60), " ".join(sentence(12) for _ in range(900))
TEXTS = [
    None, "", " \n\t ", "one", "One", sentence(30), PASSAGE, sentence(20) + "\n" + PASSAGE + "\n" + sentence(9), PASSAGE + " more",
    LONG, LONG + " x", "naïve 日本語 text\x00 here", "a b c d e a b c d e",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with nulls, copies, a repeated row, a null id and clashing column names."""
    rows = [(k, t, "en", "s", 1, "r", "t") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, PASSAGE, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def spaced(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(text, size):
    words = spaced(text)
    return {tuple(words[k : k + size]) for k in range(max(min(1, len(words)), len(words) - size + 1))}


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {k: shingle_set(t, 4) for k, t in enumerate(TEXTS)}
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    rows = near_duplicates(docs, size=4).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["component_id"], r["n_shingles"]) == (least[r["doc_id"]], len(sets[r["doc_id"]]))
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_duplicates(empty).collect() == []


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 90: 80}


def test_linked_groups_join_through_a_middle_set():
    sets = [np.arange(0, 10, dtype=np.uint64), np.arange(2, 12, dtype=np.uint64), np.arange(1, 11, dtype=np.uint64)]
    assert set(linked_groups(np.array([7, 3, 9]), sets, 80)) == {(7, 3), (9, 3)}


def test_index_finds_every_occurrence():
    text = RNG.integers(0, 4, 400)
    phrases = np.array([[1, 2, -1], [3, 3, 3], [2, 1, 3], [9, 1, 1]])
    index = FMIndex(text)
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high, strict=True):
        wanted = phrase[phrase >= 0]
        places = [k for k in range(len(text)) if np.array_equal(text[k : k + len(wanted)], wanted)]
        assert sorted(index.locate(np.arange(a, b))) == places


def test_benchmark_passages_are_found_and_cut(spark, docs, empty):
    words = PASSAGE.rstrip(".").split()
    items = spark.createDataFrame([(1, " ".join(words[10:30])), (2, "ONE!"), (3, None), (4, ""), (None, "日本語")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    assert rows[6]["n_hit"] == 20 and rows[7]["n_hit"] == 20 and rows[6]["n_words"] == 60
    assert rows[3]["items_sha256"] == hashlib.sha256(b"2").hexdigest() and rows[4]["contaminated"]
    assert rows[0]["n_words"] == 0 and not rows[9]["contaminated"] and rows[11]["n_hit"] == 1 and rows[11]["n_items"] == 0
    cut = {r["doc_id"]: r["text"] for r in without_passages(docs, items).collect()}
    assert cut[6] == " ".join(words[:10]) + "  " + " ".join(words[30:]) + "." and cut[5] == TEXTS[5] and cut[0] is None
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert contamination(empty, items).collect() == []


def test_repeats_stay_where_they_come_first(docs, empty):
    out = without_repeats(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    text = {r["doc_id"]: r["text"] for r in out.where("doc_id is not null").collect()}
    assert text[6] == PASSAGE and PASSAGE not in text[7] and text[7].count("\n") == 1
    assert text[8] == "more" and text[9] == LONG and text[10] == "x" and text[0] is None and text[5] == TEXTS[5]
    assert out.where("doc_id is null").first()["text"] == PASSAGE
    assert without_repeats(empty).collect() == []


def test_toxic_terms_are_learnt(spark, empty):
    texts = [(k, sentence(30) + (" vile grub" if k % 4 == 0 else ""), k % 4 == 0) for k in range(200)]  # invented insults
    table = spark.createDataFrame(texts, "doc_id long, text string, bad boolean")
    labels = table.select("doc_id", F.col("bad").cast("int").alias("toxic"))
    model = fit_toxicity(table, labels.where("doc_id < 120"))
    wrong = score_toxicity(table.where("doc_id >= 120"), model).where("(toxicity >= 0.5) <> bad").count()
    assert wrong == 0
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r["toxicity"] < 0.5 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(empty, fit_toxicity(empty, labels)).collect() == []


def test_language_model_counts_and_scores(docs, empty):
    learn = F.coalesce(F.col("doc_id") % 3 != 1, F.lit(False))
    tokens = lambda text: [*spaced(text), None]
    counts = Counter(t for k, x in enumerate([*TEXTS, TEXTS[5]]) if (k if k < len(TEXTS) else 5) % 3 != 1 for t in tokens(x))
    total, types = sum(counts.values()), len(counts)
    rows = score_documents(docs, learn).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        own = tokens(PASSAGE if r["doc_id"] is None else TEXTS[r["doc_id"]])
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] < 0
    assert score_documents(empty, learn).collect() == []


def test_packed_pieces_fill_sequences(docs, empty):
    definition = queries.tokenizer_json()
    tokenizer, rows = Tokenizer.from_str(definition), pack(docs, definition, capacity=512).collect()
    places = {}
    for r in rows:
        if r["doc_id"] not in (None, 5):
            ids = [*tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 0][r["start"] : r["start"] + r["length"]]
            assert len(ids) == r["length"] and zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert len(places) <= sum(r["length"] for r in rows) / 512 + 2
    assert pack(empty, definition).collect() == []


def test_plan_gives_each_rank_one_place():
    counts = {100: 3, 60: 7, 40: 12, 33: 5, 1: 250}
    runs = plan_best_fit(counts, 100)
    assert {length: min(r[1] for r in runs if r[0] == length) for length in counts} == dict.fromkeys(counts, 0)
    assert runs[:, 2].max() + 1 == math.ceil(sum(k * n for k, n in counts.items()) / 100)


def test_fingerprints_of_texts_and_edits(docs, empty):
    rows = sorted(fingerprints(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect())
    for k, r in enumerate(rows):
        own, after = TEXTS[k] or "", TEXTS[(k + 1) % len(TEXTS)] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"] != "" and rows[9]["near_next"] > 0.9 and rows[9]["near_edited"] > 0.5
    assert fingerprints(docs).count() == len(TEXTS) + 2 and fingerprints(empty).collect() == []


def test_page_text_is_the_article():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>OK?</div>"
        "<article><h1>Title</h1><p>A &amp; b<br>c <b>d</b><p>E</p><script>x('</p>')</script><div class=\"ad\">Buy</div></article>"
        "<section id=comments><p>First!</p></section><footer>&copy;</footer>"
    )
    assert main_text(page, set()) == "Title\nA & b c d\nE" and main_text("", set()) == "" and main_text("a < b", set()) == "a < b"


def test_pages_of_a_host_share_a_template(spark):
    page = "<body><div>Welcome to us</div><div><p>{}</p></div><div>Call us now</div></body>"
    rows = [(k, f"http://h.org/{k}", page.format(f"story {k}")) for k in range(8)] + [(9, None, None), (None, "x", "<p>y")]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {**{k: f"story {k}" for k in range(8)}, 9: "", None: "y"}


def test_urls_follow_the_longest_rule(spark):
    urls = ["https://a.example.com/en/1", "http://WWW.example.com/en/?q", "http://x.com", "http://b.net/es/3", "ftp://c.org/z", "none", None, "http://xcom/en"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls * 3)], "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages, queries.URL_RULES).collect()}
    assert [rows[k]["rule"] for k in range(8)] == ["example.com/en/", "www.example.com/en/", None, "net/es/", None, None, None, None]
    assert (rows[1]["host"], rows[1]["path"], rows[5]["host"], rows[1]["verdict"]) == ("www.example.com", "/en/", "", "allow")
    assert all(r["verdict"] in ("allow", "block") for r in rows.values()) and judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_licence_notices_are_told_from_other_text(spark, empty):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [sentence(20) + "\n" + notice, "All rights reserved.", sentence(40), None, "", "He renewed his driving license."]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in rows} == {(0, 1, "apache"), (1, 0, "proprietary")}
    assert find_licences(empty).collect() == []


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    known = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    assert 0.5 * known.count() < packed.select("doc_id").distinct().count() <= known.count()
