"""The sample of labelled urls that the url filter learns from."""

from pyspark.sql import functions as F

from skymart.llm import url_filter


def test_a_url_of_many_pages_counts_once(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 60)
    urls = [f"http://good{k}.com/{k}" for k in range(40)] + [f"http://bad-{k}.net/x/{k}?a=1&b=2" for k in range(40)]
    hot = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first()["url"]
    unruled = ["http://bad-77.org/x/77?a=1&b=2", "http://good77.org/77"]
    pages = spark.createDataFrame(list(enumerate([*urls, *[hot] * 100, *unruled])), "page_id long, url string")
    rows = url_filter.judge_urls(pages, [("com/", "allow"), ("net/", "block")]).where("rule is null").collect()
    assert {r["host"]: r["verdict"] for r in rows} == {"bad-77.org": "block", "good77.org": "allow"}
