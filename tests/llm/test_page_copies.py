"""Page text on hosts whose pages are mostly copies of each other."""

from skymart.llm.web_text import extract_main_text


def test_copies_of_an_article_are_no_template(spark):
    page = "<body><div>Welcome to us</div><div><p>{}</p><p>{}</p></div></body>"
    copies = [(k, f"http://h.org/?session={k}", page.format("One story", "told twice")) for k in range(18)]
    others = [(20 + k, f"http://h.org/{k}", page.format(f"story {k}", f"end {k}")) for k in range(2)]
    mirrored = [(40 + k, f"http://m.org/{k}", page.format("One story", "told twice")) for k in range(6)]
    table = spark.createDataFrame([*copies, *others, *mirrored], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert all("One story\ntold twice" in texts[k] for k in [*range(18), *range(40, 46)])
    assert "story 1\nend 1" in texts[21]


def test_pages_without_a_template_follow_others(spark):
    """Invented pages: the template of one host must not clean the pages of the next."""
    def page(k):
        return f"<div><p>Same on every page.</p><p>Also the same.</p><p>Article {k}.</p></div>"

    rows = [(k, "http://many.example/", page(k)) for k in range(9)] + [(20, "http://one.example/", page(20)), (21, None, None)]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert [texts[k] for k in range(9)] == [f"Article {k}." for k in range(9)] and texts[21] == ""
    assert texts[20] == "Same on every page.\nAlso the same.\nArticle 20."
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
