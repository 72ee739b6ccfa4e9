"""Extract the main text of web pages with templates deduced from pages of one host.

A page is a sequence of tokens: opening tags with their place in the document, and
runs of text. Tokens that have the same number of occurrences on every page of a host
form an equivalence class. They are found without bringing pages together: each page
adds ``occurrences * hash(content)`` to a token's sum, and tokens with equal sums have, but
for one case in 2**64, equal occurrence vectors. Classes that nearly all pages have are
the host's template. What stands between template tokens are slots, and the slots of
the article, not those of menus, adverts and the like, hold the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.tables import stored
from skymart.llm.url_filter import host_of
from skymart.llm.words import slices

# A template needs so many different pages, and a class in it such a share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.9
# Parts that the pages of each host are dealt into to meet their template, so that a
# host with very many pages is read by many tasks.
PARTS = 32

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|(?:[^<]|<(?![a-zA-Z/!?]))+|<[^<]*",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose text stands apart from what is around it.
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, and words in names that say the same of any element.
ASIDE = set("nav footer aside form head title button select menu dialog".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu nav"
    " navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, place, value) of each token: ``open`` tags, ``close`` tags, ``text``.

    The place is the path of open elements with their names. An element that can't
    hold another block (p) ends where one begins."""
    path: list[str] = []
    for m in TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if m[1] or (not tag and m[0][:1] == "<" and m[0][1:2] in "!?"):
            continue
        if not tag:
            yield "text", "/".join(path), m[0]
        elif m[2]:
            names = [e.split(".")[0] for e in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            yield "close", "/".join(path), tag
        else:
            if tag in BLOCKS and "p" in (inner := [e.split(".")[0] for e in path]):
                del path[len(inner) - 1 - inner[::-1].index("p") :]
            named = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])).lower()
            entry = ".".join([tag, *named.replace("/", " ").split()])
            yield "open", "/".join([*path, entry]), tag
            if tag not in VOID and not m[4].endswith("/"):
                path.append(entry)


def _key(kind: str, place: str, value: str) -> int:
    """A stable hash of a token; the text of a text token is part of it."""
    from zlib import adler32, crc32

    data = f"{kind}\n{place}\n{' '.join(value.split()) if kind == 'text' else ''}".encode()
    return (crc32(data) << 31) ^ adler32(data)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page with their counts, and a hash of them all as its content."""
    for batch in batches:
        for part in slices(batch, "html"):
            contents, keys, numbers = [], [], []
            for page in part.column("html").to_pylist():
                counts = Counter(_key(*t) for t in tokens(page) if t[0] != "close" and t[2].strip())
                both = np.array([*zip(*sorted(counts.items()), strict=True)] or [[], []], np.int64)
                keys.append(both[0])
                numbers.append(both[1])
                contents.append(int.from_bytes(blake2b(both.tobytes(), digest_size=8).digest(), "little", signed=True))
            columns = [pa.array(contents, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(numbers, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("host"), *columns], ["host", "content", "tokens", "counts"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens of each host's template, where it has enough pages.

    Pages with the same content count once: copies of an article would make it look
    like a template. Of the classes that nearly all pages have, those with one token
    are left out: it takes two that always occur together to tell a template from a
    common phrase.
    """
    seen = pages.mapInArrow(_occurrences, "host string, content long, tokens array<long>, counts array<long>")
    different = stored(seen.dropDuplicates(["host", "content"]), "page-tokens")
    each = different.select("host", "content", F.explode(F.arrays_zip("tokens", "counts")).alias("t"))
    # Half of the bits, so that sums over billions of pages stay exact.
    share = F.col("t.counts") * F.col("content").bitwiseAND(F.lit(0xFFFFFFFF))
    found = each.groupBy("host", F.col("t.tokens").alias("token")).agg(F.sum(share).alias("vector"), F.count("*").alias("pages"))
    sizes = different.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= LEAST_PAGES)
    common = found.join(sizes, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all"))
    classes = common.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def _aside(place: str) -> bool:
    """Whether any element of a path is apart from the main text, by its tag or names."""
    entries = [e.split(".") for e in place.split("/")]
    inside = False
    for tag, *names in entries:
        if tag in ASIDE or (tag == "header" and not inside) or any(ASIDE_NAMES & set(re.split(r"[-_]+", n)) for n in names):
            return True
        inside = inside or tag in ("article", "main")
    return False


def main_text(page: str, template: set[int]) -> str:
    """The text in the slots of the article: a line for each block."""
    found: list[tuple[bool, str]] = []
    parts: list[str] = []
    main = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((main, text))
        parts.clear()

    asides: dict[str, bool] = {}
    for kind, place, value in tokens(page):
        if kind == "text":
            if place not in asides:
                asides[place] = _aside(place)
            if not asides[place] and _key(kind, place, value) not in template:
                main = "article" in place or "main" in place.replace(".", "/").split("/")
                parts.append(value)
        elif value in BLOCKS:
            close()
        elif value == "br":
            parts.append(" ")
    close()
    chosen = any(m for m, _ in found)
    return "\n".join(t for m, t in found if m or not chosen)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host, template = None, set()
    for batch in batches:
        for part in slices(batch, "html"):
            texts = []
            for k, (page, own) in enumerate(zip(part.column("html").to_pylist(), part.column("host").to_pylist(), strict=True)):
                if own != host:  # the pages of a host mostly come together
                    host, template = own, set(part.column("template")[k].as_py() or ())
                texts.append(main_text(page, template))
            sizes = pa.array(np.array([len(t) for t in texts], np.int64))
            columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): page_id, url, text and n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out, and so is text that the host's template repeats. A null or
    empty page has an empty text. Pages without a host, or of a host with few pages,
    are read by their elements alone.
    """
    kept = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("host", host_of(F.col("url")))
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int"))
    copies = templates(kept.where("host <> ''").select("host", "html")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    found = dealt.join(copies, ["host", "part"], "left").select("page_id", "url", "html", "host", "template")
    return found.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
