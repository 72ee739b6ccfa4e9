"""How much the sources of a language differ in the words that they use.

Comparing all sources over all terms is a cube: source by source by term. It is cut into
cells (block of sources, block of sources, block of terms). A task owns a cell and needs only
the counts of its two blocks of sources for its block of terms, so no task sees a whole source
or a whole vocabulary. What the cells of one pair of sources find is then added up.

A source uses a term at a rate of ``1 + floor(10**9 * (count + 1) / (total + terms))``. A rate p
diverges from a rate q by ``floor((p - q)**2 / q)``. All of it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.tables import stored
from skymart.llm.words import slices

# Documents of a language that have a term at least.
LEAST_DOCUMENTS = 3
# Edges of a cell: about so many sources and terms.
SOURCES, TERMS = 16, 1 << 14
# Terms reported for each source.
REPORTED = 200
# Text bytes counted at a time. The arrays for it take about 40 times as much.
SLICE_BYTES = 4 << 20

COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"

# Terms are runs of ASCII letters and of anything beyond ASCII; A-Z become a-z, the rest 0.
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of all texts in order, and the text that each one is in."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1] - offsets[0]
    borders = borders[borders < len(letters)]
    begins[borders] = inside[borders]
    letters, starts = letters[inside], np.flatnonzero(begins)
    ends = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    owners = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return owners, terms.dictionary_encode()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many documents, terms occur in each (lang, source) of a slice."""
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            owners, terms = _terms(part.column("text"))
            if not len(owners):
                continue
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            many = len(terms.dictionary)
            uses, n = np.unique(owners * many + terms.indices.to_numpy(), return_counts=True)
            keys, place = np.unique(group[uses // many] * many + uses % many, return_inverse=True)
            group = keys // many
            columns = [
                langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                terms.dictionary.take(pa.array(keys % many)).cast(pa.string()),
                pa.array(np.bincount(place, n).astype(np.int64)),
                pa.array(np.bincount(place)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def rates(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Rates of ``counts`` in sources with these ``totals``, by long division: a count times
    10**9 need not fit a long."""
    left, out = counts + 1, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, totals + terms)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _slice(rows: pd.DataFrame, terms: pd.Index) -> tuple[pd.DataFrame, np.ndarray]:
    """The sources of a slice, and their counts of ``terms`` as a matrix."""
    named = rows["term"].notna()
    heads, rows = rows[~named].sort_values("source"), rows[named]
    counts = np.zeros((len(heads), len(terms)), np.int64)
    counts[np.searchsorted(heads["source"], rows["source"]), terms.get_indexer(rows["term"])] = rows["n"]
    return heads, counts


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """All that a cell finds: a part of the divergence of each pair, and the terms that a
    source uses more than its language does.

    ``rows`` has one without term for each source (n: its total, lang_n: that of the language,
    terms: how many the language has), and one for each term that a source has.
    """
    lang, first, second, block = key
    terms = pd.Index(rows["term"].dropna().unique())
    heads, counts = _slice(rows[rows["side"] == 0], terms)
    others, other_counts = (heads, counts) if first == second else _slice(rows[rows["side"] == 1], terms)
    if not len(heads) or not len(others):
        return pd.DataFrame(columns=["lang", "source", "part", "item", "value"])
    many, found = int(heads["terms"].iloc[0]), []
    if many:
        # The last column stands for the terms that no source here has.
        p, q = (
            rates(np.pad(c, ((0, 0), (0, 1))), h["n"].to_numpy()[:, None], many) for h, c in ((heads, counts), (others, other_counts))
        )
        times = np.append(np.ones(len(terms), np.int64), (many if block == 0 else 0) - len(terms))
    for k, name in enumerate(heads["source"]):
        there = divergence(p[k], q) @ times if many else 0
        found.append(pd.DataFrame({"source": name, "part": "pair", "item": others["source"], "value": there}))
        if first != second:
            back = divergence(q, p[k]) @ times if many else 0
            found.append(pd.DataFrame({"source": others["source"], "part": "pair", "item": name, "value": back}))
        elif len(terms):
            usual = rates(_lang_counts(rows, terms), heads["lang_n"].iloc[0], many)
            more = np.flatnonzero((counts[k] > 0) & (p[k, :-1] > usual))
            value = divergence(p[k, more], usual[more])
            top = pd.DataFrame({"source": name, "part": "term", "item": terms[more], "value": value})
            # Python compares code points, which order texts as their UTF-8 bytes do.
            found.append(top.sort_values(["value", "item"], ascending=[False, True]).head(REPORTED))
    out = pd.concat(found)
    return out[(out["part"] == "term") | (out["source"] != out["item"])].assign(lang=lang)


def _lang_counts(rows: pd.DataFrame, terms: pd.Index) -> np.ndarray:
    once = rows.dropna(subset="term").drop_duplicates("term")
    out = np.zeros(len(terms), np.int64)
    out[terms.get_indexer(once["term"])] = once["lang_n"]
    return out


def _kept_terms(docs: DataFrame) -> DataFrame:
    """Counts of each source for the terms of its language, with the count of the language
    and ``new``, which is 1 in one row of each term."""
    counts = docs.mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    return counts.select(
        "lang",
        "source",
        "term",
        "n",
        F.sum("n").over(everywhere).alias("lang_n"),
        F.sum("docs").over(everywhere).alias("lang_docs"),
        (F.col("source") == F.min("source").over(everywhere)).cast("long").alias("new"),
    ).where(F.col("lang_docs") >= LEAST_DOCUMENTS)


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare every source in ``docs`` (text, lang, source) with the others of its language,
    and with the language as a whole.

    Returns lang, source, part, item, value and rank. Part ``pair``: item is another source,
    value how far this one's rates diverge from its. Part ``term``: item is one of the
    ``REPORTED`` terms that this source uses most above the rate of its language. Ranks go from
    1 by falling value, then by item. NULL in any column counts as empty text. Sources
    without terms are compared like others. Repeated rows count each time. An empty table
    gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = stored(_kept_terms(docs), "kept-terms")
    sources = docs.select("lang", "source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
    heads = sources.join(totals, ["lang", "source"], "left").na.fill(0)
    langs = heads.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.sum("new").alias("terms"), F.count("*").alias("sources"))
    heads = stored(heads.drop("new").join(langs, "lang"), "source-totals")

    most = heads.agg(F.max("sources").alias("sources"), F.max("terms").alias("terms")).first()
    source_blocks, term_blocks = (-(-(n or 1) // size) or 1 for n, size in ((most["sources"], SOURCES), (most["terms"], TERMS)))
    block = F.pmod(F.xxhash64("source"), F.lit(source_blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(source_blocks - 1))).alias("other")
    columns = ["lang", "source", "term", "n", "lang_n", "terms", "term_block"]
    rows = kept.select("*", F.lit(0).cast("long").alias("terms"), F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int").alias("term_block"))
    every = F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1))).alias("term_block")
    rows = rows.select(columns).unionByName(heads.select("*", F.lit(None).cast("string").alias("term"), every).select(columns))
    cells = rows.select(*columns, block.alias("own"), other).select(
        *columns,
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    found = cells.groupBy("lang", "first", "second", "term_block").applyInPandas(_compare, FOUND)
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return whole.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= REPORTED))
