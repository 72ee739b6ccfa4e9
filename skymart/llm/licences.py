"""Find licence notices in documents: a trained classifier of paragraphs.

Each paragraph, and each window of a long one, is the set of its hashed words and word pairs. A sparse logistic
regression gives it a licence family or none. A family counts if its probability
reaches a threshold learnt on notices held out of the fit, and if the words agree with
a known notice of the family; other paragraphs that look like a licence are unknown.
Paragraphs are scored by column expressions with the few weights that aren't zero.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.licence_notices import NOTICES, OTHER

# Hashed words and pairs. Paragraphs of the documents that show what isn't a licence:
# so many at most, from the documents with the smallest hashes of their texts.
SIZE, ORDINARY_PARAGRAPHS = 4096, 1_000
# Copies of each notice to learn from, each without some of its words.
COPIES = 12
# Share of the right predictions on held-out copies that the threshold lets through,
# and of words in common that confirms a family.
ACCEPTED, AGREEMENT = 0.95, 0.6
# Words in common below which a paragraph isn't a licence at all.
RESEMBLANCE = 0.2
# Words of a long paragraph that are judged together, about a short notice and what is
# beside it. Windows overlap by half.
WINDOW = 16
NONE, UNKNOWN = "none", "unknown"


def words_of(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def terms_of(words: Column) -> Column:
    """Distinct slots of the words and of pairs of neighbours."""
    hashes = F.transform(words, lambda w: F.crc32(w.cast("binary")))
    pairs = F.zip_with(hashes, F.slice(hashes, 2, 2**31 - 1), lambda a, b: a.bitwiseXOR(F.shiftleft(F.coalesce(b, F.lit(0)), 1)))
    return F.array_distinct(F.transform(F.concat(hashes, pairs), lambda h: (h % SIZE).cast("int")))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def _training(docs: DataFrame, families: list[str]) -> DataFrame:
    """Copies of the notices, and ordinary paragraphs: text, label, held."""
    spark = docs.sparkSession
    rows = [(t, families.index(f)) for f, texts in {NONE: OTHER, **NOTICES}.items() for t in texts]
    copies = spark.createDataFrame(rows, "text string, label int").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES))))
    some = F.filter(F.split("text", " "), lambda w, i: (F.col("copy") < 2) | (F.xxhash64(w, i, F.col("copy")) % 6 != 0))
    copies = copies.select(F.array_join(some, " ").alias("text"), "label", (F.col("copy") % 3 == 1).alias("held"))
    known = F.lit([w for texts in NOTICES.values() for t in texts for w in t.lower().split() if "licens" in w or "rights" in w])
    # The hashes are sorted without the texts, which would pile up in one task.
    digest = F.xxhash64("text")
    last = docs.select(digest.alias("h")).distinct().orderBy("h").limit(ORDINARY_PARAGRAPHS).agg(F.max("h")).first()[0] or 0
    ordinary = docs.where(digest <= last).dropDuplicates(["text"])
    ordinary = _paragraphs(ordinary).where(~F.arrays_overlap(F.split(F.lower("text"), " "), known))
    ordinary = ordinary.orderBy(F.xxhash64("text"), "text").limit(ORDINARY_PARAGRAPHS)
    return copies.union(ordinary.select("text", F.lit(families.index(NONE)), (F.crc32("text") % 3 == 1)))


def _places(hashes: Column, place: Column) -> Column:
    """The numbers of each word's slot, and of each pair's that begins at a word; 0 if unused."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, 2**31 - 1), lambda a, b: a.bitwiseXOR(F.shiftleft(F.coalesce(b, F.lit(0)), 1)))
    return F.array(*[F.transform(x, lambda h: F.get(place, (h % SIZE).cast("int"))) for x in (hashes, pairs)])


def _agreement(notice: Column, words: Column) -> Column:
    """Share of words in common of a notice and a paragraph, or the best part of it that
    is as long as the notice."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - F.size(notice) + 1, F.lit(1)))
    parts = F.concat(F.array(words), F.transform(starts, lambda i: F.slice(words, i, F.size(notice))))
    return F.array_max(F.transform(parts, lambda p: F.size(F.array_intersect(notice, p)) / F.size(F.array_union(notice, p))))


def _looked_up(values: list[float]) -> Column:
    """A constant array, sent as one text."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def find_licences(docs: DataFrame) -> DataFrame:
    """Paragraphs of documents (doc_id, text) that are licence notices.

    Returns doc_id, paragraph (its line number, from 0), text, family,
    probability and agreement, the share of words that it, or the best part of it, has in
    common with the nearest notice of the family. Null and empty texts, and tables, give no rows;
    repeated rows give repeated results.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    families = [NONE, *NOTICES]
    slots = F.transform(F.sequence(F.lit(0), F.lit(SIZE - 1)), lambda i: F.array_contains("terms", i).cast("double"))
    training = _training(docs, families).withColumn("terms", terms_of(words_of(F.col("text")))).repartition(4)
    training = training.select("label", "held", array_to_vector(slots).alias("features")).cache()
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60, standardization=False).fit(
        training.where("not held")
    )
    tried = model.transform(training.where("held and label > 0")).where("prediction = label")
    sure = tried.select(F.array_max(vector_to_array("probability")).alias("p"))
    threshold = sure.agg(F.percentile("p", F.lit(1 - ACCEPTED)).alias("p")).first()["p"] or 0.5
    training.unpersist()

    weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    used = [k for k in range(SIZE) if abs(weights[:, k]).max() > 1e-6]
    # place: a slot's number among the used ones, from 1, or 0.
    number = {k: n for n, k in enumerate(used, 1)}
    place = F.split(F.lit(",".join(str(number.get(k, 0)) for k in range(SIZE))), ",").cast("array<int>")

    def logit(row: list[float], start: float, found: Column) -> Column:
        own = _looked_up([0.0, *row])
        return F.aggregate(found, F.lit(start), lambda total, n: total + F.get(own, n))

    def where_first(value: Column, holds) -> Column:
        """``value`` in the rows where ``holds(value)``. Exploded, it is computed once; a
        filter on the column would compute it again wherever it is pushed."""
        return F.explode(F.filter(F.array(value), holds))

    def logits(found: Column) -> Column:
        return F.array(*[logit(row[used], float(b), found) for row, b in zip(weights, bias, strict=True)])

    # The most that any words of a paragraph can speak for a licence. Only where this
    # exceeds 0 can a window of it be one.
    gain = (weights[1:] - weights[0]).max(0).clip(0)[used]
    most = float((bias[1:] - bias[0]).max())
    hashes = F.transform(words_of(F.col("text")), lambda w: F.crc32(w.cast("binary")))
    scored = (
        _paragraphs(docs)
        .select("*", where_first(hashes, lambda h: F.size(h) > 0).alias("hashes"))
        .select("doc_id", "paragraph", "text", where_first(_places(F.col("hashes"), place), lambda n: logit(gain, most, F.flatten(n)) > 0).alias("found"))
        .withColumn("n", F.size(F.col("found")[0]))
    )
    # The whole paragraph and windows of it, as a notice may stand inside other text.
    starts = F.sequence(F.lit(0), F.greatest(F.col("n") - WINDOW // 2 - 1, F.lit(0)), F.lit(WINDOW // 2))
    windows = F.concat(
        F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("size"))),
        F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(WINDOW).alias("size"))),
    )

    def slots_in(window: Column) -> Column:
        own = [F.slice(F.col("found")[k], window["start"] + 1, window["size"] - k) for k in (0, 1)]
        return F.filter(F.array_distinct(F.concat(*own)), lambda n: n > 0)

    tried = F.transform(F.transform(windows, slots_in), logits)
    # Of the windows that look like a licence, the one that does so most clearly.
    clearest = F.array_max(F.transform(tried, lambda x: F.struct((F.array_max(x) - F.get(x, F.lit(0))).alias("lead"), x.alias("logits"))))
    scored = (
        scored.select("doc_id", "paragraph", "text", where_first(clearest, lambda c: c["lead"] > 0).alias("clearest"))
        .select("doc_id", "paragraph", "text", F.col("clearest.logits").alias("logits"))
        .select("*", F.array_max("logits").alias("best"), F.explode(F.array(words_of(F.col("text")))).alias("words"))
    )
    total = F.aggregate("logits", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))
    family = F.get(F.lit(families), F.array_position("logits", F.col("best")).cast("int") - 1)
    notices = F.create_map(*[x for f, texts in NOTICES.items() for x in (F.lit(f), F.array(*[words_of(F.lit(t)) for t in texts]))])
    alike = F.transform(F.element_at(notices, F.col("guess")), lambda n: _agreement(n, F.col("words")))
    judged = scored.withColumns({"probability": 1 / total, "guess": family}).withColumn("agreement", F.array_max(alike))
    sure = (F.col("probability") >= threshold) & (F.col("agreement") >= AGREEMENT)
    return judged.where(F.col("agreement") >= RESEMBLANCE).select(
        "doc_id", "paragraph", "text", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"), "probability", "agreement"
    )
