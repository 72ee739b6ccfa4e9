"""Winnowed fingerprints of texts, in column expressions only.

Every run of GRAM words has a rolling hash. Of each WINDOW hashes in a row the least
is kept, the rightmost of equal ones, with its position. Two texts that share
GRAM + WINDOW - 1 words in a row therefore always share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 8
# Letters of scripts without spaces, each a word: Thai and Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}])"
# Modulus of the rolling hash. A hash and its position fit one 64-bit number.
PRIME, FACTOR, PLACES = 2_147_483_647, 1_000_003, 2**31
# Documents in a range of neighbours, and ranges at most (a power of two).
RANGE_ROWS, MOST_RANGES = 1_000, 4_096


def picks(text: Column) -> Column:
    """The kept (hash, position) pairs of ``text``, each in one long; none without words.

    A text with fewer than GRAM words has one hash, of all its words."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    words = F.filter(F.split(spaced, "\\s+"), lambda w: w != "")
    some = F.filter(F.array(words), lambda w: F.size(w) > 0)

    def roll(hashes: Column, i: Column) -> Column:
        value = F.lit(0).cast("long")
        for k in range(GRAM):
            value = (value * FACTOR + F.coalesce(F.get(hashes, i + k), F.lit(0))) % PRIME
        return value * PLACES + (PLACES - 1 - i)

    def from_words(words: Column) -> Column:
        return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(PRIME))

    def from_hashes(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - GRAM, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: roll(hashes, i))

    def from_grams(grams: Column) -> Column:
        last = F.greatest(F.size(grams) - WINDOW, F.lit(0))
        return F.array_distinct(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.least(*[F.get(grams, i + k) for k in range(WINDOW)]))
        )

    # A transform of one element names a value, so that it is computed once.
    for step in (from_words, from_hashes, from_grams):
        some = F.transform(some, step)
    return F.coalesce(F.get(some, F.lit(0)), F.array().cast("array<bigint>"))


def hashes_of(picked: Column) -> Column:
    return F.array_distinct(F.transform(picked, lambda p: F.shiftright(p, 31)))


def positions_of(picked: Column) -> Column:
    """The first word of each kept hash, from 0."""
    return F.transform(picked, lambda p: (PLACES - 1 - p % PLACES).cast("int"))


def fingerprint(picked: Column) -> Column:
    return F.array_join(F.transform(picked, lambda p: F.lower(F.hex(F.shiftright(p, 31)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two texts' kept hashes; 1 for two texts without any."""
    shared = F.size(F.array_intersect(one, other))
    return F.coalesce(F.try_divide(shared, F.size(one) + F.size(other) - shared), F.lit(1.0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with next: a struct of ``columns`` of the next document by doc_id, and of
    the first for the last. Null ids come first, rows with equal ids in order of text.

    The ids are cut into ranges that begin with ids which exist. The first document
    of a range is also sent to the range before, so neighbours meet with one shuffle.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    size = docs.agg(F.count("*").alias("n"), F.min(key).alias("least")).first()
    ranges = min(MOST_RANGES, size["n"] // RANGE_ROWS + 1)
    cuts: list[int] = []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        cuts = sorted({*docs.agg(F.percentile_approx(key, shares, 100 * ranges).alias("c")).first()["c"]} - {size["least"]})
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(2**k) for k in reversed(range(MOST_RANGES.bit_length()))])
    own = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= F.col("key"), at + step).otherwise(at)
    )
    guest = (
        F.when(F.col("key") == F.lit(size["least"]), F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("turn")))
        .when(F.array_contains(listed, F.col("key")), F.struct((F.col("own") - 1).alias("range"), F.lit(1).alias("turn")))
    )
    placed = docs.withColumn("key", key).withColumn("own", own)
    host = F.struct(F.col("own").alias("range"), F.lit(0).alias("turn"))
    placed = placed.withColumn("place", F.explode(F.filter(F.array(host, guest), lambda p: p.isNotNull())))
    order = Window.partitionBy("place.range").orderBy("place.turn", "key", F.xxhash64("text"))
    following = placed.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.where("place.turn = 0").drop("key", "own", "place")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document (doc_id, text) and of an edited copy, whose last
    quarter is replaced by the beginning of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, the
    likeness of the text to the edited one (near_edited) and to the next document
    (near_next), and the positions of the kept hashes. A null text is an empty one.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = with_next(texts.withColumn("picked", picks(F.col("text"))), ["text", "picked"])
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next.text", F.lit(1), cut))
    both = known.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "picked", F.col("next.picked").alias("next"), edited.alias("edited")
    ).withColumn("edited_picked", picks(F.col("edited")))
    sets = both.withColumns(
        {"own": hashes_of(F.col("picked")), "after": hashes_of(F.col("next")), "changed": hashes_of(F.col("edited_picked"))}
    )
    return sets.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("picked")).alias("fingerprint"),
        fingerprint(F.col("edited_picked")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"),
        positions_of(F.col("picked")).alias("positions"),
    )
