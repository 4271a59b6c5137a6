"""Benchmark passages in training documents, near copies included.

Documents are read through windows as long as a benchmark item, placed wherever they share a
shingle with one. SimHash fingerprints of windows and items are cut into one block more than
the radius, so any two within the radius agree on a block: equal blocks give the candidates.
An exact comparison of the weighted shingles decides. Shingles are runs of five words, words
are runs of letters and digits in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import saved, small_side, text_key

SHINGLE = 5
BITS = 64
# Fingerprints of texts with similarity 0.8 differ in 10 of 64 bits on average, with a standard
# deviation of 3; this radius leaves out 1 in 10,000 of them.
RADIUS = 21


def shingles(text: str) -> Column:
    """Hashes of all runs of five words, by position; null for shorter texts.

    The words are bound to a lambda variable: as a column of their own, the optimizer would
    copy the splitting of the text into every filter on the shingles, once per shingle.
    """

    def runs(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
        hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
        return F.when(F.size(words) >= SHINGLE, hashes)

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.element_at(F.transform(F.array(words), runs), 1)


def fingerprint(shingles: str) -> Column:
    """Bit b is set when most shingles have it set; a shingle weighs as often as it occurs."""

    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda all_bits, b: all_bits.bitwiseOR(bit(b)))


def blocks(print_column: str) -> Column:
    """The fingerprint as ``RADIUS + 1`` numbered blocks of three bits or two."""
    cuts = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    parts = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned(print_column, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
        )
        for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    return F.inline(F.array(*parts))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over all shingles, each counted as often as it occurs."""

    def times(values: str, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", item_column: str = "item_id"
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: each document's best match per item.

    Texts are compared whole. Null texts, and documents or items with fewer than five words,
    match nothing. Documents with equal texts match alike; rows that repeat give one row for
    each. Items that repeat under one id count once. first_word counts from 0.
    """
    items = benchmark.select(F.col(item_column).alias("item"), shingles("text").alias("shingles")).distinct()
    items = saved(items.where("shingles IS NOT NULL").withColumn("print", fingerprint("shingles")).withColumn("n", F.size("shingles")), "items")
    places = items.select("n", F.posexplode("shingles").alias("at", "shingle")).distinct()

    texts = docs.select(text_key().alias("key"), "text")
    # The outer form spares a filter on the shingles, which would compute them twice.
    shared = texts.select("key", shingles("text").alias("shingles"))
    shared = shared.select("key", F.size("shingles").alias("all"), F.posexplode_outer("shingles").alias("pos", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("all") - F.col("n")))
    windows = shared.join(small_side(places), "shingle").select("key", "n", start.alias("start")).distinct()
    windows = saved(windows.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "windows")

    read = texts.join(small_side(windows), "key").dropDuplicates(["key"])
    read = read.select("key", shingles("text").alias("shingles"), "windows").select("key", "shingles", F.inline("windows"))
    read = read.withColumn("window", F.slice("shingles", F.col("start") + 1, F.col("n"))).drop("shingles")
    read = saved(read.withColumn("window_print", fingerprint("window")), "window-prints")

    pairs = read.select("*", blocks("window_print")).join(
        items.select("item", "n", "print", "shingles", blocks("print")), ["n", "block", "bits"]
    )
    near = pairs.where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= RADIUS)
    exact = near.withColumn("similarity", weighted_similarity("window", "shingles")).where(F.col("similarity") >= similarity)
    best = exact.groupBy("key", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("best"))
    found = best.select(
        "key", F.col("item").alias(item_column), "best.similarity", (-F.col("best.back")).alias("first_word"), (F.col("best.n") + SHINGLE - 1).alias("n_words")
    )
    found = small_side(saved(found, "matches"))
    return docs.select(F.col(id_column), text_key().alias("key")).join(found, "key").drop("key")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, unchanged."""
    keyed = docs.withColumn("__key", text_key())
    hits = contaminated(docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("__hit"), "text"), benchmark, similarity, "__hit")
    hits = small_side(saved(hits.select("__hit").distinct(), "contaminated"))
    return keyed.join(hits, keyed["__key"] == hits["__hit"], "left_anti").drop("__key")
