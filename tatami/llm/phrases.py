"""Phrases whose words stand together more often than chance would have it.

Most runs of words occur once, and all of them together are several times as many as the words, so
they are not shuffled one by one:

1. Every task counts short fingerprints of the phrases in its texts. Fingerprints are dealt into
   hash partitions, and each task's counts for one partition are a small compressed summary.
2. The summaries of a partition are merged as Misra and Gries do: beyond a capacity, the same number
   is taken from all counters, and those that reach zero go. The capacity exceeds the partition's
   occurrences divided by the least wanted count, so whatever occurs that often keeps a counter.
3. The surviving fingerprints become a filter of fixed size. A second pass over the texts counts
   only phrases that pass it, now with their words. Their hashes are 64 bits long.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatami.llm.common import RangeHash, mixed, saved, whole_text
from tatami.session import ensure_package_on_executors

LONGEST = 5
BREAKS = b".,;:!?\n\x0b\x0c\r"
LOT_BYTES = 4_000_000
SUMMARY_PHRASES = 6_000_000
COUNTED_PHRASES = 1_000_000
PART_PHRASES = 1 << 25
FILTER_BITS = 27
_STEP = np.uint64(0x9E3779B97F4A7C15)

_KIND = np.zeros(256, np.int8)  # 0 in words, 1 between words, 2 between pieces
_KIND[list(b" \t")] = 1
_KIND[list(BREAKS)] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_lots(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts of about LOT_BYTES; a longer text is cut where a piece ends."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            start = 0
            while start < len(text):
                end = len(text)
                if end - start > LOT_BYTES:
                    # No phrase crosses a break. A piece that is longer than a lot stays whole.
                    cut = max(text.rfind(mark, start, start + LOT_BYTES) for mark in map(bytes, zip(BREAKS)))
                    later = [at for mark in map(bytes, zip(BREAKS)) if (at := text.find(mark, start + LOT_BYTES)) >= 0]
                    end = cut + 1 if cut >= start else min(later, default=len(text) - 1) + 1
                langs.append(lang)
                texts.append(text[start:end])
                size += end - start
                start = end
                if size >= LOT_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class Phrases:
    """All phrases of some texts, by their number of words and their first word."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.bytes = b"\n".join(texts)
        data = np.frombuffer(self.bytes, np.uint8)
        kinds = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], kinds != 0, [True]))))
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        self.owner = np.searchsorted(begins, self.starts, "right") - 1
        self.langs = langs
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        self.words = RangeHash(_LOWER[data]).of(self.starts, self.ends) + np.array([self.salts[x] for x in langs], np.uint64)[self.owner]

    def hashes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, a hash per start, and whether the phrase lies within one piece."""
        found = self.words
        for size in range(1, LONGEST + 1):
            reach = len(self.words) - size + 1
            if reach < 1:
                return
            if size > 1:
                found = mixed(found[:reach] * _STEP + self.words[size - 1 :])
            yield size, found, self.piece[:reach] == self.piece[size - 1 :]

    def totals(self) -> tuple[np.ndarray, np.ndarray, list[str], list[str]]:
        """For each language a hash, its number of words, its name and the empty phrase."""
        each = np.bincount(self.owner, minlength=len(self.langs))
        langs = list(self.salts)
        n = np.array([each[[x == lang for x in self.langs]].sum() for lang in langs], np.int64)
        return np.array(list(self.salts.values()), np.uint64), n, langs, [""] * len(langs)

    def text(self, start: int, size: int) -> str:
        return b" ".join(self.bytes[self.starts[start] : self.ends[start + size - 1]].lower().split()).decode()


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.concatenate((first, [len(values)])))


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers compressed byte plane by byte plane: the high bytes of small numbers cost nothing."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def merged(summaries: Iterable[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Values with a counter after all summaries, the counters, and the most that any has lost.

    At most ``capacity`` values stay. What is taken from one counter is taken from more than
    ``capacity`` of them, so the loss is below the sum of all counts divided by ``capacity``.
    """
    values, counts, lost = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def settle() -> None:
        nonlocal values, counts, lost
        together = np.concatenate([values, *(v for v, _ in waiting)])
        amounts = np.concatenate([counts, *(c for _, c in waiting)])
        waiting.clear()
        order = np.argsort(together, kind="stable")
        together = together[order]
        first = np.flatnonzero(np.concatenate(([True], together[1:] != together[:-1])))
        values, counts = together[first], np.add.reduceat(amounts[order], first)
        if len(counts) > capacity:
            least = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
            lost += int(least)
            kept = counts > least
            values, counts = values[kept], counts[kept] - least

    for summary in summaries:
        waiting.append(summary)
        if sum(len(v) for v, _ in waiting) > 3 * capacity + 1_000_000:
            settle()
    if any(len(v) for v, _ in waiting):
        settle()
    return values, counts, lost


def _survivors(docs: DataFrame, least: int, slack: int) -> tuple[np.ndarray, int, int]:
    """A bitmap over the top bits of phrase hashes, set for every phrase that occurs ``least`` times.

    With it come the number of these bits, and of those that name a hash partition.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    phrases = LONGEST * size // 5 + 1
    # About 8 fingerprints for each phrase; every partition has the same share of them.
    bits = max(16, math.ceil(math.log2(8 * phrases)))
    part_bits = min(bits - 8, max(5, math.ceil(math.log2(phrases / PART_PHRASES))))
    own_bits = bits - part_bits
    filter_bits = max(part_bits + 3, min(FILTER_BITS, bits))

    def summary(hashes: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = counted(np.concatenate(hashes) >> np.uint64(64 - bits))
        edges = np.searchsorted(values, np.arange((1 << part_bits) + 1, dtype=np.uint64) << np.uint64(own_bits))
        own = (values & np.uint64((1 << own_bits) - 1)).astype(np.uint32)
        rows = [
            (part, int(counts[a:b].sum()), packed(np.diff(own[a:b], prepend=np.uint32(0))), packed(counts[a:b]))
            for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
            if a < b
        ]
        return pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "mass", "gaps", "counts"]).astype({"part": "int32"}))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for lot in text_lots(batches):
            found += [hashes[inside] for _, hashes, inside in Phrases(*lot).hashes()]
            if sum(map(len, found)) > SUMMARY_PHRASES:
                yield summary(found)
                found = []
        if any(map(len, found)):
            yield summary(found)

    def surviving(rows: pd.DataFrame) -> pd.DataFrame:
        capacity = slack * int(rows["mass"].sum()) // least + 1
        each = ((np.cumsum(unpacked(g), dtype=np.uint32), unpacked(c).astype(np.int64)) for g, c in zip(rows["gaps"], rows["counts"], strict=True))
        values, counts, lost = merged(each, capacity)
        values = values[counts + lost >= least]
        marks = np.zeros(1 << (filter_bits - part_bits), bool)
        marks[values >> np.uint32(bits - filter_bits)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    dealt = docs.mapInArrow(summaries, "part int, mass long, gaps binary, counts binary")
    found = np.zeros((1 << part_bits, 1 << (filter_bits - part_bits - 3)), np.uint8)
    for row in dealt.groupBy("part").applyInPandas(surviving, "part int, marks binary").toLocalIterator():
        found[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return found.ravel(), filter_bits, part_bits


# Hashes of phrases, their counts, languages and words.
Counts = tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]


def summed(counts: list[Counts]) -> Counts:
    """All counts as one, by ascending hash, each phrase once."""
    names, n = (np.concatenate([c[k] for c in counts]) for k in (0, 1))
    names, first, each = np.unique(names, return_index=True, return_inverse=True)
    sums = np.zeros(len(names), np.int64)
    np.add.at(sums, each, n)
    return names, sums, *(pa.concat_arrays([c[k] for c in counts]).take(pa.array(first)) for k in (2, 3))


def count_phrases(docs: DataFrame, least: int = 100, slack: int = 10) -> DataFrame:
    """``lang, phrase, n`` of every phrase of 1 to LONGEST words with at least ``least`` occurrences.

    The phrase '' stands for all words of its language. ``docs`` has ``lang`` and ``text``, neither
    null, the text as bytes. ``slack`` is how many times larger than necessary the summaries are:
    more of them need not be counted again.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    marks, filter_bits, part_bits = _survivors(docs, least, slack)
    shared = spark.sparkContext.broadcast(marks.tobytes())  # 2 ** FILTER_BITS bits, however many phrases there are

    def lot_counts(phrases: Phrases, known: np.ndarray) -> Iterator[Counts]:
        names, n, langs, texts = phrases.totals()
        yield names, n, pa.array(langs, pa.string()), pa.array(texts, pa.string())
        parts = None
        for size, hashes, inside in phrases.hashes():
            at = hashes >> np.uint64(64 - filter_bits)
            passed = inside & ((known[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128) != 0)
            if parts is not None:
                # Both shorter phrases within a frequent one are as frequent.
                passed &= parts[:-1] & parts[1:]
            parts = passed
            rows = np.flatnonzero(passed)
            names, first, n = np.unique(hashes[rows], return_index=True, return_counts=True)
            first = rows[first].tolist()
            langs = pa.array([phrases.langs[phrases.owner[i]] for i in first], pa.string())
            yield names, n, langs, pa.array([phrases.text(i, size) for i in first], pa.string())

    def dealt_rows(found: Counts) -> pa.RecordBatch:
        part = found[0] >> np.uint64(64 - part_bits)
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        columns = [pa.array(found[0].view(np.int64)), pa.array(found[1]), *found[2:]]
        lists = [pa.ListArray.from_arrays(edges.astype(np.int32), c) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]].astype(np.int32)), *lists], ["part", "name", "n", "lang", "phrase"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(shared.value, np.uint8)
        found: list[Counts] = []
        for lot in text_lots(batches):
            found = [summed([*found, *lot_counts(Phrases(*lot), known)])]
            if len(found[0][0]) > COUNTED_PHRASES:
                yield dealt_rows(found.pop())
        if found:
            yield dealt_rows(found[0])

    def added(rows: pa.Table) -> pa.Table:
        names, n, langs, texts = (pa.concat_arrays([x.flatten() for x in rows[c].chunks]) for c in ("name", "n", "lang", "phrase"))
        _, n, langs, texts = summed([(names.to_numpy().view(np.uint64), n.to_numpy(), langs, texts)])
        return pa.table({"lang": langs, "phrase": texts, "n": n})

    # One row per task and hash partition carries all its counts.
    dealt = docs.mapInArrow(counts, "part int, name array<long>, n array<long>, lang array<string>, phrase array<string>")
    found = dealt.groupBy("part").applyInArrow(added, "lang string, phrase string, n long")
    return found.where((F.col("n") >= least) | (F.col("phrase") == ""))


def _joined(phrases: DataFrame, counts: DataFrame, phrase: str, name: str) -> DataFrame:
    """``phrases`` with the count of the words in its column ``phrase``."""
    return phrases.join(counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(name)), ["lang", phrase])


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, nested_percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are split into pieces at punctuation marks and line ends, and pieces at spaces and tabs
    into words, A-Z in lower case. A phrase of 2 to LONGEST words needs ``least`` occurrences, a.
    Cut in two, its parts occur l and r times among the n words of the language; score is how many
    thousand times as often they stand together as by chance, rounded down, at the cut where that is
    least. A phrase inside a longer one that has ``nested_percent`` per cent of its occurrences or
    more is left out. Ranks go by score, then a, then the phrase. Null languages count as ``und``;
    null and empty texts have no words. Repeated rows count again. Other columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().cast("binary").alias("text"))
    counts = saved(count_phrases(texts, least), "phrases")
    words = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase <> ''").withColumn("words", words).where("words > 1").withColumnRenamed("n", "a")

    def first(size: int | Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), 1, size), " ")

    def rest(size: int | Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), size + 1, LONGEST), " ")

    # If a longer phrase covers this one, so does one that is longer by a single word.
    inner = phrases.where("words > 2").select("lang", "a", F.explode(F.array(first(F.col("words") - 1), rest(F.lit(1)))).alias("phrase"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ones = phrases.join(covers, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {nested_percent} * a").drop("longer")

    cuts = open_ones.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", first(F.col("cut"))).withColumn("right", rest(F.col("cut")))
    cuts = _joined(_joined(cuts, counts, "left", "l"), counts, "right", "r")
    totals = counts.where("phrase = ''").select("lang", "n")
    wide = {c: f"CAST({c} AS DECIMAL(18,0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    best = (
        cuts.join(totals, "lang")
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
