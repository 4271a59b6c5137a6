"""How probable a text is under a model of the corpus: prediction by partial matching.

Each byte is predicted from the ``ORDER`` bytes before it. A byte never seen in that context
costs an escape, estimated by the number of distinct bytes seen there, and is then predicted from
a shorter context, from which the bytes already ruled out are excluded. Counts come from all
training texts. A word model with add-one smoothing over the same texts serves as the base line.

The trie of contexts is never held whole. Texts are dealt into shares; each share lists the
contexts and words it holds, receives just their statistics, and scores its texts with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatami.llm.common import saved, whole_text, word_hashes
from tatami.session import ensure_package_on_executors

ORDER = 5
SHARE_BYTES = 16_000_000
TRIE_ROWS = 200_000
# Words are told from byte strings, which take 48 bits, by their top bit.
WORD = np.uint64(1 << 63)
END = WORD


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``ORDER + 1`` bytes up to each byte as one number, and the index of its text.

    A text begins after ``ORDER`` zero bytes and ends with one, which is predicted too.
    """
    gap = bytes(ORDER)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = ORDER + owner * (ORDER - 1) + np.arange(len(owner))
    strings = np.zeros(len(ends), np.uint64)
    for k in range(ORDER + 1):
        strings = (strings << np.uint64(8)) | data[ends - ORDER + k]
    return strings, owner


def words(text: bytes) -> np.ndarray:
    """A number for each word, and one for the end of the text."""
    return np.append(word_hashes(text) | WORD | np.uint64(1), END)


class Level:
    """Counts of all strings of ``size`` bytes that a part of the trie holds, by context."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.strings, self.counts = strings, counts
        _, self.context = np.unique(strings >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(self.context, counts)
        self.distinct = np.bincount(self.context, counts > 0)

    def shorter(self, size: int) -> np.ndarray:
        return self.strings & np.uint64((1 << (8 * size)) - 1)


def log_probabilities(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each string's last byte after the others.

    ``strings`` are sorted and hold all strings that share their last two context bytes.
    ``pairs`` counts all 65,536 pairs of bytes, from which the two shortest contexts follow.
    """
    levels = [Level(strings, counts)]
    for size in range(ORDER, 2, -1):
        shorter, place = np.unique(levels[-1].shorter(size), return_inverse=True)
        levels.append(Level(shorter, np.bincount(place, levels[-1].counts)))
    levels.append(Level(np.arange(1 << 16, dtype=np.uint64), pairs))
    levels.append(Level(np.arange(1 << 8, dtype=np.uint64), pairs.reshape(256, 256).sum(axis=0)))

    result = np.zeros(len(strings))
    open_ = np.ones(len(strings), bool)
    excluded_total, excluded_distinct = np.zeros(len(strings)), np.zeros(len(strings))
    for depth, level in enumerate(levels):
        size = ORDER + 1 - depth
        row = np.searchsorted(level.strings, strings & np.uint64((1 << (8 * size)) - 1))
        context = level.context[row]
        total = level.total[context] - excluded_total
        distinct = level.distinct[context] - excluded_distinct
        seen = open_ & (level.counts[row] > 0)
        result[seen] += np.log10(level.counts[row[seen]] / (total + distinct)[seen])
        open_ &= ~seen
        escaped = open_ & (distinct > 0)
        result[escaped] += np.log10(distinct[escaped] / (total + distinct)[escaped])
        if depth + 1 < len(levels):
            # Bytes seen after this context are ruled out in the next one.
            below = levels[depth + 1]
            there = below.counts[np.searchsorted(below.strings, level.shorter(size - 1))]
            excluded_total = np.bincount(level.context, there * (level.counts > 0))[context]
            excluded_distinct = level.distinct[context]
    unseen = 256 - np.count_nonzero(levels[-1].counts)
    result[open_] -= np.log10(max(1, unseen))
    return result


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The byte strings and words of each share, and how often training texts hold them."""
    shares: dict[int, list] = {}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

    for batch in batches:
        share, trains = batch.column("share").to_numpy(), batch.column("trains").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        for number in np.unique(share):
            for training in (False, True):
                rows = np.flatnonzero((share == number) & (trains == training))
                for lot in np.array_split(rows, max(1, len(rows) // 1000)):
                    if len(lot):
                        own = texts.take(pa.array(lot)).to_pylist()
                        keys = np.concatenate([byte_strings(own)[0], *map(words, own)])
                        keys, counts = np.unique(keys, return_counts=True)
                        shares.setdefault(int(number), []).append((keys, counts * training))
            if len(shares[int(number)]) > 8:
                shares[int(number)] = [merged(shares[int(number)])]
    for number, parts in shares.items():
        keys, counts = merged(parts)
        for start in range(0, len(keys), 100_000):
            part = slice(start, start + 100_000)
            share = pa.array(np.full(len(keys[part]), number, np.int32))
            yield pa.RecordBatch.from_arrays(
                [share, pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["share", "key", "trained"]
            )


def score_texts(docs: DataFrame, trains: Column, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """``docs`` without its text, with what the corpus says about it, learned where ``trains`` holds.

    Added are ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, the last two
    log10 probabilities of the whole text. Words are runs of bytes other than ASCII white space, A-Z
    in lower case, followed by one end token. Null texts are empty; an empty text is one end token.
    A null ``trains`` is false. Without training texts every word is unknown and every byte equally
    likely. Equal texts get equal scores; columns already called like the added ones are replaced.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = docs.drop(*added)
    kept = [c for c in rest.columns if c != "text"]
    text = whole_text().cast("binary")
    size = docs.agg(F.sum(F.length(text))).first()[0] or 0
    spread = F.xxhash64(*kept, F.xxhash64("text")) if kept else F.xxhash64("text")
    shares = size // share_bytes + 1
    dealt = rest.select(
        *kept, text.alias("__text"), F.pmod(spread, F.lit(shares)).cast("int").alias("__share"),
        F.coalesce(trains, F.lit(False)).alias("__trains"),
    )

    texts = dealt.select(F.col("__share").alias("share"), F.col("__text").alias("text"), F.col("__trains").alias("trains"))
    held = texts.repartition(shares, "share").mapInArrow(_held, "share int, key long, trained long")
    same = Window.partitionBy("key")
    held = held.select(
        "share", "key", "trained", F.sum("trained").over(same).alias("count"), F.min("share").over(same).alias("first")
    )
    held = saved(held.select("share", "key", "count", F.expr("share = first").alias("once")), "statistics")

    word_rows = held.where("key < 0")
    totals = word_rows.where("once AND count > 0").agg(F.sum("count"), F.count("*")).first()
    train_tokens, vocabulary = totals[0] or 0, totals[1]

    strings = held.where("key >= 0 AND once").select("key", "count")
    last_two = F.col("key").bitwiseAND(F.lit(0xFFFF))
    pairs = np.zeros(1 << 16)
    for row in strings.groupBy(last_two.alias("pair")).agg(F.sum("count").alias("n")).collect():
        pairs[row["pair"]] = row["n"]

    def predicted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        value = log_probabilities(rows["key"].to_numpy().astype(np.uint64), rows["count"].to_numpy(np.float64), pairs)
        return pd.DataFrame({"string": rows["key"], "value": value})

    parts = strings.count() // TRIE_ROWS + 1
    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    values = strings.groupBy(F.pmod(F.xxhash64(context), F.lit(parts))).applyInPandas(predicted, "string long, value double")
    values = saved(values, "byte-values")
    known = (
        held.where("key >= 0").join(values, F.col("key") == F.col("string")).select("share", "key", "value")
        .unionByName(word_rows.select("share", "key", F.col("count").cast("double").alias("value")))
    )

    def scored(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("key").to_numpy().view(np.uint64))
        keys = known.column("key").to_numpy().view(np.uint64)[order]
        values = known.column("value").to_numpy()[order]
        border = np.searchsorted(keys, WORD)
        found = []
        column = texts.column("__text")
        for start in range(0, len(column), 500):
            own = column[start : start + 500].to_pylist()
            strings, owner = byte_strings(own)
            chance = np.bincount(owner, values[:border][np.searchsorted(keys[:border], strings)], minlength=len(own))
            for text, score in zip(own, chance.tolist(), strict=True):
                counts = values[border:][np.searchsorted(keys[border:], words(text))]
                base = np.log10(counts + 1).sum() - len(counts) * np.log10(train_tokens + vocabulary + 1)
                found.append((len(counts), int((counts > 0).sum()), train_tokens, float(base), score))
        columns = list(zip(*found, strict=True))
        return pa.table([*(texts.column(c) for c in kept), *map(pa.array, columns)], names=[*kept, *added])

    schema = rest.drop("text").withColumns(
        {c: F.lit(0).cast("double" if c.endswith("score") else "long") for c in added}
    ).schema
    texts = dealt.drop("__trains")
    return texts.groupBy("__share").cogroup(known.groupBy("share")).applyInArrow(scored, schema)
