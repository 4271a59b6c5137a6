"""What the corpus operators share: saved intermediate tables and hashes of bytes, words and shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.session import ensure_package_on_executors
from tatami.sources.storage import work_folder

LOT_ROWS = 1000

SPACES = b" \t\n\x0b\x0c\r"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Lost executors recompute nothing that lies before it, later plans read only the columns
    they need, and Spark knows its true size when it chooses between join strategies.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """16 bytes that stand for a whole text: rows with equal texts share it, whatever their ids."""
    return F.unhex(F.md5(whole_text(name)))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``df`` with ``work`` applied to lots of at most ``LOT_ROWS`` rows; None gives no rows."""
    ensure_package_on_executors(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LOT_ROWS):
                if (out := work(batch.slice(start, LOT_ROWS))) is not None:
                    yield out

    return df.mapInArrow(run, schema)



def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Hashes of any byte range of one text in constant time each, from prefix sums.

    The hash of a range depends on its bytes alone, not on where it lies: the sum of
    ``code(byte) * base**position`` over the range is divided by ``base**start`` (modulo 2**64).
    """

    _BASE = 0x9E3779B97F4A7C15 | 1
    _CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    @classmethod
    def _reach(cls, n: int) -> None:
        if len(cls._powers) < n:
            size = 1 << max(17, (n - 1).bit_length())
            inverse = pow(cls._BASE, -1, 1 << 64)
            for name, base in (("_powers", cls._BASE), ("_inverses", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._reach(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._CODES[data] * self._powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Of every range of ``size`` bytes, by start."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self._inverses[:n])


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: bytes other than ASCII white space, A-Z in lower case."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[data], [True]))))
    return RangeHash(data).of(edges[::2], edges[1::2])


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one shingle, none an empty set."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes = mixed(hashes + words[k : len(words) - size + 1 + k])
    return np.unique(hashes)


def flat(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, dtype)


def small_side(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A saved table of short rows, marked for broadcast if it has few enough of them, else for a shuffled join.

    Left to itself, Spark would go by the compressed size of the files, which says little about the
    memory that the rows take on the driver.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df.hint("merge")


def labelled_sample(rows: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``text, label`` of at most ``most_rows`` rows with a label, chosen by a hash of their text.

    The same rows are chosen on every run. If there are more rows, copies count once, so that they
    do not take the places of other texts. A first cut by the hash leaves few more than that many
    texts to be sorted, however many there are.
    """
    known = rows.where(F.col(label).isNotNull())
    chosen = known.select(whole_text().alias("text"), F.col(label).alias("label"), F.xxhash64("text").alias("hash"))
    there = chosen.agg(F.count("*").alias("rows"), F.approx_count_distinct("hash", 0.02).alias("texts")).first()
    if there["rows"] > most_rows:
        share = min(1.0, 1.2 * most_rows / max(1, there["texts"]))
        chosen = chosen.where(F.pmod("hash", F.lit(1_000_000)) < math.ceil(share * 1_000_000)).dropDuplicates(["hash", "label"])
    return chosen.orderBy("hash", "label").limit(most_rows).select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))
