"""Runs of words that repeat with a period, and texts without the repetitions.

A run is a stretch of words with smallest period q, at least ``least`` words and ``repeats``
periods long, that cannot be extended on either side. Two starts one period apart then share
their next words, at least ``least - least // repeats`` of them, so only texts that hold some
string of that many words twice are looked at further:

1. A suffix array of their words gives the common prefix of neighbouring suffixes.
2. Neighbours are united in the order of falling common prefix, as Kruskal's algorithm joins the
   ends of the heaviest edges first. Each class keeps its positions in order, and the smaller
   class is put into the larger one.
3. Positions that become neighbours in a class share exactly the current prefix. If it is at least
   as long as their distance, that distance is the period of a run that ends with the prefix.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import map_batches, mixed, whole_text

_STEP = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, by its first word."""
    reach = 1
    while reach * 2 <= size:
        words = mixed(words[:-reach] * _STEP + words[reach:])
        reach *= 2
    rest = size - reach
    return mixed(words[:-rest] * _STEP + words[rest:]) if rest else words


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and how many symbols each shares with the next one.

    The last symbol occurs nowhere else.
    """
    size = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    while ranks[-1].max() < size - 1:
        reach = 1 << (len(ranks) - 1)
        key = ranks[-1] * (size + 1)
        key[: size - reach] += ranks[-1][reach:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1])
    order = np.empty(size, np.int64)
    order[ranks[-1]] = np.arange(size)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks))):
        # Two suffixes part before the end of either, so neither position can pass the end.
        step = (ranks[level][a] == ranks[level][b]) * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    return order, shared


def periodic_pairs(symbols: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``position, distance, prefix`` of positions that become neighbours in their class.

    Only common prefixes of ``shortest`` symbols or more count, and only distances within them.
    """
    order, shared = sorted_suffixes(symbols)
    edges = np.flatnonzero(shared >= shortest)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    # A class holds neighbouring rows of the suffix array: its two outer rows name its positions.
    lists: dict[int, list[int]] = {}
    other_end: dict[int, int] = {}
    found = []
    starts = order.tolist()
    for row, prefix in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        low, high = other_end.pop(row, row), other_end.pop(row + 1, row + 1)
        large = lists.pop(row, None) or [starts[row]]
        small = lists.pop(row + 1, None) or [starts[row + 1]]
        if len(large) < len(small):
            large, small = small, large
        if len(small) > 64:
            large = sorted(large + small)
        else:
            for position in small:
                insort(large, position)
        last = len(small) - 1
        for n, position in enumerate(small):
            at = bisect_left(large, position)
            if at and not (n and small[n - 1] == large[at - 1]) and position - large[at - 1] <= prefix:
                found.append((large[at - 1], position - large[at - 1], prefix))
            if at + 1 < len(large) and not (n < last and small[n + 1] == large[at + 1]) and large[at + 1] - position <= prefix:
                found.append((position, large[at + 1] - position, prefix))
        lists[low] = lists[high] = large
        other_end[low], other_end[high] = high, low
    return found


def word_runs(words: np.ndarray, sizes: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """``text, start, length, period`` of every run, one a row, in this order.

    ``words`` has a number per word, equal words sharing it, text after text; ``sizes`` has the
    words per text.
    """
    none = np.empty((0, 4), np.int64)
    shortest = max(1, least - least // repeats)
    if len(words) < shortest:
        return none
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Strings that occur again in their own text; one that reaches into the next text is no match.
    names = gram_hashes(mixed(words.astype(np.uint64)), shortest) + mixed(text[: len(words) - shortest + 1].astype(np.uint64))
    inside = np.flatnonzero(text[: len(names)] == text[shortest - 1 :])
    order = inside[np.argsort(names[inside])]
    same = names[order[1:]] == names[order[:-1]]
    wanted = np.zeros(len(sizes), bool)
    wanted[text[order[1:][same]]] = True
    if not wanted.any():
        return none

    # The wanted texts one after another, each with numbers of its own and closed by a unique one.
    chosen = np.flatnonzero(wanted)
    own = wanted[text]
    ends = np.cumsum(sizes[chosen] + 1) - 1
    symbols = np.empty(ends[-1] + 1, np.int64)
    place = np.ones(len(symbols), bool)
    place[ends] = False
    span = int(words.max()) + 1
    symbols[place] = text[own] * span + words[own]
    symbols[ends] = len(sizes) * span + np.arange(len(ends))

    pairs = np.array(periodic_pairs(symbols, shortest), np.int64).reshape(-1, 3)
    start, period = pairs[:, 0], pairs[:, 1]
    length = period + pairs[:, 2]
    first = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])
    kept = first & (length >= np.maximum(least, repeats * period))
    start, length, period = start[kept], length[kept], period[kept]
    row = np.searchsorted(ends, start)
    runs = np.stack([chosen[row], start - (ends[row] - sizes[chosen[row]]), length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame, least: int = 24, repeats: int = 3, id_column: str = "doc_id") -> DataFrame:
    """``id, n_words, runs, collapsed`` for each row of ``docs``, from its text.

    Words are runs of bytes other than ASCII white space, compared as they are. ``runs`` lists each
    run's ``start`` (word number from 0), ``length`` and ``period`` in words, by start, then period.
    ``collapsed`` is the text's words, joined by one space, without those that some run holds after
    its first period. Null, empty and blank texts have no words and an empty ``collapsed``. Each row
    stands for itself: ids may repeat or be null, and equal texts give equal results. Only the id
    and text columns are read.
    """
    if repeats < 2:
        raise ValueError("a run has at least two periods")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = [t.split() for t in batch.column("text").to_pylist()]
        sizes = np.array([len(t) for t in split], np.int64)
        flat = np.empty(sizes.sum(), object)
        flat[:] = [word for text in split for word in text]
        runs = word_runs(pd.factorize(flat)[0].astype(np.int64), sizes, least, repeats)
        offsets = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
        for row in np.flatnonzero(np.diff(offsets)):
            change = np.zeros(sizes[row] + 1, np.int64)
            own = runs[offsets[row] : offsets[row + 1]]
            np.add.at(change, own[:, 1] + own[:, 3], 1)
            np.add.at(change, own[:, 1] + own[:, 2], -1)
            split[row] = [split[row][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(offsets.astype(np.int32), fields),
             pa.array([b" ".join(text) for text in split], pa.binary()).cast(pa.string())],
            ["id", "n_words", "runs", "collapsed"],
        )

    texts = docs.select(F.col(id_column).alias("id"), whole_text().cast("binary").alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_batches(texts, run, schema).withColumnRenamed("id", id_column)
