"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same
text or another, is removed. No text is compared with all others:

1. Each start of such a string belongs to an anchor, the least hash of short substrings inside
   the string. Equal strings have equal anchors at equal distances. Starts are cut into pieces
   of 64 on a grid relative to their anchor; what all strings of a piece have in common, its
   core, is hashed, and only pieces whose core occurs again go on.
2. Pieces with one core differ only in the few bytes around it. A suffix array of these edges,
   with the core as one symbol, gives their Burrows-Wheeler transform. Intervals of it are
   extended backwards, breadth first, which yields the common prefixes of neighbouring
   suffixes by increasing value; it stops at the minimum length, and neighbours that have no
   value by then begin strings that repeat.
3. Marked starts return to their text, where runs of covered bytes are cut out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import RangeHash, flat, map_batches, saved, small_side, text_key, whole_text
from tatami.operators.joins import frequent_keys, hot_key_join, hot_keys

PIECE = 64
GRAM = 48
BUNDLE_BYTES = 2_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_pieces(hashes: RangeHash, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first possible start of each piece, and the hash of its core.

    The position may lie before the text, if only later starts of the piece exist.
    """
    size = len(hashes.sums) - 1
    starts = size - length + 1
    grams = hashes.grams(GRAM)
    # The position in the low bits makes the leftmost of equal substrings the anchor.
    ranked = (grams & ~np.uint64(0xFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFF)).astype(np.int64)
    # anchor - start lies in 0 .. length - GRAM; pieces count from the anchor backwards.
    piece = (anchor - np.arange(starts)) // PIECE
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]))))
    first = np.unique(anchor[new] - piece[new] * PIECE - (PIECE - 1))
    return first, hashes.of(first + PIECE - 1, first + length)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` symbols at least."""
    size = len(symbols)
    order = np.argsort(symbols)
    ranks = np.empty(size, np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(np.diff(symbols[order]) != 0)))
    reach = 1
    while reach < depth and ranks[order[-1]] < size - 1:
        key = ranks * (size + 1)
        key[: size - reach] += ranks[reach:] + 1
        order = np.argsort(key)
        ranks[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        reach *= 2
    return order


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the string of ``length`` symbols there starts elsewhere too.

    ``symbols`` ends with a symbol found nowhere else. Level by level, every interval of
    suffixes that begin with some string w is extended backwards to the intervals of cw for
    each symbol c before it. An extended interval whose end has no common-prefix value yet gets
    the level as its value and is extended in turn; others are settled and dropped.
    """
    size = len(symbols)
    order = suffix_order(symbols, length)
    transform = symbols[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    previous_row = np.empty(size, np.int64)  # row of the suffix one symbol longer
    previous_row[by_symbol] = np.arange(size)
    same = np.diff(transform[by_symbol]) == 0
    before, after = np.full(size, -1), np.full(size, size)  # nearest rows with the same symbol
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]

    unset = np.ones(size + 1, bool)  # of the common prefix of rows i - 1 and i
    unset[0] = unset[size] = False
    lows, highs = np.array([0]), np.array([size])
    for _ in range(length):
        if not len(lows):
            break
        widths = highs - lows
        rows = np.repeat(lows - np.concatenate(([0], np.cumsum(widths)[:-1])), widths) + np.arange(widths.sum())
        first = before[rows] < np.repeat(lows, widths)
        last = after[rows] >= np.repeat(highs, widths)
        lows, highs = np.sort(previous_row[rows[first]]), np.sort(previous_row[rows[last]]) + 1
        fresh = unset[highs]
        lows, highs = lows[fresh], highs[fresh]
        unset[highs] = False
    found = np.zeros(size, bool)
    found[order] = unset[:-1] | unset[1:]
    return found


def edge_marks(cores: np.ndarray, edges: list[bytes], lefts: np.ndarray) -> np.ndarray:
    """Per piece, a 64-bit mask of the starts that repeat in another piece with the same core.

    An edge is the text before the core, ``lefts`` bytes long, and the text after it.
    """
    _, names = np.unique(cores, return_inverse=True)
    sizes = np.array([len(e) for e in edges], np.int64)
    ends = np.cumsum(sizes + 2)
    begins = ends - sizes - 2
    symbols = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    centres = begins + lefts
    place = np.ones(len(symbols), bool)
    place[centres] = place[ends - 1] = False
    symbols[place] = np.frombuffer(b"".join(edges), np.uint8)
    symbols[centres] = 256 + names
    symbols[ends - 1] = 256 + len(cores) + np.arange(len(edges))
    repeated = repeated_starts(symbols, PIECE)
    marks = np.zeros(len(edges), np.uint64)
    for k in range(PIECE):
        # Start k has 63 - k bytes before the core and k bytes after it.
        at = centres - (PIECE - 1 - k)
        fits = (lefts >= PIECE - 1 - k) & (sizes - lefts >= k)
        marks[fits] |= repeated[at[fits]].astype(np.uint64) << np.uint64(k)
    return marks


def _marked(rows: pd.DataFrame) -> pd.DataFrame:
    marks = edge_marks(rows["core"].to_numpy(), list(rows["edge"]), rows["left"].to_numpy(np.int64))
    return pd.DataFrame({"core": rows["core"], "edge_hash": rows["edge_hash"], "marks": marks.view(np.int64)})


def _repeating_starts(edges: DataFrame, bundle_bytes: int) -> DataFrame:
    """``core, edge_hash, marks`` for pieces that share a core: which of their starts repeat.

    Cores are bundled into tasks of about ``bundle_bytes``. A core with more edges than a task
    should hold is not gathered: its starts are counted one by one by the bytes around the core.
    """
    rows = F.broadcast(
        edges.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > bundle_bytes // 16).select("core")
    )
    large = edges.join(rows, "core", "left_semi")
    usual = edges.join(rows, "core", "left_anti")
    bundles = max(1, edges.count() * 2 * PIECE // bundle_bytes)
    marked = usual.groupBy(F.pmod(F.xxhash64("core"), F.lit(bundles))).applyInPandas(
        _marked, "core long, edge_hash long, marks long"
    )
    side = PIECE - 1
    starts = large.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(side)))).where(
        f"left >= {side} - k AND length(edge) - left >= k"
    )
    starts = starts.select("core", "edge_hash", "k", F.expr(f"md5(substring(edge, left - {side} + k + 1, {side}))").alias("around"))
    repeated = starts.groupBy("core", "k", "around").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    singly = starts.join(repeated, ["core", "k", "around"]).groupBy("core", "edge_hash").agg(
        F.bit_or(F.expr("shiftleft(1L, k)")).alias("marks")
    )
    return marked.unionByName(singly)


def covered(size: int, firsts: np.ndarray, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that the marked strings cover."""
    bits = (marks.view(np.uint64)[:, None] >> np.arange(PIECE, dtype=np.uint64)) & np.uint64(1)
    piece, k = np.nonzero(bits)
    starts = firsts[piece] + k
    starts = starts[(starts >= 0) & (starts + length <= size)]
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    inside = np.concatenate(([0], np.cumsum(change[:size]) > 0, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """``id, text_bytes, kept, spans`` for each row of ``docs``: what is left, and what was cut.

    Texts are UTF-8 bytes, null an empty text. kept is binary, since a cut may fall inside a
    character; spans are the maximal removed runs as (start, end). Repeated rows and equal
    texts of ``length`` bytes or more repeat each other and lose everything. Ids may repeat or be
    null; only the id and text columns are read. ``length`` is at least 128.
    """
    if length < 2 * PIECE:
        raise ValueError(f"length must be at least {2 * PIECE}")
    edge_side = PIECE - 1

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys, owners, firsts, cores, edge_hashes, counts = [], [], [], [], [], []
        for key, owner, text in zip(*(batch.column(c).to_pylist() for c in ("key", "owner", "text")), strict=True):
            if len(text) >= length:
                hashes = RangeHash(np.frombuffer(text, np.uint8))
                first, core = anchored_pieces(hashes, length)
                left = np.maximum(first, 0)
                right = np.minimum(first + length + edge_side, len(text))
                keys.append(key)
                owners.append(owner)
                counts.append(len(first))
                firsts.append(first)
                cores.append(core)
                edge_hashes.append(hashes.of(left, right) + (left - first).astype(np.uint64))
        if not keys:
            return None
        rows = pa.array(np.repeat(np.arange(len(keys)), counts))
        columns = [pa.array(keys, pa.binary()).take(rows), pa.array(owners, pa.int64()).take(rows)]
        columns.append(flat(firsts, np.int64).astype(np.int32))
        columns += [flat(x, np.uint64).view(np.int64) for x in (cores, edge_hashes)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "owner", "first", "core", "edge_hash"])

    def edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, lefts = [], []
        for text, first in zip(batch.column("text").to_pylist(), batch.column("first").to_pylist(), strict=True):
            core = first + edge_side
            left = text[max(first, 0) : core]
            found.append(left + text[first + length : first + length + edge_side])
            lefts.append(len(left))
        return pa.RecordBatch.from_arrays(
            [batch.column("core"), batch.column("edge_hash"), pa.array(found, pa.binary()), pa.array(lefts, pa.int32())],
            ["core", "edge_hash", "edge", "left"],
        )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, spans = [], []
        for text, marks in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
            if marks:
                firsts = np.array([m["first"] for m in marks], np.int64)
                starts, ends = covered(len(text), firsts, np.array([m["marks"] for m in marks], np.int64), length)
            else:
                starts = ends = np.empty(0, np.int64)
            edges = np.concatenate(([0], np.stack([starts, ends], 1).ravel(), [len(text)]))
            kept.append(b"".join(text[a:b] for a, b in edges.reshape(-1, 2)))
            spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = [len(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)],
            ["id", "n_bytes", "kept", "spans"],
        )

    texts = docs.select(F.col(id_column).alias("id"), text_key().alias("key"), whole_text().cast("binary").alias("text"))
    # The owner tells the pieces of equal texts apart, so that those of many copies can be dealt to many tasks.
    owned = texts.select("key", F.xxhash64("id").alias("owner"), "text")
    rows = map_batches(owned, pieces, "key binary, owner long, first int, core long, edge_hash long")
    cores = rows.groupBy("core").agg(
        F.count("*").alias("n"), F.min("edge_hash").alias("least"), F.max("edge_hash").alias("most")
    )
    cores = saved(cores.where("n > 1").select("core", "n", F.expr("least < most").alias("differ")), "repeated-cores")
    hot = frequent_keys(cores.select("core", "n"), "n")
    again = saved(hot_key_join(rows, cores.drop("n"), "core", hot=hot).drop("owner"), "repeated-pieces")

    # Pieces whose surroundings differ are compared; equal ones repeat as a whole.
    kinds = again.groupBy("core", "edge_hash").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("at"), F.first("differ").alias("differ")
    )
    kinds = saved(kinds, "piece-kinds")
    wanted = kinds.where("differ").select("core", "edge_hash", "at.key", "at.first")
    keys = small_side(saved(wanted.select("key").distinct(), "keys"))
    one_text = texts.join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    edge_rows = map_batches(
        wanted.join(one_text, "key").select("core", "edge_hash", "first", "text"),
        edges,
        "core long, edge_hash long, edge binary, left int",
    )
    compared = _repeating_starts(saved(edge_rows, "piece-edges"), bundle_bytes)
    whole = F.when(~F.col("differ") | (F.col("n") > 1), F.lit(-1).cast("long"))
    marks = kinds.join(compared, ["core", "edge_hash"], "left").select(
        "core", "edge_hash", F.coalesce(whole, "marks", F.lit(0).cast("long")).alias("marks")
    )
    hot = frequent_keys(kinds.select("core", "edge_hash", "n"), "n")
    places = again.select("core", "edge_hash", "key", "first").distinct()
    found = (
        hot_key_join(places, marks.where("marks <> 0"), ["core", "edge_hash"], hot=hot)
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "marks")).alias("found"))
    )
    copied = saved(hot_keys(texts.select("key"), "key"), "frequent-texts")
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    marked = hot_key_join(texts, found, "key", "left", hot=copied)
    return map_batches(marked.select("id", "text", "found"), cut, schema).withColumnRenamed(
        "id", id_column
    )
