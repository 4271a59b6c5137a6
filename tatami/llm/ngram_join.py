"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-gram sets.

Two documents link when their sets of distinct n-grams have a Jaccard similarity of at least
``percent`` per cent. The join is exact and never lists the pairs of a group:

1. Rows with equal sets are one node, named by a hash of the set.
2. Sets that link differ in few shingles. Shingles are dealt into more parts than that by
   their hash, so linked sets agree on one whole part at least, and only sets that share a part
   are looked at.
3. Shingles are also hashed into groups, and each set becomes the point of its group counts. An
   R-tree over the points of a part's sets bounds the overlap of a set with all sets of a node by
   the sum of the coordinate minima. Sets that this does not keep apart form clusters; sets of
   different clusters cannot link.
4. Within a cluster, pairs that share a part and survive the bound are compared exactly, unless they
   are connected already. Clusters too large for one task are cut into blocks, and each pair of
   blocks is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import flat, map_batches, mixed, saved, shingle_set, small_side, text_key, whole_text
from tatami.llm.components import connected

GROUPS = 64
LEAF_SIZE = 16
MANY_PARTS = 32
BLOCK_ROWS = 4096
PART_ROWS = 100_000
MOST_COUNTED = 65535
_STEP = np.uint64(0x9E3779B97F4A7C15)


def set_name(hashes: np.ndarray) -> int:
    """A signed 64-bit name of a set of hashes."""
    total = mixed(hashes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes))
    return int(mixed(total).view(np.int64)[0])


def part_signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, of which it shares one at least with every set it links to.

    Sizes fall into bands, each ``100 / percent`` times as high as the one below, so linked
    sets lie in one band or in adjacent ones. A set is dealt into parts once as a member of the
    upper and once of the lower band. With fewer than ``top`` shingles in the smaller set,
    linked sets differ in at most ``(100 - percent) / percent * top`` shingles and agree on one
    of more parts. Should that part be empty, both sets have an empty part, and both are dealt
    again by another hash, until no part is empty. Among MANY_PARTS or more, one deal is enough:
    the differing shingles would have to hit every filled part, one each, which has a chance
    below 1e-12 for the least similar of linked sets and less for others.
    """
    if not len(hashes):
        return hashes
    ratio = 100 / percent
    band = int(math.log(len(hashes)) / math.log(ratio) + 1e-9)
    found = []
    for lower in (band - 1, band):
        parts = int((100 - percent) / percent * ratio ** (lower + 1) + 1e-6) + 1
        deal = 0
        while True:
            salt = mixed(np.array([(lower + 2) * 1000 + deal], np.uint64))
            dealt = mixed(hashes + salt)
            part = (dealt >> np.uint64(33)) % np.uint64(parts)
            order = np.argsort(part)
            part = part[order]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            found.append(mixed(np.add.reduceat(dealt[order], starts) + part[starts] * _STEP + salt))
            if len(starts) == parts or parts >= MANY_PARTS:
                break
            deal += 1
    return np.concatenate(found)


class CountTree:
    """An R-tree over the group counts of sets, packed by halving the widest coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.arange(len(points))
        self.root = self._pack(points, sizes, 0, len(points))
        self.points, self.sizes = points[self.order], sizes[self.order]

    def _pack(self, points: np.ndarray, sizes: np.ndarray, lo: int, hi: int) -> tuple:
        rows = self.order[lo:hi]
        own = points[rows]
        high = own.max(axis=0)
        parts = ()
        if hi - lo > LEAF_SIZE:
            widest = int((high - own.min(axis=0)).argmax())
            self.order[lo:hi] = rows[np.argsort(own[:, widest], kind="stable")]
            middle = (lo + hi) // 2
            parts = self._pack(points, sizes, lo, middle), self._pack(points, sizes, middle, hi)
        return lo, hi, high, int(sizes[rows].min()), parts

    def candidates(self, point: np.ndarray, size: int, percent: int, closed: np.ndarray):
        """Rows in tree order, in lots, whose overlap with ``point`` may suffice; ``closed`` rows are left out."""
        stack = [self.root]
        while stack:
            lo, hi, high, least, parts = stack.pop()
            if closed[lo:hi].all() or (100 + percent) * np.minimum(point, high).sum() < percent * (size + least):
                continue
            if parts:
                stack.extend(parts)
                continue
            overlap = np.minimum(self.points[lo:hi], point).sum(axis=1)
            enough = (100 + percent) * overlap >= percent * (size + self.sizes[lo:hi])
            yield lo + np.flatnonzero(enough & ~closed[lo:hi])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes of a set fall into each group, as its point in the R-tree."""
    return np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)


def plausible_pairs(lots: np.ndarray, points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of rows that connect, within each lot, all rows whose points do not rule out a link.

    ``lots`` has the number of each row's lot, in ascending order. Small lots are leaves, all of them
    measured together; larger ones get a tree. Where nothing is ruled out, one row stands for its lot.
    """
    starts = np.flatnonzero(np.concatenate(([True], lots[1:] != lots[:-1]))) if len(lots) else np.empty(0, np.int64)
    widths = np.diff(np.concatenate((starts, [len(lots)])))
    found = []
    for width in range(2, LEAF_SIZE + 1):
        first, second = np.triu_indices(width, 1)
        for some in np.array_split(starts[widths == width], 1 + (widths == width).sum() * len(first) // 100_000):
            a, b = some[:, None] + first, some[:, None] + second
            overlap = np.minimum(points[a], points[b]).sum(axis=2, dtype=np.int64)
            enough = (100 + percent) * overlap >= percent * (sizes[a] + sizes[b])
            enough &= ~(enough.all(axis=1)[:, None] & (first > 0))
            found.append(np.stack([a[enough], b[enough]], axis=1))
    for start, width in zip(starts[widths > LEAF_SIZE].tolist(), widths[widths > LEAF_SIZE].tolist(), strict=True):
        tree = CountTree(points[start : start + width], sizes[start : start + width])
        label = np.arange(width)
        pairs = []
        for row in range(width):
            closed = label == label[row]
            closed[:row] = True
            for lot in tree.candidates(tree.points[row], int(tree.sizes[row]), percent, closed):
                for other in lot[label[lot] != label[row]]:
                    if label[other] != label[row]:
                        label[label == label[other]] = label[row]
                        pairs.append((tree.order[row], tree.order[other]))
                closed |= label == label[row]
        found.append(start + np.array(pairs, np.int64).reshape(-1, 2))
    return np.concatenate(found)


def _plausible_ties(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", kind="stable")
        points = np.frombuffer(b"".join(rows["counts"]), np.uint16).reshape(-1, GROUPS)
        pairs = plausible_pairs(rows["part"].to_numpy(), points, rows["size"].to_numpy(), percent)
        names = rows["name"].to_numpy()[pairs]
        return pd.DataFrame({"a": names.max(axis=1), "b": names.min(axis=1)}).drop_duplicates()

    return run


def shared_parts(sets: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For every part that several sets have, the numbers of these sets; the largest come first.

    Long sets have thousands of parts, most of them shared with no other set, so only the part at
    hand becomes an array of its own.
    """
    signatures = [part_signatures(s, percent) for s in sets]
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in signatures])
    parts = flat(signatures, np.uint64)
    del signatures
    order = np.argsort(parts, kind="stable")
    owners, parts = owners[order], parts[order]
    starts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
    widths = np.diff(starts, append=len(parts))
    starts, widths = starts[widths > 1], widths[widths > 1]
    del order, parts
    for k in np.argsort(-widths, kind="stable"):
        yield np.unique(owners[starts[k] : starts[k] + widths[k]])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect whatever all links together connect.

    Only sets that share a part are compared, each pair once, and only while they are not connected.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    points = np.stack([group_counts(s) for s in sets])
    label = np.arange(len(sets))
    compared = np.eye(len(sets), dtype=bool)
    links = []
    for lot in shared_parts(sets, percent):
        if (label[lot] == label[lot[0]]).all() or compared[np.ix_(lot, lot)].all():
            continue
        tree = CountTree(points[lot], sizes[lot])
        members = lot[tree.order]
        for row, own in enumerate(members):
            closed = (label[members] == label[own]) | compared[own, members]
            closed[:row] = True
            for found in tree.candidates(tree.points[row], sizes[own], percent, closed):
                for other in members[found]:
                    if label[other] != label[own] and similar(sets[own], sets[other], percent):
                        label[label == label[other]] = label[own]
                        closed |= label[members] == label[own]
                        links.append((int(own), int(other)))
        compared[np.ix_(lot, lot)] = True
    return links


def _cluster_links(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cluster in rows.groupby("root", sort=False):
            names = cluster["name"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in cluster["hashes"]]
            found.extend((names[i], names[j]) for i, j in spanning_links(sets, percent))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``docs``, from its text.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A text with fewer
    than ``words`` words is one shingle; null, empty and blank texts have no shingles and link
    with nothing, not even each other. component_id is the smallest id reachable by links, the
    row's own included; null ids are ignored unless a component has no other. Repeated rows and
    equal texts share a component. Only the id and text columns are read.
    """

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, names, signatures, counts = [], [], [], []
        for text in batch.column(2).to_pylist():
            hashes = shingle_set(text, words)
            sizes.append(len(hashes))
            names.append(set_name(hashes) if len(hashes) else None)
            signatures.append(part_signatures(hashes, percent))
            counts.append(np.minimum(group_counts(hashes), MOST_COUNTED).astype(np.uint16).tobytes())
        offsets = np.cumsum([0, *map(len, signatures)], dtype=np.int32)
        values = flat(signatures, np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             pa.ListArray.from_arrays(offsets, values), pa.array(counts, pa.binary())],
            names=["id", "key", "n_shingles", "name", "signatures", "counts"],
        )

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [shingle_set(text, words).tobytes() for text in batch.column("text").to_pylist()]
        kept = batch.drop_columns(["text"])
        return pa.RecordBatch.from_arrays([*kept.columns, pa.array(hashes, pa.binary())], [*kept.schema.names, "hashes"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), text_key().alias("key"), whole_text().cast("binary").alias("text"))
    sets = saved(
        map_batches(texts, describe, f"id {id_type}, key binary, n_shingles long, name long, signatures array<long>, counts binary"), "sets"
    )

    # Parts that several sets have. They are dealt by part once, for the counts as well as for the rows.
    parts = sets.where("name IS NOT NULL").select("name", F.explode("signatures").alias("part")).repartition("part")
    shared = parts.groupBy("part").agg(F.min("name").alias("hub"), F.max("name").alias("last"), F.count("*").alias("n")).where("hub < last")
    ties = saved(parts.join(shared.select("part", "hub", "n"), "part").distinct(), "shared-parts")

    # Clusters: sets of one part are tied unless their points rule out a link. Where very many sets
    # have a part, or a set is too long for short counts, each is tied to the smallest name at once.
    points = sets.where("name IS NOT NULL").groupBy("name").agg(F.first("n_shingles").alias("size"), F.first("counts").alias("counts"))
    long = sets.where(f"n_shingles > {MOST_COUNTED}").select("name").distinct()
    open_parts = ties.join(long, "name", "left_semi").select("part").distinct()
    usual = ties.where(F.col("n") <= block_rows).join(open_parts, "part", "left_anti")
    direct = ties.where(F.col("n") > block_rows).unionByName(ties.where(F.col("n") <= block_rows).join(open_parts, "part", "left_semi"))
    lots = max(1, ties.count() // PART_ROWS)
    plausible = (
        usual.select("name", "part")
        .join(points, "name")
        .groupBy(F.pmod(F.xxhash64("part"), F.lit(lots)))
        .applyInPandas(_plausible_ties(percent), "a long, b long")
    )
    stars = direct.where("name > hub").select(F.col("name").alias("a"), F.col("hub").alias("b"))
    clusters = saved(connected(plausible.unionByName(stars)), "clusters")

    # Large clusters are cut into blocks, small ones are bundled.
    rows = clusters.groupBy("root").count()
    bundles = max(1, clusters.count() // 1000)
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = clusters.join(rows, "root").withColumn("blocks", blocks).select(
        "root", F.col("node").alias("name"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"),
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bundles))).alias("bundle"),
    )
    one = sets.where("name IS NOT NULL").groupBy("name").agg(F.min("key").alias("key"))
    members = small_side(saved(clusters.join(one, clusters["node"] == one["name"]).select("key", "name"), "members"))
    member_texts = texts.select("key", "text").join(members, "key").select("name", "text")
    member_sets = map_batches(member_texts, hashed, "name long, hashes binary").groupBy("name").agg(F.first("hashes").alias("hashes"))
    links = (
        dealt.join(member_sets, "name")
        .groupBy("bundle", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))
        .applyInPandas(_cluster_links(percent), "a long, b long")
    )
    roots = connected(links)

    named = sets.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("least"))
    labelled = named.join(roots, named["name"] == roots["node"], "left").select(
        "name", "least", F.coalesce("root", "name").alias("root")
    )
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    components = labelled.join(least, "root").select("name", "component_id")
    return sets.drop("signatures", "counts", "key").join(components, "name", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group of near duplicates.

    Rows without shingles stay. Rows that share an id stay or go together; if all ids of a group
    are null, its rows stay.
    """
    groups = near_duplicates(docs, words, percent, id_column)
    # Few rows are left out and most stay, so the ids left out are the shorter list to look up.
    stays = F.bool_or(F.col(id_column).eqNullSafe(F.col("component_id")))
    dropped = groups.groupBy(F.col(id_column).alias("__dropped")).agg(stays.alias("stays")).where("NOT stays").select("__dropped")
    return docs.join(small_side(saved(dropped, "dropped")), F.col(id_column).eqNullSafe(F.col("__dropped")), "left_anti")
