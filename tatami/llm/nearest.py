"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in halves, each half has a codebook of its own, and a vector's cell is its pair of
nearest centroids. A query adds its products with the centroids of both halves: a heap walks the
pairs from the largest sum downwards until the cells hold enough candidates. These are then ranked
by their exact products with the query.

Cells are packed into shards of bounded size, and large ones are split. Each shard is joined with
the queries that visit it; shards that many queries visit are copied, so none is a bottleneck.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.llm.common import map_batches, saved
from tatami.session import ensure_package_on_executors

SAMPLE_ROWS = 20_000
SHARD_ROWS = 4096
SHARD_QUERIES = 20_000
CENTRES = 128


def codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` centroids of the rows by Lloyd's k-means; empty ones keep their place."""
    random = np.random.default_rng(0)
    centres = rows[random.choice(len(rows), min(size, len(rows)), replace=False)].astype(np.float64)
    for _ in range(rounds):
        own = nearest_centre(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        counts = np.bincount(own, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def best_cells(first: np.ndarray, second: np.ndarray, filled: np.ndarray, wanted: int) -> list[int]:
    """Cells by descending sum of their halves' products, until they hold ``wanted`` vectors.

    One cell counts for a hundredth of them at most, so a crowd of copies does not end the walk
    before it has seen the other cells.
    """
    most = max(1, wanted // 100)
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, cells, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if filled[cell]:
            cells.append(cell)
            held += min(filled[cell], most)
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(first[a[x]] + second[b[y]]), x, y))
    return cells


def pack_cells(filled: np.ndarray, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shard of each cell, and over how many consecutive shards it is spread."""
    spread = np.maximum(1, -(-filled // shard_rows))
    first, shard, held = np.zeros(len(filled), np.int64), 0, 0
    for cell, rows in enumerate(filled.tolist()):
        if held and held + rows > shard_rows:
            shard, held = shard + 1, 0
        first[cell] = shard
        held += rows
        if spread[cell] > 1:
            shard, held = shard + int(spread[cell]), 0
    return first, spread


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame,
    is_query: str,
    top: int = 20,
    share: float = 0.4,
    least: int = 2000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that meets the SQL condition ``is_query``, its ``top`` nearest.

    Nearest means the largest inner product in double precision, ties to the smaller id. All
    other ids are candidates, and queries with fewer than ``top`` get them all. A query ranks the
    vectors of its best cells, ``share`` of all and ``least`` at least, and more where a cell is crowded. The codebooks are learned from
    at most 20,000 vectors; every vector is indexed. Null ids and vectors that are null, zero, of
    another length than most or hold null or non-finite numbers take no part. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ensure_package_on_executors(spark)
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), vector.alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("query")
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], empty)
    size, count = common["n"], common["count"]
    rows = rows.where(F.size("vector") == size)
    sample = matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow().column(0))
    half = size // 2
    centres = int(np.clip(count // 10, 1, CENTRES))
    books = codebook(sample[:, :half], centres), codebook(sample[:, half:], centres)
    width = len(books[1])

    def placed(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(batch.column("vector"))
        cell = nearest_centre(x[:, :half], books[0]) * width + nearest_centre(x[:, half:], books[1])
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    index = saved(map_batches(rows, placed, "id long, vector array<double>, query boolean, cell long"), "vector-index")
    filled = np.zeros(len(books[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most 16,384 cells
        filled[row["cell"]] = row["count"]
    first, spread = pack_cells(filled, SHARD_ROWS)
    wanted = max(least, int(share * count), top + 1)

    def visiting(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(batch.column("vector"))
        found, shards, visited = [], [], []
        for k, (a, b) in enumerate(zip(x[:, :half] @ books[0].T, x[:, half:] @ books[1].T, strict=True)):
            cells = np.array(best_cells(a, b, filled, wanted))
            of = np.repeat(first[cells], spread[cells]) + np.concatenate([np.arange(s) for s in spread[cells]])
            cells = np.repeat(cells, spread[cells])
            for shard in np.unique(of):
                found.append(k)
                shards.append(shard)
                visited.append(cells[of == shard])
        take = pa.array(found, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(take), batch.column("vector").take(take), pa.array(shards, pa.int64()), pa.array(visited, pa.list_(pa.int64()))],
            ["id", "vector", "shard", "cells"],
        )

    visits = saved(
        map_batches(index.where("query").select("id", "vector"), visiting, "id long, vector array<double>, shard long, cells array<long>"),
        "visits",
    )
    copies = visits.groupBy(F.col("shard").alias("of")).agg(F.ceil(F.count("*") / SHARD_QUERIES).cast("int").alias("copies"))
    copies = saved(copies, "copies")

    starts = spark.createDataFrame(
        [(int(c), int(first[c]), int(spread[c])) for c in np.flatnonzero(filled)], "at long, first long, spread long"
    )
    entries = index.join(F.broadcast(starts), F.col("cell") == F.col("at")).withColumn(
        "shard", F.col("first") + F.pmod(F.xxhash64("id"), F.col("spread"))
    )
    entries = entries.join(copies, F.col("shard") == F.col("of")).select(
        "shard", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), F.lit(False).alias("asks"), "id", "vector", F.array("cell").alias("cells")
    )
    asked = visits.join(copies, F.col("shard") == F.col("of")).select(
        "shard", (F.pmod(F.xxhash64("id"), F.col("copies")) + 1).cast("int").alias("copy"), F.lit(True).alias("asks"), "id", "vector", "cells"
    )

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its vectors before its queries."""
        current, parts, ids, held, cell = None, [], None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "copy", "asks")], 1)
            borders = np.flatnonzero(np.any(np.diff(key, axis=0) != 0, axis=1)) + 1
            out = []
            for start, end in zip([0, *borders], [*borders, len(key)], strict=True):
                part = batch.slice(start, end - start)
                if tuple(key[start, :2]) != current:
                    current, parts, held = tuple(key[start, :2]), [], None
                if not key[start, 2]:
                    parts.append((part.column("id").to_numpy(), matrix(part.column("vector")), part.column("cells").flatten().to_numpy()))
                    continue
                if held is None:
                    ids, held, cell = (np.concatenate(x) for x in zip(*parts, strict=True))
                for query, vector, cells in zip(
                    part.column("id").to_pylist(), matrix(part.column("vector")), part.column("cells"), strict=True
                ):
                    rows = np.flatnonzero(np.isin(cell, cells.values.to_numpy()) & (ids != query))
                    score = np.einsum("ij,j->i", held[rows], vector)
                    best = np.lexsort((ids[rows], -score))[:top]
                    out.append((np.full(len(best), query), ids[rows][best], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    together = entries.unionByName(asked).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "asks")
    found = together.mapInArrow(ranked, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
