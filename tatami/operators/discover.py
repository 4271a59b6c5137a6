"""Breadth-first discovery of athlete pages through opponent links.

The crawl starts from the roster's profile URLs (depth 0). Each round follows the opponent
links printed on the pages found in the previous round; a URL gets the depth of the round
that first reaches it, so cycles end. Each round is one join of the new frontier with the
link graph; the URLs found are then looked up among all those already reached. The lookup
goes from the few to the many: while the URLs found are small enough to broadcast, the
reached ones are read in place and never shuffled.

The link graph is partitioned once and kept (persisted, so Spark knows its partitioning),
so a round moves only the (much smaller) frontier, never the graph. It is partitioned by
page and a salt taken from the linked URL, so the links of one page are spread over
``salts`` partitions and a page with an enormous number of links cannot load one task;
each frontier page is repeated once per salt to meet them. A lost executor recomputes its
part of the graph from the saved parse. Every round's result is saved to the checkpoint
folder, so the plan does not grow from round to round.

With a state folder, every finished round is also written there with a commit record, and
a later run resumes after the last committed round instead of starting again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.ids import dense_ids
from tatami.sources.storage import checkpointed, commit_records, new_run_id


def link_edges(bouts: DataFrame) -> DataFrame:
    """Distinct ``(page_url, opponent_url)`` pairs of the bout rows that link an opponent."""
    return (
        bouts.filter(F.col("opponent_url").isNotNull())
        .select("page_url", "opponent_url")
        .distinct()
    )


@dataclass
class Discovery:
    """Result of a (possibly partial) crawl: ``reached`` is ``url, depth``."""

    reached: DataFrame
    rounds: int
    complete: bool


class RoundLog:
    """Discovery rounds persisted under ``folder``: one table per round plus a commit record.

    A round's table is written under a fresh attempt name and only becomes part of the
    state once its commit record exists, so a run that stops while writing leaves nothing
    half-visible. Nothing is ever deleted; an uncommitted attempt is simply never read.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _commits(self) -> list:
        records = commit_records(self.spark, f"{self.folder}/commits")
        rows = records.collect() if records is not None else []
        first: dict[int, object] = {}
        for r in sorted(rows, key=lambda r: (r["round"], r["committed_at"])):
            first.setdefault(r["round"], r)
        return [first[k] for k in sorted(first)]

    def load(self):
        """``(tables, rounds, complete)``: the non-empty committed round tables in order, the
        number of committed rounds, and whether the last committed round found nothing new."""
        commits = self._commits()
        tables = [
            self.spark.read.parquet(f"{self.folder}/rounds/{c['attempt']}") for c in commits if c["rows"] > 0
        ]
        complete = bool(commits) and commits[-1]["rows"] == 0
        return tables, len(commits), complete

    def commit(self, depth: int, frontier: DataFrame) -> DataFrame:
        """Write the URLs first reached at ``depth``, then its commit record; returns them."""
        attempt = f"r{depth:06d}-{new_run_id()}"
        frontier.write.parquet(f"{self.folder}/rounds/{attempt}")
        saved = self.spark.read.parquet(f"{self.folder}/rounds/{attempt}")
        rows = saved.count()
        record = self.spark.createDataFrame(
            [(depth, attempt, rows, new_run_id())], "round INT, attempt STRING, rows LONG, committed_at STRING"
        )
        record.coalesce(1).write.parquet(f"{self.folder}/commits/{attempt}")
        return saved


def partitioned_graph(links: DataFrame, partitions: int, salts: int) -> DataFrame:
    """Distinct links with a ``salt`` each, partitioned by ``(page_url, salt)`` and kept.

    ``links`` may repeat a pair; the salt is a function of the linked URL, so repeats meet in
    one partition and are dropped there without a second shuffle.
    """
    salted = links.filter(F.col("opponent_url").isNotNull()).select(
        "page_url", "opponent_url", F.pmod(F.xxhash64("opponent_url"), F.lit(salts)).alias("salt")
    )
    graph = (
        salted.repartition(partitions, "page_url", "salt")
        .dropDuplicates(["page_url", "salt", "opponent_url"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    graph.count()
    return graph


def _frontier_pages(frontier: DataFrame, salts: int) -> DataFrame:
    """Frontier URLs as ``page_url``, repeated once per salt to meet every part of the graph."""
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    return frontier.select(F.col("url").alias("page_url"), F.explode(every_salt).alias("salt"))


def not_reached(found: DataFrame, reached: DataFrame) -> DataFrame:
    """URLs of ``found`` that ``reached`` does not hold; both have a column ``url``.

    Spark knows the size of ``found`` when it is persisted and counted, and then broadcasts it
    if it is small; only the URLs that both sides hold are shuffled.
    """
    known = reached.select("url").join(found, "url", "left_semi")
    return found.join(known, "url", "left_anti")


def discover(
    seeds: DataFrame,
    edges: DataFrame,
    log: RoundLog | None = None,
    rounds_this_run: int | None = None,
    salts: int = 8,
) -> Discovery:
    """Breadth-first closure of ``seeds`` (column ``url``) over ``edges``.

    ``edges`` has ``page_url, opponent_url`` (repeats allowed) and exists only for saved
    pages, so a reached URL without a page contributes nothing. Stops when a round reaches
    nothing new; each round before that reaches at least one. With ``log`` the rounds are
    committed there and a call resumes after the last committed round; ``rounds_this_run``
    then ends a call early, after that many new rounds.
    """
    spark = seeds.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rounds, done, complete = log.load() if log is not None else ([], 0, False)
    if not rounds and not complete:
        first = seeds.filter(F.col("url").isNotNull()).select("url").distinct()
        first = first.select("url", F.lit(0).alias("depth"))
        rounds, done = [log.commit(0, first) if log is not None else checkpointed(first)], 1
    if complete:
        if not rounds:
            return Discovery(spark.createDataFrame([], "url STRING, depth INT"), 0, True)
        return Discovery(_union(rounds), done - 1, True)

    graph = partitioned_graph(edges, partitions, salts)
    try:
        for ran in count():
            depth = done
            if rounds_this_run is not None and ran >= rounds_this_run:
                return Discovery(_union(rounds), done, False)
            found = (
                _frontier_pages(rounds[-1], salts)
                .join(graph, ["page_url", "salt"])
                .select(F.col("opponent_url").alias("url"))
                .distinct()
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            found.count()
            fresh = not_reached(found, _union(rounds)).select("url", F.lit(depth).alias("depth"))
            fresh = log.commit(depth, fresh) if log is not None else checkpointed(fresh)
            found.unpersist()
            done += 1
            if fresh.isEmpty():
                return Discovery(_union(rounds), done - 1, True)
            rounds.append(fresh)
    finally:
        graph.unpersist()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def with_saved_flag(reached: DataFrame, athlete_pages: DataFrame) -> DataFrame:
    """``url, depth, saved``: whether a page is stored for each reached URL."""
    saved_urls = athlete_pages.select("url").distinct().withColumn("saved", F.lit(True))
    return reached.join(saved_urls, "url", "left").select(
        "url", "depth", F.coalesce(F.col("saved"), F.lit(False)).alias("saved")
    )


def discover_limited(roster: DataFrame, read_bouts: Callable[[DataFrame], DataFrame], limit: int) -> Discovery:
    """Discovery for trial runs: only athletes among the first ``limit`` registered are visited.

    Athletes are registered in id order: roster rows first (page, then row), then, round by
    round, the opponents first named on the pages visited in the previous round, in order of
    first mention; name-only opponents take positions too. A page is visited only when its
    athlete's id is at most ``limit``. ``reached`` holds the visited URLs with their round.
    Every registered athlete is still found by the later resolution steps; only visits are
    limited. ``read_bouts`` gives the bout rows of the pages whose ``url`` it is passed; it is
    called once for the pages of each round, so no other page need be parsed.
    """
    roster_ids = dense_ids(roster.select("page_url", "row_pos", "url"), ["page_url", "row_pos"])
    registered = roster_ids.count()
    visited = checkpointed(
        roster_ids.filter(F.col("id") <= F.lit(limit)).select("url").distinct().select("url", F.lit(0).alias("depth"))
    )
    known_urls = checkpointed(roster.select("url").distinct())
    known_names = None
    rounds = [visited]
    depth = 0
    while registered < limit:
        depth += 1
        mentions = read_bouts(rounds[-1].select("url")).select(
            "opponent_url", "opponent_name", F.struct("page_url", "row_pos").alias("m")
        )
        linked = (
            mentions.filter(F.col("opponent_url").isNotNull())
            .groupBy(F.col("opponent_url").alias("key"))
            .agg(F.min("m").alias("m"))
            .join(known_urls.select(F.col("url").alias("key")), "key", "left_anti")
            .select("key", "m", F.lit(True).alias("is_url"))
        )
        stubs = mentions.filter(F.col("opponent_url").isNull()).groupBy(
            F.col("opponent_name").alias("key")
        ).agg(F.min("m").alias("m"))
        if known_names is not None:
            stubs = stubs.join(known_names.select(F.col("name").alias("key")), "key", "left_anti")
        fresh = linked.unionByName(stubs.select("key", "m", F.lit(False).alias("is_url")))
        fresh = dense_ids(fresh, ["m", "is_url"], start=registered + 1)
        found = fresh.count()
        if found == 0:
            break
        registered += found
        known_urls = checkpointed(
            known_urls.unionByName(fresh.filter("is_url").select(F.col("key").alias("url")))
        )
        names = fresh.filter(~F.col("is_url")).select(F.col("key").alias("name"))
        known_names = checkpointed(names if known_names is None else known_names.unionByName(names))
        nxt = checkpointed(
            fresh.filter(F.col("is_url") & (F.col("id") <= F.lit(limit))).select(
                F.col("key").alias("url"), F.lit(depth).alias("depth")
            )
        )
        if nxt.isEmpty():
            break
        rounds.append(nxt)
    else:
        # Enough athletes are registered, but the last pages are visited too.
        read_bouts(rounds[-1].select("url"))
    return Discovery(_union(rounds), len(rounds) - 1, True)
