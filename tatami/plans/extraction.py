"""The extraction crawl: stored pages to athlete, match and performance tables.

Steps, all distributed:

1. parse every stored athlete page once on the executors and save the narrow record rows
   (valid bout rows and rejects) — the only Python step;
2. read the roster pages into the seed athletes;
3. discover pages breadth-first through opponent links (resumable round by round);
4. resolve identities with joins and grouped first mentions, number athletes densely;
5. derive the match and performance tables and write them as a named snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.discover import Discovery, RoundLog, discover, discover_limited
from tatami.operators.extract import bout_rejects, bout_rows, extract_roster, parsed_record_rows
from tatami.operators.html import RECORD_TABLE_CLASS
from tatami.operators.joins import hot_key_join
from tatami.operators.resolve import (
    assign_ids,
    mirror_performances,
    own_performances,
    performance_table,
    project_matches,
    resolve_linked,
    resolve_unlinked,
    visited_bouts,
)
from tatami.sources.snapshot import write_snapshot
from tatami.sources.storage import checkpointed, commit_records, new_run_id, stored
from tatami.sources.tables import Tables


@dataclass
class Crawl:
    """Everything a crawl produced before the tables are built."""

    roster: DataFrame
    record_rows: DataFrame
    bouts: DataFrame
    discovery: Discovery

    @property
    def reached(self) -> DataFrame:
        return self.discovery.reached

    def visited_bouts(self) -> DataFrame:
        return visited_bouts(self.bouts, self.reached)


def parse_sources(
    roster_pages: DataFrame,
    athlete_pages: DataFrame,
    base_url: str,
    table_class: str = RECORD_TABLE_CLASS,
):
    """``(roster, record_rows, bouts)``, each saved once so later steps never re-parse."""
    roster = checkpointed(extract_roster(roster_pages, base_url))
    record_rows = checkpointed(parsed_record_rows(athlete_pages, table_class))
    bouts = bout_rows(record_rows, base_url)
    return roster, record_rows, bouts


def _input_mark(roster_pages: DataFrame, athlete_pages: DataFrame, *settings: str) -> str:
    """A text that tells one crawl's input from another's, from all columns of the pages but their bodies."""
    marks = []
    for pages in (roster_pages, athlete_pages):
        told = F.xxhash64(*[c for c in pages.columns if c != "html"]).cast("decimal(38,0)")
        marks += pages.agg(F.count(F.lit(1)), F.coalesce(F.sum(told), F.lit(0))).first()
    return " ".join(map(str, [*marks, *settings]))


def _committed_parse(
    roster_pages: DataFrame,
    athlete_pages: DataFrame,
    base_url: str,
    table_class: str,
    state_folder: str,
):
    """:func:`parse_sources` whose results are kept in the crawl's state folder.

    The first run parses and commits the roster and record rows; a resumed run reads them
    back instead of parsing the pages again. A folder that holds the state of a crawl over
    other pages is refused.
    """
    spark = roster_pages.sparkSession
    folder = f"{state_folder.rstrip('/')}/parsed"
    mark = _input_mark(roster_pages, athlete_pages, base_url, table_class)
    records = commit_records(spark, f"{folder}/_commits")
    done = records.orderBy("attempt").limit(1).collect() if records is not None else []
    if done:
        if done[0]["input"] != mark:
            raise ValueError(f"{state_folder} holds the state of a crawl over other pages")
        attempt = done[0]["attempt"]
    else:
        attempt = new_run_id()
        extract_roster(roster_pages, base_url).write.parquet(f"{folder}/{attempt}/roster")
        parsed_record_rows(athlete_pages, table_class).write.parquet(f"{folder}/{attempt}/record_rows")
        spark.createDataFrame([(attempt, mark)], "attempt STRING, input STRING").coalesce(1).write.parquet(
            f"{folder}/_commits/{attempt}"
        )
    roster = spark.read.parquet(f"{folder}/{attempt}/roster")
    record_rows = spark.read.parquet(f"{folder}/{attempt}/record_rows")
    return roster, record_rows, bout_rows(record_rows, base_url)


def crawl_parsed(roster_pages: DataFrame, record_rows: DataFrame, base_url: str) -> Crawl:
    """Discovery over record rows parsed earlier (for example by the page stream).

    ``record_rows`` is ``page_url, row_pos, cells, reason`` as
    :func:`tatami.streaming.pages.read_parsed_pages` returns it.
    """
    roster = checkpointed(extract_roster(roster_pages, base_url))
    record_rows = checkpointed(record_rows)
    bouts = bout_rows(record_rows, base_url)
    found = discover(roster.select("url"), bouts.select("page_url", "opponent_url"))
    return Crawl(roster=roster, record_rows=record_rows, bouts=bouts, discovery=found)


def _trial_crawl(roster_pages: DataFrame, athlete_pages: DataFrame, base_url: str, table_class: str, limit: int) -> Crawl:
    """A crawl that looks up and parses the pages of each round instead of parsing all."""
    roster = checkpointed(extract_roster(roster_pages, base_url))
    parsed = []

    def read_bouts(urls: DataFrame) -> DataFrame:
        # Stored, the URLs have a known size, and Spark does not shuffle page bodies to find a few.
        pages = athlete_pages.join(stored(urls, "visits"), "url", "left_semi")
        parsed.append(checkpointed(parsed_record_rows(pages, table_class)))
        return bout_rows(parsed[-1], base_url)

    found = discover_limited(roster, read_bouts, limit)
    record_rows = reduce(DataFrame.unionByName, parsed)
    return Crawl(roster=roster, record_rows=record_rows, bouts=bout_rows(record_rows, base_url), discovery=found)


def crawl(
    roster_pages: DataFrame,
    athlete_pages: DataFrame,
    base_url: str,
    state_folder: str | None = None,
    rounds_this_run: int | None = None,
    table_class: str = RECORD_TABLE_CLASS,
    limit: int | None = None,
) -> Crawl:
    """Parse the pages and discover every page reachable from the roster.

    With ``state_folder`` the parsed rows and each finished discovery round are persisted
    there and a repeated call resumes after the last round without parsing again;
    ``rounds_this_run`` bounds the rounds one call runs.
    With ``limit`` (a trial run) only athletes among the first ``limit`` registered are
    visited and only their pages are parsed; every athlete found is still kept.
    """
    if limit is not None:
        return _trial_crawl(roster_pages, athlete_pages, base_url, table_class, limit)
    if state_folder:
        roster, record_rows, bouts = _committed_parse(
            roster_pages, athlete_pages, base_url, table_class, state_folder
        )
    else:
        roster, record_rows, bouts = parse_sources(roster_pages, athlete_pages, base_url, table_class)
    log = RoundLog(roster.sparkSession, state_folder) if state_folder else None
    links = bouts.select("page_url", "opponent_url")
    found = discover(roster.select("url"), links, log=log, rounds_this_run=rounds_this_run)
    return Crawl(roster=roster, record_rows=record_rows, bouts=bouts, discovery=found)


@dataclass
class Extracted:
    """The built tables; ``athletes`` also carries each athlete's ``kind``."""

    tables: Tables
    athletes: DataFrame
    rejects: DataFrame


def build_tables(result: Crawl) -> Extracted:
    """Resolve identities and build the athlete, match and performance tables of a crawl."""
    if not result.discovery.complete:
        raise RuntimeError("the crawl is not complete; resume it before building tables")
    vb = checkpointed(result.visited_bouts())
    linked = resolve_linked(vb, result.roster)
    stubs = resolve_unlinked(vb)
    athletes = checkpointed(assign_ids(result.roster, linked, stubs))
    performance = performance_table(athletes, own_performances(vb), mirror_performances(vb))
    tables = Tables(
        athlete=athletes.select("id", "name", "nickname", "url"),
        match=project_matches(vb),
        performance=performance,
    )
    return Extracted(tables=tables, athletes=athletes, rejects=bout_rejects(result.record_rows))


def extract_to_snapshot(
    roster_pages: DataFrame,
    athlete_pages: DataFrame,
    base_url: str,
    root: str,
    name: str | None = None,
    fmt: str = "parquet",
    state_folder: str | None = None,
    limit: int | None = None,
) -> tuple[str, str]:
    """The monthly extraction: crawl, build and write a named snapshot (default: today).

    Rejected rows are kept beside the tables as ``rejects``. Returns ``(name, folder)``.
    """
    built = build_tables(
        crawl(roster_pages, athlete_pages, base_url, state_folder=state_folder, limit=limit)
    )
    tables = {
        "athlete": built.tables.athlete,
        "match": built.tables.match,
        "performance": built.tables.performance,
    }
    name, folder, _ = write_snapshot(tables, root, name, fmt=fmt, extra={"rejects": built.rejects})
    return name, folder


def performance_by_identity(tables: Tables) -> DataFrame:
    """Performance rows shown by athlete identity: ``athlete_url, athlete_name, match_id, result``.

    Surrogate ids differ between runs; URL and name do not, so this is how two extractions
    are compared.
    """
    a = tables.athlete.select(
        F.col("id").alias("athlete_id"),
        F.coalesce(F.col("url"), F.lit("")).alias("athlete_url"),
        F.col("name").alias("athlete_name"),
    )
    return (
        hot_key_join(tables.performance, a, "athlete_id")
        .select("athlete_url", "athlete_name", "match_id", "result")
        .distinct()
    )
