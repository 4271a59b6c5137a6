"""Extraction jobs over the stored pages of a table folder.

The folder's ``roster_pages`` and ``athlete_pages`` tables hold pages of the records site
``SITE``; profile links on them are relative and are made absolute with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.operators import discover as disc
from tatami.operators import extract as ext
from tatami.operators import html
from tatami.operators import resolve as res
from tatami.plans import extraction as plan
from tatami.plans import monthly
from tatami.sources.snapshot import read_snapshot, read_snapshot_folder, write_snapshot
from tatami.sources.storage import new_run_id, work_folder
from tatami.sources.tables import ATHLETE_PAGES_TABLE, ROSTER_PAGES_TABLE, read_table

# Address of the records site whose pages the table folders hold.
SITE = "https://grappling-records.example"

# Page limit of a trial crawl: athletes registered beyond it are kept but not visited.
TRIAL_LIMIT = 1000


def _pages(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, ROSTER_PAGES_TABLE),
        read_table(spark, tables_dir, ATHLETE_PAGES_TABLE),
    )


def _crawl(spark: SparkSession, tables_dir: str) -> plan.Crawl:
    roster_pages, athlete_pages = _pages(spark, tables_dir)
    return plan.crawl(roster_pages, athlete_pages, SITE)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page once, roster and athlete pages together."""
    return ext.read_pages(*_pages(spark, tables_dir))


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of cells of each athlete page's record table."""
    return html.html_table_rows(read_table(spark, tables_dir, ATHLETE_PAGES_TABLE))


def extract_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, nickname and profile URL of every listed roster row."""
    return ext.extract_roster(read_table(spark, tables_dir, ROSTER_PAGES_TABLE), SITE)


def extract_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid bout row of every saved athlete page."""
    return ext.extract_bouts(read_table(spark, tables_dir, ATHLETE_PAGES_TABLE), SITE)


def bout_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed record tables and bout rows, each with the reason it was rejected."""
    return ext.bout_rejects(ext.parsed_record_rows(read_table(spark, tables_dir, ATHLETE_PAGES_TABLE)))


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opponent link graph between athlete pages."""
    return disc.link_edges(extract_bouts(spark, tables_dir))


def discover_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL reachable from the roster, with its depth and whether a page is saved."""
    found = _crawl(spark, tables_dir)
    return disc.with_saved_flag(found.reached, read_table(spark, tables_dir, ATHLETE_PAGES_TABLE))


def unreachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved athlete pages that discovery from the roster never reaches."""
    found = _crawl(spark, tables_dir)
    saved = read_table(spark, tables_dir, ATHLETE_PAGES_TABLE).select("url").distinct()
    return saved.join(found.reached, "url", "left_anti")


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached URLs with no saved page, with their depth and number of mentions."""
    found = _crawl(spark, tables_dir)
    saved = read_table(spark, tables_dir, ATHLETE_PAGES_TABLE).select("url").distinct()
    missing = found.reached.join(saved, "url", "left_anti")
    mentions = (
        found.visited_bouts()
        .filter(F.col("opponent_url").isNotNull())
        .groupBy(F.col("opponent_url").alias("url"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return missing.join(mentions, "url", "left").select(
        "url", "depth", F.coalesce(F.col("mentions"), F.lit(0).cast("long")).alias("mentions")
    )


def resolve_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked opponents not on the roster, each once, named as first mentioned."""
    found = _crawl(spark, tables_dir)
    return res.resolve_linked(found.visited_bouts(), found.roster).select("url", "name", "nickname")


def resolve_unlinked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-only opponents: one stub per distinct printed name, with its number of mentions."""
    found = _crawl(spark, tables_dir)
    return res.resolve_unlinked(found.visited_bouts()).select("name", "url", "nickname", "mentions")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted athlete with a dense id, roster rows first."""
    built = plan.build_tables(_crawl(spark, tables_dir))
    return built.athletes.select("id", "name", "url")


def project_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table built from the bout rows of visited pages."""
    return res.project_matches(_crawl(spark, tables_dir).visited_bouts())


def own_performances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visited page owner's printed results."""
    return res.own_performances(_crawl(spark, tables_dir).visited_bouts())


def mirror_performances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted results for opponents printed without a link."""
    return res.mirror_performances(_crawl(spark, tables_dir).visited_bouts())


def extracted_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of athletes one crawl produces, as name, nickname and URL."""
    built = plan.build_tables(_crawl(spark, tables_dir))
    return res.union_rows(built.athletes.select("name", "nickname", "url"))


def stub_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stubs named exactly like a profiled athlete, with the number of such profile URLs."""
    found = _crawl(spark, tables_dir)
    vb = found.visited_bouts()
    stubs = res.resolve_unlinked(vb).select("name")
    linked = res.resolve_linked(vb, found.roster).select("name", "url")
    profiled = found.roster.select("name", "url").unionByName(linked)
    return (
        profiled.join(stubs, "name", "left_semi")
        .groupBy("name")
        .agg(F.countDistinct("url").alias("profiled_urls"))
    )


def _snapshot_identity(
    spark: SparkSession, tables_dir: str, fmt: str, limit: int | None = None, root: str | None = None, name: str | None = None
) -> DataFrame:
    roster_pages, athlete_pages = _pages(spark, tables_dir)
    root = root or work_folder(spark, "snapshots")
    name, _ = plan.extract_to_snapshot(roster_pages, athlete_pages, SITE, root, name, fmt=fmt, limit=limit)
    return plan.performance_by_identity(read_snapshot(spark, root, name))


def extract_snapshot(
    spark: SparkSession, tables_dir: str, root: str | None = None, name: str | None = None, limit: int | None = None
) -> DataFrame:
    """Run the extraction into a Parquet snapshot, by default named after today; return its performances by identity."""
    return _snapshot_identity(spark, tables_dir, "parquet", limit, root, name)


def monthly_refresh(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    name: str | None = None,
    method: str = "Armbar",
    limit: int | None = None,
) -> DataFrame:
    """Extract the pages, publish the snapshot, and report wins and finishes from the published tables.

    Under ``root`` the run keeps ``snapshots``, the ``published`` tables and, per snapshot and run,
    both ``reports``: athlete records, which it returns, and the specialists of ``method``.
    """
    root = (root or work_folder(spark, "monthly")).rstrip("/")
    run = monthly.monthly_refresh(*_pages(spark, tables_dir), SITE, f"{root}/snapshots", f"{root}/published", name, method, limit)
    reports = f"{root}/reports/{run.snapshot}/{new_run_id()}"
    run.specialists.write.parquet(f"{reports}/method_specialists")
    run.records.write.parquet(f"{reports}/athlete_records")
    return spark.read.parquet(f"{reports}/athlete_records")


def extract_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extraction into a dated CSV snapshot; return its performances by identity."""
    return _snapshot_identity(spark, tables_dir, "csv")


def extract_snapshot_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trial extraction visiting only the first ``TRIAL_LIMIT`` registered athletes."""
    return _snapshot_identity(spark, tables_dir, "parquet", limit=TRIAL_LIMIT)


def limit_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a trial crawl visits (``url, depth``) and the athlete id that earned the visit."""
    roster_pages, athlete_pages = _pages(spark, tables_dir)
    found = plan.crawl(roster_pages, athlete_pages, SITE, limit=TRIAL_LIMIT)
    built = plan.build_tables(found)
    ids = built.athletes.filter(F.col("url") != "").groupBy("url").agg(F.min("id").alias("athlete_id"))
    return found.reached.join(ids, "url", "left").select("url", "depth", "athlete_id")


def extract_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl one discovery round per run, resuming from saved state until complete.

    The same state folder carries the crawl across runs; the snapshot is written only once
    discovery is complete, and equals that of an uninterrupted run.
    """
    roster_pages, athlete_pages = _pages(spark, tables_dir)
    state = work_folder(spark, "crawl-state")
    step = plan.crawl(roster_pages, athlete_pages, SITE, state_folder=state, rounds_this_run=1)
    while not step.discovery.complete:
        step = plan.crawl(roster_pages, athlete_pages, SITE, state_folder=state, rounds_this_run=1)
    built = plan.build_tables(step)
    root = work_folder(spark, "snapshots")
    _, folder, _ = write_snapshot(
        {"athlete": built.tables.athlete, "match": built.tables.match, "performance": built.tables.performance},
        root,
        extra={"rejects": built.rejects},
    )
    return plan.performance_by_identity(read_snapshot_folder(spark, folder))


def conflicting_match_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For matches printed differently on visited pages, which page printed which version."""
    return res.conflicting_match_pages(_crawl(spark, tables_dir).visited_bouts())
