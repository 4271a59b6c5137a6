"""The monthly run: stored pages to a snapshot, the snapshot to published tables, and the reports.

Every step takes its input from what the one before has stored, by name, so a run can be repeated
from any of them, and the reports show exactly what was published.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tatami.operators.resolve import match_versions
from tatami.plans.extraction import build_tables, crawl
from tatami.plans.load import PUBLISHED, load_snapshot
from tatami.plans.reports import method_specialists, records_by_url
from tatami.sources.snapshot import read_snapshot, write_snapshot

# Tables that a snapshot keeps beside the three that are published.
REJECTS = "rejects"
OTHER_VERSIONS = "other_match_versions"


class MonthlyRun(NamedTuple):
    """``snapshot`` is its name; both reports read the published tables."""

    snapshot: str
    records: DataFrame
    specialists: DataFrame


class NotPublishable(ValueError):
    """The snapshot was not published; ``report`` lists why, as in the validation report."""

    def __init__(self, name: str, report: DataFrame):
        super().__init__(f"snapshot {name!r} is not clean and was not published; the published tables are unchanged")
        self.report = report


def publishable_snapshot(
    roster_pages: DataFrame, athlete_pages: DataFrame, base_url: str, root: str, name: str | None = None, limit: int | None = None
) -> str:
    """Extract the pages into snapshot ``name`` (default: today) under ``root``; returns its name.

    Where pages print a match in several versions, the match table has the first-mentioned one and
    the others are kept beside it, as are rejected tables and rows with the reason. ``limit`` is the
    page limit of a trial run.
    """
    found = crawl(roster_pages, athlete_pages, base_url, limit=limit)
    built = build_tables(found)
    match, other = match_versions(found.visited_bouts())
    tables = built.tables._replace(match=match)._asdict()
    return write_snapshot(tables, root, name, extra={REJECTS: built.rejects, OTHER_VERSIONS: other})[0]


def monthly_refresh(
    roster_pages: DataFrame,
    athlete_pages: DataFrame,
    base_url: str,
    snapshots: str,
    published: str,
    name: str | None = None,
    method: str = "Armbar",
    limit: int | None = None,
) -> MonthlyRun:
    """Extract the pages, publish the snapshot if it is clean, and report from the published tables.

    ``snapshots`` and ``published`` are the folders of the named snapshots and of the published
    tables. A snapshot that is not clean raises :class:`NotPublishable` and leaves the published
    tables as they were. The same pages give the same tables again.
    """
    spark = roster_pages.sparkSession
    name = publishable_snapshot(roster_pages, athlete_pages, base_url, snapshots, name, limit)
    report = load_snapshot(read_snapshot(spark, snapshots, name), published)
    if not report.isEmpty():
        raise NotPublishable(name, report)
    tables = read_snapshot(spark, published, PUBLISHED)
    return MonthlyRun(name, records_by_url(tables), method_specialists(tables, method))
