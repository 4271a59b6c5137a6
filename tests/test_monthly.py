"""The monthly run and the comparison of snapshots. All pages and tables written here are made up for the test."""

import pytest

from tatami.functions.methods import is_finish
from tatami.jobs import extraction
from tatami.jobs.run import job_options
from tatami.plans import monthly
from tatami.sources.snapshot import  read_snapshot, write_snapshot


def percent(n, d):
    return None if d == 0 else (20000 * n + d) // (2 * d) / 100


def expected_records(spark, want):
    """Rows by url from the plain crawl, and the first-mentioned version of every match."""
    fields = ("match_id", "year", "competition", "method", "stage", "weight")
    first = {}
    for b in sorted(want["visited"], key=lambda b: (want["depth"][b["page_url"]], b["page_url"], b["row_pos"])):
        first.setdefault(b["match_id"], tuple(b[f] for f in fields))
    methods = spark.createDataFrame([(m[3],) for m in first.values()], "method string").distinct()
    finishing = {r["method"]: r["finish"] for r in methods.select("method", is_finish("method").alias("finish")).collect()}
    names = {}
    for _, _, name, _, url in want["roster"]:
        names[url] = min(name, names.get(url, name))
    rows = set()
    for url in {b["page_url"] for b in want["visited"]}:
        results = {(b["match_id"], b["result"]) for b in want["visited"] if b["page_url"] == url}
        wins = [m for m, result in results if result == "W"]
        subs = sum(finishing[first[m][3]] for m in wins)
        name = names.get(url) or want["linked"][url]
        rows.add((url, name, len(wins), subs, len(results), percent(len(wins), len(results)), percent(subs, len(wins))))
    return rows, set(first.values())


def test_settings_reach_the_job():
    assert job_options(extraction.monthly_refresh, ["method=Points", "limit=5", "name=a=b"]) == {"method": "Points", "limit": 5, "name": "a=b"}
    with pytest.raises(SystemExit):
        job_options(extraction.monthly_refresh, ["page=3"])
