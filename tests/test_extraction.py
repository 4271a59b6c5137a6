"""Extraction jobs against a plain-Python crawl, on hand-made pages and on the stored pages."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tatami.operators import discover as disc
from tatami.operators import extract as ext
from tatami.operators import resolve as res
from tatami.plans import extraction as plan
from tests import bruteforce

BASE = "https://records.test"

# Made-up pages for the test, with the oddities the crawler must survive.
HEAD = "<tr><th>ID</th><th>Opponent</th><th>W/L</th><th>Method</th><th>Competition</th><th>Weight</th><th>Stage</th><th>Year</th></tr>"


def record_page(rows: str, tbody: bool = True) -> str:
    body = f"<tbody>{rows}</tbody>" if tbody else rows
    return (
        '<html><body><table class="other"><tr><td>x</td></tr></table>'
        f'<table class="table table-striped sort_table"><thead>{HEAD}</thead>{body}</table>'
        "<p>end<br></p></body></html>"
    )


def bout(mid, opp, result, method="Armbar", comp="Open", weight="ABS", stage="F", year="2020"):
    return (
        f"<tr>\n\t<td>{mid}</td>\n\t<td>{opp}</td>\n\t<td>{result}</td>\n\t<td>{method}</td>"
        f"<td>{comp}</td><td>{weight}</td><td>{stage}</td><td>{year}</td></tr>"
    )


def linked(name, n):
    return f'<span>{name}</span><a href="/?p={n}">{name}</a>'


ROSTER = (
    "<html><table><thead><tr><th>First</th><th>Last</th><th>Nick</th><th>Team</th></tr>"
    "<tr><th>A</th><th>B</th></tr></thead><tbody>"
    '<tr><td><a href="/?p=1">Ana</a></td><td><a href="/?p=1"> Lima</a></td><td></td><td>T</td></tr>'
    '<tr><td><a href="/?p=2">Bo</a></td><td><a href="/?p=2">Cruz</a></td><td><a href="/?p=2">The &amp; Wall</a></td><td>T</td></tr>'
    '<tr><td><a href="/?p=2">Bo</a></td><td><a href="/?p=2">Cruz</a></td><td></td><td>T</td></tr>'
    "<tr><td>short</td><td>row</td></tr>"
    '<tr><td>no link</td><td>x</td><td></td><td>T</td></tr>'
    "</tbody></table></html>"
)

PAGES = {
    # Ana: cycle 1 -> 3 -> 4 -> 1; unlinked namesake of Bo; unknown opponents; odd cells
    "/?p=1": record_page(
        bout(" 10\n", linked("Cy Dee", 3), "W", method='<a href="/?p=900">Heel <b>hook</b></a>')
        + bout(11, "<span>Bo Cruz</span>", "L", method="Pts: 2x0")
        + bout(12, "<span>N/A</span>", "W", method="")
        + bout(13, "<span>na</span>", "D", comp="Copa &amp; Sul<br>")
        + bout(14, "Plain Name", "W")
        + bout(15, "<span>X</span>", "W", year="2O19")
        + "<tr><td>16</td><td><span>Y</span></td><td>W</td></tr>"
        + bout("17a", "<span>Z</span>", "W")
        + bout(18, linked("Ghost", 7), "W")
        + bout(19, "<span>Ünknown Ñame</span>", "NC", year="")
        + bout(23, "<span>Ünknown Ñame</span>", "NC")
    ),
    "/?p=2": record_page(bout(11, linked("Ana Lima", 1), "W", method="Pts: 2x0") + bout(20, "<span>Bo Cruz</span>", "W")),
    "/?p=3": record_page(bout(10, linked("Ana Lima", 1), "L") + bout(21, linked("Dee Four", 4), "W", stage="SF")),
    "/?p=4": record_page(bout(21, linked("Cy Dee", 3), "L", stage="F") + bout(22, linked("Ana", 1), "W")),
    "/?p=5": record_page(bout(30, linked("Eve", 6), "W")),
    "/?p=6": record_page(bout(30, linked("Fay", 5), "L")),
    "/?p=8": record_page(bout(40, "<span>Q</span>", "W"), tbody=False),
    "/?p=9": "<html><p>error 500</p></td></html>",
}


def _frames(spark, roster: dict, athletes: dict, copies=()):
    ts = dt.datetime(2026, 6, 1)
    rp = spark.createDataFrame([(u, h, ts) for u, h in roster.items()], "url STRING, html STRING, fetched_at TIMESTAMP")
    rows = [(u, h, ts) for u, h in athletes.items()] + [(u, athletes[u], ts) for u in copies]
    ap = spark.createDataFrame(rows, "url STRING, html STRING, fetched_at TIMESTAMP")
    return rp, ap


@pytest.fixture(scope="module")
def handmade(spark):
    roster = {BASE + "/roster?page=1": ROSTER}
    athletes = {BASE + k: v for k, v in PAGES.items()}
    rp, ap = _frames(spark, roster, athletes, copies=[BASE + "/?p=3"])
    return rp, ap, bruteforce.crawl(roster, athletes, BASE)


def _stored(data_root, folder):
    def read(t):
        return {
            u: h
            for u, h in duckdb.sql(
                f"SELECT url, any_value(html) FROM '{data_root}/{folder}/{t}.parquet' GROUP BY url"
            ).fetchall()
        }

    return read("roster_pages"), read("athlete_pages")


@pytest.fixture(scope="module", params=["handmade", "sf0.001", "odd"])
def case(request, spark, data_root, handmade):
    if request.param == "handmade":
        return handmade + (BASE,)
    base = "https://grappling-records.example"
    roster, athletes = _stored(data_root, request.param)
    rp = spark.read.parquet(f"{data_root}/{request.param}/roster_pages.parquet")
    ap = spark.read.parquet(f"{data_root}/{request.param}/athlete_pages.parquet")
    return rp, ap, bruteforce.crawl(roster, athletes, base), base


@pytest.fixture(scope="module")
def crawled(case):
    rp, ap, want, base = case
    return plan.crawl(rp, ap, base), want, base


def test_roster(case):
    rp, _, want, base = case
    got = [tuple(r) for r in ext.extract_roster(rp, base).collect()]
    assert sorted(got) == sorted(want["roster"])


def test_bouts_and_rejects(crawled):
    got, want, _ = crawled
    bouts = [r.asDict() for r in got.bouts.collect()]
    assert sorted(bouts, key=lambda b: (b["page_url"], b["row_pos"])) == sorted(
        want["bouts"], key=lambda b: (b["page_url"], b["row_pos"])
    )
    rejects = sorted(tuple(r) for r in ext.bout_rejects(got.record_rows).collect())
    assert rejects == sorted(want["rejects"], key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))


def test_discovery_depths(crawled):
    got, want, _ = crawled
    assert got.discovery.complete
    assert {r["url"]: r["depth"] for r in got.reached.collect()} == want["depth"]


def test_resolution(crawled):
    got, want, _ = crawled
    vb = got.visited_bouts()
    linked = {r["url"]: r["name"] for r in res.resolve_linked(vb, got.roster).collect()}
    assert linked == want["linked"]
    stubs = {r["name"]: r["mentions"] for r in res.resolve_unlinked(vb).collect()}
    assert stubs == want["mentions"]
    matches = {tuple(r) for r in res.project_matches(vb).collect()}
    assert matches == want["matches"]


def test_snapshot_tables(crawled):
    got, want, _ = crawled
    built = plan.build_tables(got)
    ids = built.athletes.collect()
    n = len(ids)
    assert sorted(r["id"] for r in ids) == list(range(1, n + 1))
    assert n == len(want["roster"]) + len(want["linked"]) + len(want["stubs"])
    roster_max = max(r["id"] for r in ids if r["kind"] == "roster")
    assert all(r["id"] > roster_max for r in ids if r["kind"] != "roster")
    first = {**{u: f for u, f in want["linked_first"].items()}, **{("", s): f for s, f in want["stubs"].items()}}
    found = sorted((r for r in ids if r["kind"] != "roster"), key=lambda r: r["id"])
    keys = [first[r["url"]] if r["url"] else first[("", r["name"])] for r in found]
    assert keys == sorted(keys)
    perf = {tuple(r) for r in plan.performance_by_identity(built.tables).collect()}
    assert perf == want["performance"]


def test_handmade_expectations(handmade, spark):
    rp, ap, want = handmade
    got = plan.crawl(rp, ap, BASE)
    depth = {r["url"]: r["depth"] for r in got.reached.collect()}
    assert depth[BASE + "/?p=7"] == 1  # linked, no page: reached, contributes nothing
    assert BASE + "/?p=5" not in depth and BASE + "/?p=8" not in depth  # off the roster
    stubs = {r["name"] for r in res.resolve_unlinked(got.visited_bouts()).collect()}
    assert {"Unknown", "Bo Cruz", "Ünknown Ñame"} <= stubs  # namesake stays a separate stub
    reasons = {(r["page_url"][len(BASE):], r["row_pos"]): r["reason"] for r in ext.bout_rejects(got.record_rows).collect()}
    assert reasons == {
        ("/?p=1", 5): "no_span",
        ("/?p=1", 6): "bad_year",
        ("/?p=1", 7): "short_row",
        ("/?p=1", 8): "bad_match_id",
        ("/?p=1", 10): "bad_year",
        ("/?p=8", None): "no_tbody",
    }
    roster = ext.extract_roster(rp, BASE).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["name"], r["nickname"]) for r in roster] == [
        (1, "Ana Lima", ""), (2, "Bo Cruz", "The & Wall"), (3, "Bo Cruz", ""),
    ]
    bouts = {r["row_pos"]: r for r in got.bouts.filter(F.col("page_url") == BASE + "/?p=1").collect()}
    assert bouts[1]["match_id"] == 10 and bouts[1]["method"] == "Heel hook"
    assert bouts[4]["competition"] == "Copa & Sul" and bouts[4]["opponent_name"] == "Unknown"
    edges = {(r["page_url"], r["opponent_url"]) for r in disc.link_edges(got.bouts).collect()}
    assert (BASE + "/?p=1", BASE + "/?p=900") not in edges


def test_resume_gives_same_result(spark, scratch, handmade):
    rp, ap, want = handmade
    state = f"{scratch}/crawl-state-handmade"
    step = plan.crawl(rp, ap, BASE, state_folder=state, rounds_this_run=1)
    assert not step.discovery.complete
    runs = 1
    while not step.discovery.complete:
        step = plan.crawl(rp, ap, BASE, state_folder=state, rounds_this_run=1)
        runs += 1
    assert runs >= 3
    assert {r["url"]: r["depth"] for r in step.reached.collect()} == want["depth"]
    perf = {tuple(r) for r in plan.performance_by_identity(plan.build_tables(step).tables).collect()}
    assert perf == want["performance"]
    again = plan.crawl(rp, ap, BASE, state_folder=state)
    assert again.discovery.complete and again.reached.count() == len(want["depth"])
    with pytest.raises(ValueError, match="other pages"):
        plan.crawl(rp, ap.limit(1), BASE, state_folder=state)


@pytest.mark.parametrize("limit", [1, 2, 4, 7, 12, 60])
def test_limited_crawl(spark, data_root, limit):
    base = "https://grappling-records.example"
    roster, athletes = _stored(data_root, "sf0.001")
    depth, ids = bruteforce.crawl_limited(roster, athletes, base, limit)
    rp = spark.read.parquet(f"{data_root}/sf0.001/roster_pages.parquet")
    ap = spark.read.parquet(f"{data_root}/sf0.001/athlete_pages.parquet")
    got = plan.crawl(rp, ap, base, limit=limit)
    assert {r["url"]: r["depth"] for r in got.reached.collect()} == depth
    built = plan.build_tables(got)
    roster_rows = sorted(ext.extract_roster(rp, base).collect(), key=lambda r: (r["page_url"], r["row_pos"]))
    got_ids = {}
    by_kind = built.athletes.collect()
    roster_ids = sorted(r["id"] for r in by_kind if r["kind"] == "roster")
    for r, i in zip(roster_rows, roster_ids):
        got_ids[("roster", r["page_url"], r["row_pos"])] = i
    for r in by_kind:
        if r["kind"] == "linked":
            got_ids[("url", r["url"])] = r["id"]
        elif r["kind"] == "stub":
            got_ids[("name", r["name"])] = r["id"]
    want = {k: v for k, v in ids.items()}
    assert {k: v for k, v in got_ids.items() if k in want} == want


def test_limit_one_keeps_both_roster_athletes(spark, handmade):
    rp, ap, _ = handmade
    got = plan.crawl(rp, ap, BASE, limit=1)
    assert [r["url"] for r in got.reached.collect()] == [BASE + "/?p=1"]
    # The other saved pages are not even parsed.
    assert {r["page_url"] for r in got.record_rows.collect()} == {BASE + "/?p=1"}
    built = plan.build_tables(got)
    kinds = [r["kind"] for r in built.athletes.collect()]
    assert kinds.count("roster") == 3


def test_conflicting_match_pages(crawled):
    got, want, _ = crawled
    versions: dict[int, set] = {}
    for b in want["visited"]:
        versions.setdefault(b["match_id"], set()).add(
            (b["year"], b["competition"], b["method"], b["stage"], b["weight"])
        )
    expected = sorted(
        (b["match_id"], b["page_url"], b["row_pos"])
        for b in want["visited"]
        if len(versions[b["match_id"]]) > 1
    )
    rows = res.conflicting_match_pages(got.visited_bouts()).collect()
    assert sorted((r["match_id"], r["page_url"], r["row_pos"]) for r in rows) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_audits_and_athlete_sets(spark, data_root, folder):
    from tatami.jobs import extraction as jobs

    base = "https://grappling-records.example"
    tables_dir = f"{data_root}/{folder}"
    roster, athletes = _stored(data_root, folder)
    want = bruteforce.crawl(roster, athletes, base)
    depth = want["depth"]

    saved = {r["url"]: (r["depth"], r["saved"]) for r in jobs.discover_pages(spark, tables_dir).collect()}
    assert saved == {u: (d, u in athletes) for u, d in depth.items()}

    assert {r["url"] for r in jobs.unreachable_pages(spark, tables_dir).collect()} == set(athletes) - set(depth)

    mentions: dict[str, int] = {}
    for b in want["visited"]:
        if b["opponent_url"] is not None:
            mentions[b["opponent_url"]] = mentions.get(b["opponent_url"], 0) + 1
    missing = {r["url"]: (r["depth"], r["mentions"]) for r in jobs.missing_pages(spark, tables_dir).collect()}
    assert missing == {u: (d, mentions.get(u, 0)) for u, d in depth.items() if u not in athletes}

    profiled = {(r[2], r[4]) for r in want["roster"]} | {(n, u) for u, n in want["linked"].items()}
    namesakes = {}
    for name in want["stubs"]:
        urls = {u for n, u in profiled if n == name}
        if urls:
            namesakes[name] = len(urls)
    got = {r["name"]: r["profiled_urls"] for r in jobs.stub_namesakes(spark, tables_dir).collect()}
    assert got == namesakes

    expected_set = (
        {(r[2], r[3], r[4]) for r in want["roster"]}
        | {(n, "", u) for u, n in want["linked"].items()}
        | {(n, "", "") for n in want["stubs"]}
    )
    assert {tuple(r) for r in jobs.extracted_athletes(spark, tables_dir).collect()} == expected_set

    own = {(b["page_url"], b["match_id"], b["result"]) for b in want["visited"]}
    assert {tuple(r) for r in jobs.own_performances(spark, tables_dir).collect()} == own
    mirror = {p[1:] for p in want["performance"] if p[0] == ""}
    assert {tuple(r) for r in jobs.mirror_performances(spark, tables_dir).collect()} == mirror


def test_crawl_follows_a_link_to_a_page_that_links_back(spark):
    # Made-up pages: one listed athlete whose first bout names a linked opponent with a saved
    # page. That page prints the shared match again and a draw against somebody unlinked.
    roster = {
        BASE + "/roster": "<table><tr><th>First</th><th>Last</th><th>Nick</th><th>Team</th></tr>"
        '<tr><td><a href="/?p=70">Ines</a></td><td><a href="/?p=70">Moor</a></td><td>Tide</td><td></td></tr></table>'
    }
    athletes = {
        BASE + "/?p=70": record_page(bout(41, linked("Olu Reed", 71), "W", method="Points")),
        BASE + "/?p=71": record_page(
            bout(41, linked("Ines Moor", 70), "L", method="Points") + bout(42, "<span>Pia Fen</span>", "D", method="Referee")
        ),
    }
    found = plan.crawl(*_frames(spark, roster, athletes), BASE)
    built = plan.build_tables(found)
    names = {r["id"]: r["name"] for r in built.tables.athlete.collect()}
    assert sorted(names.values()) == ["Ines Moor", "Olu Reed", "Pia Fen"]
    assert sorted(r["id"] for r in built.tables.match.collect()) == [41, 42]
    results = sorted((r["match_id"], names[r["athlete_id"]], r["result"]) for r in built.tables.performance.collect())
    assert results == [(41, "Ines Moor", "W"), (41, "Olu Reed", "L"), (42, "Olu Reed", "D"), (42, "Pia Fen", "D")]
    assert {r["url"]: r["depth"] for r in found.reached.collect()} == {BASE + "/?p=70": 0, BASE + "/?p=71": 1}


def test_ids_and_tables_do_not_depend_on_partitioning(spark, data_root):
    base = "https://grappling-records.example"
    rp = spark.read.parquet(f"{data_root}/sf0.001/roster_pages.parquet")
    ap = spark.read.parquet(f"{data_root}/sf0.001/athlete_pages.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            built = plan.build_tables(plan.crawl(rp, ap, base))
            results.append(
                (
                    sorted(tuple(r) for r in built.tables.athlete.collect()),
                    sorted(tuple(r) for r in built.tables.performance.collect()),
                    sorted(tuple(r) for r in built.tables.match.collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
