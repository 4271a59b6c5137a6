"""A plain-Python crawl over a handful of pages, written loop by loop, used to check the Spark jobs.

It follows the extraction rules directly: parse each page, visit pages breadth-first from
the roster, register linked opponents and name-only stubs as they are first met, and give
each owner its printed result and each stub the inverted one.
"""

from __future__ import annotations

import re

from tatami.functions.html import table_rows

RECORD = "table table-striped sort_table"
DIGITS = re.compile(r"^\s*([0-9]+)\s*$")


def roster_rows(pages: dict[str, str], base: str):
    out = []
    for page_url, html in pages.items():
        _, rows = table_rows(html)
        for pos, cells in enumerate(rows, start=1):
            if len(cells) < 3 or cells[0][2] is None:
                continue
            name = (cells[0][0] + " " + cells[1][0]).replace("  ", " ")
            out.append((page_url, pos, name, cells[2][0] or "", base + cells[0][2]))
    return out


def invert(result: str) -> str:
    return {"W": "L", "L": "W"}.get(result, "D")


def unknown(name: str) -> str:
    return "Unknown" if name.lower() in ("n/a", "na") else name


def page_bouts(pages: dict[str, str], base: str):
    """``(bouts, rejects)`` over distinct pages."""
    bouts, rejects = [], []
    for url, html in pages.items():
        state, rows = table_rows(html, RECORD)
        if state == "no_tbody":
            rejects.append((url, None, "no_tbody"))
        for pos, cells in enumerate(rows, start=1):
            if len(cells) < 8:
                rejects.append((url, pos, "short_row"))
            elif cells[1][1] is None:
                rejects.append((url, pos, "no_span"))
            elif not DIGITS.match(cells[0][0]):
                rejects.append((url, pos, "bad_match_id"))
            elif not DIGITS.match(cells[7][0]):
                rejects.append((url, pos, "bad_year"))
            else:
                bouts.append(
                    dict(
                        page_url=url,
                        row_pos=pos,
                        match_id=int(DIGITS.match(cells[0][0]).group(1)),
                        opponent_name=unknown(cells[1][1]),
                        opponent_url=None if cells[1][2] is None else base + cells[1][2],
                        result=cells[2][0],
                        method=cells[3][0],
                        competition=cells[4][0],
                        weight=cells[5][0],
                        stage=cells[6][0],
                        year=int(DIGITS.match(cells[7][0]).group(1)),
                    )
                )
    return bouts, rejects


def crawl(roster_pages: dict[str, str], athlete_pages: dict[str, str], base: str):
    roster = roster_rows(roster_pages, base)
    bouts, rejects = page_bouts(athlete_pages, base)
    by_page: dict[str, list] = {}
    for b in bouts:
        by_page.setdefault(b["page_url"], []).append(b)
    depth = {}
    for r in roster:
        depth.setdefault(r[4], 0)
    frontier = sorted({r[4] for r in roster})
    d = 0
    while frontier:
        nxt = []
        for url in frontier:
            for b in by_page.get(url, []):
                o = b["opponent_url"]
                if o is not None and o not in depth:
                    depth[o] = d + 1
                    nxt.append(o)
        frontier, d = nxt, d + 1
    visited = [b for b in bouts if b["page_url"] in depth]
    roster_urls = {r[4] for r in roster}
    ordered = sorted(visited, key=lambda b: (depth[b["page_url"]], b["page_url"], b["row_pos"]))
    linked, stubs, mentions = {}, {}, {}
    for b in ordered:
        first = (depth[b["page_url"]], b["page_url"], b["row_pos"])
        if b["opponent_url"] is not None:
            if b["opponent_url"] not in roster_urls and b["opponent_url"] not in linked:
                linked[b["opponent_url"]] = (b["opponent_name"], first)
        else:
            stubs.setdefault(b["opponent_name"], first)
            mentions[b["opponent_name"]] = mentions.get(b["opponent_name"], 0) + 1
    names = {r[4]: r[2] for r in sorted(roster, key=lambda r: (r[0], r[1]))}
    names.update({u: v[0] for u, v in linked.items()})
    perf = set()
    for b in visited:
        perf.add((b["page_url"], names[b["page_url"]], b["match_id"], b["result"]))
        if b["opponent_url"] is None:
            perf.add(("", b["opponent_name"], b["match_id"], invert(b["result"])))
    matches = {
        (b["match_id"], b["year"], b["competition"], b["method"], b["stage"], b["weight"]) for b in visited
    }
    return dict(
        roster=roster,
        bouts=bouts,
        rejects=rejects,
        depth=depth,
        linked={u: v[0] for u, v in linked.items()},
        linked_first={u: v[1] for u, v in linked.items()},
        stubs=stubs,
        mentions=mentions,
        performance=perf,
        matches=matches,
        visited=visited,
    )


def crawl_limited(roster_pages: dict[str, str], athlete_pages: dict[str, str], base: str, limit: int):
    """Visited pages and ids of a trial crawl that only visits the first ``limit`` athletes."""
    roster = sorted(roster_rows(roster_pages, base), key=lambda r: (r[0], r[1]))
    bouts, _ = page_bouts(athlete_pages, base)
    by_page: dict[str, list] = {}
    for b in bouts:
        by_page.setdefault(b["page_url"], []).append(b)
    ids = {}
    for i, r in enumerate(roster, start=1):
        ids[("roster", r[0], r[1])] = i
    registered = len(roster)
    urls = {r[4] for r in roster}
    names: set[str] = set()
    depth = {r[4]: 0 for i, r in enumerate(roster, start=1) if i <= limit}
    frontier = sorted(depth)
    d = 0
    while registered < limit and frontier:
        d += 1
        mentions = sorted(
            (b for u in frontier for b in by_page.get(u, [])), key=lambda b: (b["page_url"], b["row_pos"])
        )
        nxt = []
        for b in mentions:
            if b["opponent_url"] is not None:
                if b["opponent_url"] in urls:
                    continue
                urls.add(b["opponent_url"])
                registered += 1
                ids[("url", b["opponent_url"])] = registered
                if registered <= limit:
                    depth[b["opponent_url"]] = d
                    nxt.append(b["opponent_url"])
            elif b["opponent_name"] not in names:
                names.add(b["opponent_name"])
                registered += 1
                ids[("name", b["opponent_name"])] = registered
        frontier = nxt
    return depth, ids
