"""Results between athletes and ratings, on small tables worked out by hand and against a plain solver."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tatami.operators.meetings import head_to_head, medal_table
from tatami.plans import ratings
from tatami.plans.ratings import athlete_ratings
from tatami.sources.storage import stored
from tatami.sources.tables import Tables, read_tables


def tables(spark, athletes, matches, performances):
    return Tables(
        spark.createDataFrame(athletes, "id long, name string, nickname string, url string"),
        spark.createDataFrame([(m, "2020", "Open", "Armbar", "F", None) for m in matches],
                              "id long, year string, competition string, method string, stage string, weight string"),
        spark.createDataFrame(performances, "match_id long, athlete_id long, result string"),
    )


ATHLETES = [(1, "Zoe", "", "/z"), (1, "Ana", "", "/a"), (1, "Aaa", "", ""), (2, "Bea", "", "/b"), (3, "Cid", None, "/c"), (4, "Stub", "", ""), (5, "Eve", "", None)]


def test_pairs_that_met_more_than_once(spark):
    performances = [
        (10, 1, "W"), (10, 2, "L"),
        (11, 1, "W"), (11, 2, "W"), (11, 3, "L"),  # three sides: each two of them met
        (12, 1, "D"), (12, 1, "L"), (12, 2, "W"),
        (13, 3, "W"), (13, 1, "L"), (13, 4, "L"),  # 4 has no profile
        (99, 2, "W"), (99, 3, "L"),  # no such match
        (14, None, "W"), (14, 1, "W"),
    ]
    found = head_to_head(tables(spark, ATHLETES, [10, 10, 11, 12, 13, 14, None], performances)).collect()
    assert sorted(map(tuple, found)) == [(1, "Ana", 2, "Bea", 3, 1, 1, 1), (1, "Ana", 3, "Cid", 2, 1, 1, 0)]


def sides_of(t):
    profiled: dict = {}
    for r in t.athlete.collect():
        if r["url"]:
            profiled[r["id"]] = min(r["name"], profiled.get(r["id"], r["name"]))
    known = {r["id"] for r in t.match.collect()}
    sides = defaultdict(lambda: defaultdict(set))
    for r in t.performance.collect():
        if r["match_id"] in known and r["athlete_id"] in profiled:
            sides[r["match_id"]][r["athlete_id"]].add(r["result"])
    return profiled, sides


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_are_those_of_plain_counting(spark, data_root, folder):
    t = read_tables(spark, f"{data_root}/{folder}")
    profiled, sides = sides_of(t)
    counts = defaultdict(Counter)
    for match in sides.values():
        for a, b in combinations(sorted(match), 2):
            won = ("W" in match[a], "W" in match[b])
            counts[a, b][won if sum(won) == 1 else "none"] += 1
    expected = [
        (a, profiled[a], b, profiled[b], n.total(), n[True, False], n[False, True], n["none"]) for (a, b), n in counts.items() if n.total() > 1
    ]
    assert sorted(map(tuple, head_to_head(t).collect())) == sorted(expected)


def solved(profiled, sides):
    ids = sorted(profiled)
    place = {a: n for n, a in enumerate(ids)}
    given = np.zeros((len(ids), len(ids)))
    for match in sides.values():
        for a in match:
            for b in match:
                given[place[b], place[a]] += a != b and "L" in match[a] and "W" in match[b]
    total = given.sum(axis=0)
    share = np.where(total > 0, given / np.where(total > 0, total, 1), 1 / len(ids))
    ratings = np.linalg.solve(np.eye(len(ids)) - 0.85 * share, np.full(len(ids), 0.15))
    return {a: (int((given[place[a]] > 0).sum()), ratings[place[a]]) for a in ids}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ratings_are_the_solution_of_their_equations(spark, data_root, folder):
    t = read_tables(spark, f"{data_root}/{folder}")
    found = athlete_ratings(t).collect()
    expected = solved(*sides_of(t))
    assert {r["id"]: r["beaten"] for r in found} == {a: b for a, (b, _) in expected.items()}
    assert max(abs(r["rating"] - expected[r["id"]][1]) for r in found) < 1e-6
    assert abs(sum(r["rating"] for r in found) / len(found) - 1) < 1e-9


def test_ratings_without_matches_or_athletes(spark):
    alone = tables(spark, ATHLETES, [], [])
    assert sorted(map(tuple, athlete_ratings(alone).collect())) == [(1, "Ana", 0, 1.0), (2, "Bea", 0, 1.0), (3, "Cid", 0, 1.0)]
    assert athlete_ratings(alone._replace(athlete=alone.athlete.filter("false"))).count() == 0


def test_rating_rounds_store_numbers_of_athletes_with_votes_only(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(ratings, "stored", lambda df, purpose: rounds.append(df) or stored(df, purpose) if purpose == "ratings" else stored(df, purpose))
    found = athlete_ratings(tables(spark, ATHLETES, [10], [(10, 1, "W"), (10, 2, "L")]))
    assert {r["id"] for r in found.collect()} == {1, 2, 3}
    assert {tuple(t for _, t in df.dtypes) for df in rounds} == {("bigint", "double", "double")}
    assert {r["id"] for r in rounds[0].collect()} == {1, 2}


def test_a_circle_of_losses_ends(spark):
    """Everyone beats the next one: votes go round in a circle, and all are equal."""
    pick = random.Random(1)
    ids = list(range(1, 8))
    pick.shuffle(ids)
    athletes = [(i, f"A{i}", "", f"/{i}") for i in ids]
    performances = [row for n, i in enumerate(ids) for row in ((n, i, "W"), (n, ids[n - 1], "L"))]
    found = athlete_ratings(tables(spark, athletes, list(range(7)), performances)).collect()
    assert all(abs(r["rating"] - 1) < 1e-9 and r["beaten"] == 1 for r in found)


def test_medals_and_shared_places(spark):
    t = tables(spark, ATHLETES, [], [(1, 1, "W"), (1, 2, "L"), (2, 2, "W"), (2, 3, "L"), (3, 3, "W"), (4, 1, "W"), (5, 1, "L"), (5, 1, "W")])
    rows = [(1, "Open", "F"), (1, "Open", "F"), (2, "Open", "F"), (3, "Open", "3RD"), (4, "Open", "F"), (4, "Open", None), (5, "Cup", "F")]
    match = spark.createDataFrame(rows, "id long, competition string, stage string")
    assert sorted(map(tuple, medal_table(t._replace(match=match)).collect())) == [
        ("Cup", 1, 1, "Ana", 1, 0, 0),
        ("Open", 1, 2, "Bea", 1, 1, 0),
        ("Open", 2, 1, "Ana", 1, 0, 0),
        ("Open", 3, 3, "Cid", 0, 1, 1),
    ]
