"""Personal data against plain patterns, and unusual forms against look-alikes.

All addresses, card and phone numbers in this file are made up for the test.
"""

import random
import re

import numpy as np
import pytest

from tatami.llm.boosting import fit_trees
from tatami.llm.private import KINDS, example, find_private, fit_finder, redact, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if n % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for n, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def finder():
    return fit_finder(["in the middle of some words that mean nothing at all", "1 plus 2 is 3, they said"])


def test_strict_spans_are_those_of_plain_patterns():
    pick = random.Random(1)
    pieces = ["1", "12", "255", "0", "4111111111111111", ".", ".", "@", "@", "a", "b.c", "-", " ", "+", "+1", "(", "_", "%", "é", "x@y.z"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(1, 18)))
        expected = [(*m.span(), kind) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if right(kind, m.group())]
        assert strict_spans(text) == sorted(expected, key=lambda s: (s[0], KINDS.index(s[2]))), text


def test_trees_learn_a_rule_of_two_columns():
    rows = np.random.default_rng(0).random((2000, 4))
    labels = ((rows[:, 1] > 0.5) != (rows[:, 3] > 0.2)).astype(float)
    found = fit_trees(rows[:1500], labels[:1500]).chance(rows[1500:]) > 0.5
    assert (found == labels[1500:]).mean() > 0.95
    assert fit_trees(rows[:3], np.zeros(3)).chance(rows[:0]).shape == (0,)


def test_unusual_forms_are_told_from_look_alikes(finder):
    """Values that were not learned from, by kind: most real ones are found, hardly any other."""
    pick = random.Random(99)
    for kind in KINDS:
        found = {True: 0, False: 0}
        for n in range(400):
            cue, value = example(pick, kind, n % 2 == 0)
            text = f"They wrote {cue}{value} and left"
            start = text.index(value)
            strict, chosen = finder.spans(text)
            found[n % 2 == 0] += any(s < start + len(value) and start < e for s, e, _ in strict + chosen)
        assert found[True] >= 150 and found[False] <= 10, (kind, found)


def test_every_row_has_its_own_spans(spark, finder):
    known = "mail ann@mail.example or call +1 (377) 555-0271"
    rows = [(1, known), (1, known), (None, "ann (at) mail (dot) com"), (3, None), (4, ""), (5, "é😀 10.0.0.1"), (6, "1" * 300_000), (7, "1 " * 200_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, spans int")
    found = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_private(docs, finder).collect()]
    both = [("email", 5, 21, True), ("phone", 30, 47, True)]
    assert sorted(found, key=str) == sorted(
        [(1, both), (1, both), (None, [("email", 0, 23, False)]), (3, []), (4, []), (5, [("ip", 3, 11, True)]), (6, []), (7, [])], key=str
    )
    clean = {r["doc_id"]: r["text"] for r in redact(docs, finder).collect()}
    assert clean[1] == "mail [email] or call [phone]" and clean[None] == "[email]" and clean[3] is None and clean[5] == "é😀 [ip]"
    assert find_private(docs.where("false"), finder).count() == 0
