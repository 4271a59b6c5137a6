"""Periodic runs against trying every period. All texts in this file are made up for the test."""

import random

import numpy as np

from tatami.llm.periods import find_runs, word_runs


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if all(words[i] == words[i + p] for i in range(len(words) - p)))


def runs_by_trial(words, least, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, repeats * period) and smallest_period(words[start : start + length]) == period:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randint(0, 25))]
    if words and pick.random() < 0.6:
        start = pick.randrange(len(words))
        words += words[start : start + pick.randint(1, 6)] * pick.randint(1, 6) + [pick.randrange(3)]
    return words


def test_runs_are_those_found_by_trial():
    pick = random.Random(3)
    for _ in range(800):
        texts = [made_up_words(pick) for _ in range(pick.randint(1, 4))]
        least, repeats = pick.choice([(24, 3), (6, 3), (4, 2), (8, 2), (9, 4), (1, 2)])
        found = word_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]), least, repeats)
        assert [tuple(r) for r in found.tolist()] == [(n, *r) for n, t in enumerate(texts) for r in runs_by_trial(t, least, repeats)]


def test_texts_lose_their_repetitions(spark):
    long = "la " * 200_000
    rows = [(1, "x  a b a b a b\ty"), (1, "x  a b a b a b\ty"), (None, "a b a b a"), (3, None), (4, " \n "), (5, long), (6, "A a A a\xa0 A a A a")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id int, text string, runs string")
    found = {(r["doc_id"], r["n_words"]): ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(docs, 6, 3).collect()}
    assert found == {
        (1, 8): ([(1, 6, 2)], "x a b y"),
        (None, 5): ([], "a b a b a"),
        (3, 0): ([], ""),
        (4, 0): ([], ""),
        (5, 200_000): ([(0, 200_000, 1)], "la"),
        (6, 8): ([], "A a A a\xa0 A a A a"),
    }
    assert find_runs(docs).count() == len(rows)
    assert find_runs(docs.where("false")).count() == 0
