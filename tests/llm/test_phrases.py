"""Phrase counts and scores against counting every phrase. All texts in this file are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tatami.llm import phrases
from tatami.llm.phrases import collocations, merged, packed, text_lots, unpacked


def collocations_by_counting(rows, least, top):
    count, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                count.update((lang, tuple(found[i : i + size])) for i in range(len(found) - size + 1))
    known = {p: n for p, n in count.items() if n >= least and len(p[1]) > 1}
    covered = set()
    for (lang, phrase), n in known.items():
        parts = {(lang, phrase[i:j]) for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {(lang, phrase)}
        covered |= {p for p in parts if n >= count[p]}
    ranked = defaultdict(list)
    for (lang, phrase), a in known.items():
        if (lang, phrase) not in covered:
            cuts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def test_collocations_are_those_of_counting_everything(spark):
    pick = random.Random(2)
    words = ["New", "york", "is", "a", "été", "city\t", "city,", "of.the", "x\n", "ÉTÉ", "new"]
    rows = [(pick.choice(["en", "fr", None, "und"]), " ".join(pick.choices(words, range(11, 0, -1), k=pick.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " \n. "), (None, None), ("de", "one two"), ("en", "new york " * 30_000)] + rows[:20]
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, phrase int")
    for top in (2000, 5):
        assert {tuple(r) for r in collocations(docs, least=6, top=top).collect()} == collocations_by_counting(rows, 6, top)
    assert collocations(docs.where("false")).count() == 0


def test_summaries_keep_whatever_is_frequent():
    pick = np.random.default_rng(0)
    for _ in range(100):
        parts = [np.unique(pick.zipf(1.3, 300).clip(max=5000).astype(np.uint32), return_counts=True) for _ in range(12)]
        total = Counter()
        for values, counts in parts:
            total.update(dict(zip(values.tolist(), counts.tolist(), strict=True)))
        least = int(pick.integers(5, 40))
        capacity = total.total() // least + 1
        values, counts, lost = merged(iter(parts), capacity)
        kept = dict(zip(values.tolist(), counts.tolist(), strict=True))
        assert lost < least and len(kept) <= capacity
        assert all(kept[v] <= n <= kept[v] + lost for v, n in total.items() if n >= least)


def test_small_numbers_pack_and_unpack():
    for values in ([], [0], [1, 255, 256, 2**32 - 1]):
        assert unpacked(packed(np.array(values, np.uint32))).tolist() == values


def test_long_texts_are_cut_only_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "LOT_BYTES", 20)
    texts = [b"one two. three four, five six", b"", b"a piece that is longer than a lot has no break", b"short", b"x" * 30 + b"." + b"y" * 5]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    lots = list(text_lots([batch]))
    assert b"".join(t for _, lot in lots for t in lot) == b"".join(texts)
    pieces = [p for text in texts for p in re.split(rb"[.,]", text) if p]
    assert [p for _, lot in lots for t in lot for p in re.split(rb"[.,]", t) if p] == pieces
