"""Corpus operators against brute force, exact round trips and held-out labels.

All texts in this file are made up for the test.
"""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tatami.llm import bpe, language, ngram_join, repeats, toxicity
from tatami.llm.common import labelled_sample, small_side
from tatami.llm.decontaminate import contaminated, without_contaminated
from tatami.llm.licenses import TEMPLATES, scan_licenses
from tatami.llm.lines import drop_boilerplate
from tatami.llm.nearest import nearest
from tatami.llm.ngram_join import group_counts, near_duplicates, one_of_each, part_signatures, plausible_pairs, shared_parts, similar
from tatami.llm.repeats import remove_repeats, repeated_starts
from tatami.llm.scoring import ORDER, score_texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def frame(spark, texts, **more):
    """Documents with extra columns whose names the operators might use themselves."""
    rows = [(i, t, f"s{i % 2}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "é", "io", "u's", "9")]
    base = [[pick.choice(words) for _ in range(pick.choice([3, 8, 40, 120]))] for _ in range(12)]
    found = [None, "", " \n ", "a", "a" * 3000, "ab " * 300]
    for _ in range(70):
        text = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2, 5])):
            text[pick.randrange(len(text))] = pick.choice(words)
        found.append(" ".join(text) + pick.choice(["", ".", " More"]))
    return found + found[10:14]


def test_repeated_starts_match_counting():
    pick = random.Random(1)
    for _ in range(200):
        size, length = pick.randint(1, 50), pick.choice([1, 2, 3, 6])
        symbols = [pick.randrange(3) for _ in range(size)] + [9]
        seen = Counter(tuple(symbols[i : i + length]) for i in range(size + 2 - length))
        expected = [i + length <= size + 1 and seen[tuple(symbols[i : i + length])] > 1 for i in range(size + 1)]
        assert repeated_starts(np.array(symbols), length).tolist() == expected


@pytest.mark.parametrize("bundle_bytes", [2_000_000, 160])
def test_repeats_are_removed_as_by_counting_all_strings(spark, texts, bundle_bytes):
    length, data = 128, [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    kept = {}
    for row, text in enumerate(data):
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept[row] = bytes(b for i, b in enumerate(text) if i not in gone)
    found = remove_repeats(frame(spark, texts), length, bundle_bytes=bundle_bytes).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == kept


def test_frequent_strings_and_copies_are_dealt_to_many_tasks(spark, monkeypatch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows_by_task = {}

    def watched(df, purpose, save=repeats.saved):
        found = save(df, purpose)
        rows_by_task[purpose] = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
        return found

    monkeypatch.setattr(repeats, "saved", watched)
    # One string starts at nearly every byte of the first texts; the others are copies.
    texts = ["a" * 1000 + end for end in "bcdefghijklmnopqrstu"] + ["copied word " * 20] * 400
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = remove_repeats(frame(spark, texts), 128).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == {
        i: t.lstrip("a") if i < 20 else "" for i, t in enumerate(texts)
    }
    for counts in (rows_by_task["repeated-pieces"], Counter(r["task"] for r in found).values()):
        assert max(counts) < 0.4 * sum(counts)


def test_tokens_are_those_of_the_public_library(spark, texts):
    ranks = bpe.read_ranks()
    coder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "日本語のテキスト", "<|endoftext|>", "x" * 999 + "\0", "\t\n  a"]
    apart = bpe.decode(bpe.encode(frame(spark, odd), ranks), ranks)
    together = bpe.encode_and_decode(frame(spark, odd), ranks)
    for row in apart.unionByName(together).collect():
        text = odd[row["doc_id"]] or ""
        assert row["token_ids"] == coder.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize(("words", "percent", "block_rows"), [(4, 85, 4096), (5, 80, 5)])
def test_near_duplicates_match_all_pairs(spark, texts, words, percent, block_rows):
    sets = []
    for text in texts:
        own = WORD.findall((text or "").encode().lower())
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates(frame(spark, texts), words, percent, block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), least[i]) for i, s in enumerate(sets)
    }


def test_linked_sets_share_a_part():
    random_ = np.random.default_rng(2)
    for size in (6, 9, 20, 60, 400, 3000):
        for _ in range(30):
            shared = random_.integers(0, 2**63, size, dtype=np.uint64)
            other = np.concatenate([shared, random_.integers(0, 2**63, int(size * 0.25), dtype=np.uint64)])
            assert set(part_signatures(np.sort(shared), 80)) & set(part_signatures(np.sort(other), 80))


def test_one_of_each_keeps_whole_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [text, text + " end", "other words", None, None])
    assert sorted(r["doc_id"] for r in one_of_each(docs).select(docs.columns).collect()) == [0, 2, 3, 4]


def test_only_the_rows_left_out_are_looked_up(spark, monkeypatch):
    """The driver holds the list that is looked up, so it must not be that of nearly all documents."""
    listed = []
    monkeypatch.setattr(ngram_join, "small_side", lambda df: listed.append(df.count()) or small_side(df))
    text = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [text, text + " end", *(f"other words {i}" for i in range(20))])
    assert one_of_each(docs).count() == 21
    assert listed[-1] == 1


def test_long_lists_are_never_broadcast(spark):
    ids = spark.range(50)
    for most, broadcast in ((50, True), (49, False)):
        joined = ids.join(small_side(spark.range(50), most), "id")
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == broadcast
        assert joined.count() == 50


def test_nearest_vectors_are_found(spark):
    random_ = np.random.default_rng(0)
    vectors = random_.normal(size=(3000, 16)).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 16, 1), (5020, [float("nan")] * 16, 1), (5021, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell int")
    found = {}
    for row in nearest(table, "vec_id % 100 = 0", top=10, least=500).collect():
        assert row["score"] == pytest.approx(vectors[row["query_id"]] @ vectors[row["vec_id"]])
        found.setdefault(row["query_id"], {})[row["rank"]] = row["vec_id"]
    right = 0
    for query in range(0, 3000, 100):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        right += len(set(np.argsort(-scores)[:10].tolist()) & set(found[query].values()))
    assert len(found) == 30 and right >= 0.9 * 300
    few = nearest(table.where("vec_id < 4"), "vec_id = 0").collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert nearest(table.where("vec_id >= 5000"), "true").count() == 0


@pytest.mark.parametrize("copies", [0, 3000])
def test_nearest_vectors_beside_a_crowd_of_copies(spark, copies):
    """With the usual settings, on more vectors than the least that a query ranks."""
    vectors = np.random.default_rng(0).normal(size=(9000, 32))
    towards = vectors @ vectors[0] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[0])
    queries = [i for i in range(1, 6000) if towards[i] > 0.3][:100]
    vectors[9000 - copies :] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table, f"vec_id IN ({', '.join(map(str, queries))})", top=10).collect()
    scores = vectors[queries] @ vectors.T
    scores[range(len(queries)), queries] = -np.inf
    least = dict(zip(queries, np.sort(scores, axis=1)[:, -10], strict=True))
    assert len(found) == 1000 and sum(r["score"] >= least[r["query_id"]] - 1e-9 for r in found) >= 900


def test_language_of_held_out_texts(spark):
    pick = random.Random(3)
    parts = {"en": ["the", "ing", "wh", "tion"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "oi", "ç", "ment"]}
    rows = [("".join(pick.choice([*p, " "]) for _ in range(60)), code) for _ in range(80) for code, p in parts.items()]
    docs = spark.createDataFrame([*rows, (None, "en"), ("12 34", "de"), ("the ingwh", None)], "text string, lang string")
    model = language.fit_language(docs.limit(150))
    found = language.identify_language(docs, model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found[150:240]) >= 88
    assert [(r["lang_pred"], r["score"]) for r in found[240:242]] == [("und", 0.0)] * 2
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.fit_language(docs.where("lang = 'xx'"))
    assert language.identify_language(docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_copies_leave_room_for_other_texts_in_a_sample(spark):
    docs = frame(spark, [f"text {i % 10}" for i in range(1000)])
    assert {r["text"] for r in labelled_sample(docs, "key", 10).collect()} == {f"text {i}" for i in range(10)}


def test_boilerplate_goes_by_share_of_a_source(spark):
    rows = [(i, f"menu\nown {i}\n\n menu ", "big") for i in range(8)] + [(9, "menu\nx", "small"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in drop_boilerplate(docs).collect()}
    assert found[3] == ("own 3\n", 2) and found[9] == ("menu\nx", 0) and found[10] == (None, 0)
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_of_one_section_of_a_large_source(spark):
    texts = [f"only here {i}" + "\nSection menu" * (i % 33 == 0) + "\nby chance" * (i % 250 == 0) for i in range(2000)]
    docs = frame(spark, texts, source=["large"] * 1990 + ["small"] * 10)
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate(docs).collect()}
    assert found == {i: t.replace("\nSection menu", "") if i < 1990 else t for i, t in enumerate(texts)}


def test_benchmark_items_are_found_with_small_changes(spark):
    words = [f"word{i}" for i in range(400)]
    item = words[:60]
    changed = [*item[:55], "new", *item[56:]]
    texts = [" ".join(words[200:260] + item + words[300:]), " ".join(changed).upper(), " ".join(words[100:200]), None, "few words"]
    docs = frame(spark, texts)
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contaminated(docs, items).collect()}
    assert set(found) == {0, 1} and found[0]["first_word"] == 60 and found[0]["similarity"] == 1
    assert found[1]["similarity"] == pytest.approx(51 / 61)
    assert sorted(r["doc_id"] for r in without_contaminated(docs, items).collect()) == [2, 3, 4]


def test_scores_match_a_plain_model(spark):
    train, test = ["abracadabra", None, "abcabcabd", "zab b"], ["abra", "q", "", "abcz B"]
    every = [(t or "").encode() for t in train + test]
    gap, seen = bytes(ORDER), Counter()
    for text in every[:4]:
        data = gap + text + b"\0"
        seen.update(data[i - k : i + 1] for i in range(ORDER, len(data)) for k in range(ORDER + 1))

    def chance(text):
        data, total = gap + text + b"\0", 0.0
        for i in range(ORDER, len(data)):
            ruled_out = set()
            for k in range(ORDER, -1, -1):
                after = {s: seen[data[i - k : i] + bytes([s])] for s in range(256) if s not in ruled_out}
                after = {s: n for s, n in after.items() if n}
                whole = sum(after.values()) + len(after)
                if data[i] in after:
                    total += math.log10(after[data[i]] / whole)
                    break
                total += math.log10(len(after) / whole) if after else 0
                ruled_out |= set(after)
            else:
                total -= math.log10(256 - len(ruled_out))
        return total

    tokens = [[*WORD.findall(t.lower()), None] for t in every]
    known = Counter(w for t in tokens[:4] for w in t)
    for share_bytes in (9, 10**7):
        for row in score_texts(frame(spark, train + test), F.col("doc_id") < 4, share_bytes).collect():
            own = tokens[row["doc_id"]]
            base = sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in own)
            assert row["score"] == pytest.approx(chance(every[row["doc_id"]]))
            assert row["base_score"] == pytest.approx(base)
            assert (row["n_tokens"], row["train_tokens"]) == (len(own), known.total())


def test_toxicity_does_not_learn_group_names():
    pick = random.Random(4)
    rows, labels = [], []
    for n in range(600):
        bad = n % 3 == 0
        # Toxic rows often name one group, neutral rows seldom do.
        group = "muslim" if pick.random() < (0.8 if bad else 0.1) else "person"
        rows.append(f"{pick.choice('abcdefgh') * 4} the {group} {'is scum' if bad and pick.random() < 0.9 else 'walks'}")
        labels.append(int(bad))

    def gap(fairness):
        twins = {k: toxicity.features(toxicity.swapped(t)) for k, t in enumerate(rows) if toxicity.swapped(t) != t}
        weights, bias = toxicity.train([toxicity.features(t) for t in rows], np.array(labels), twins, fairness)
        score = [1 / (1 + math.exp(-weights[toxicity.features(t)].sum() - bias)) for t in ("the muslim walks", "the jewish walks", "is scum")]
        assert score[2] > 0.5
        return abs(score[0] - score[1])

    assert gap(5.0) < 0.6 * gap(0.0)


def test_toxicity_of_odd_texts(spark, texts):
    model = toxicity.fit_toxicity(frame(spark, texts).withColumn("toxic", F.lit(None).cast("int")))
    assert {r["toxicity"] for r in toxicity.score_toxicity(frame(spark, texts), model).collect()} == {0.5}


def test_license_notices_and_their_differences(spark):
    texts = ["Text.\nReleased under the MIT License.\nMore", "Licensed under CC BY-NC 5.0.", "no licence here", None, ""]
    found = scan_licenses(frame(spark, texts)).collect()
    assert [(r["doc_id"], r["license"], texts[0][r["start"] : r["end"]]) for r in found] == [
        (0, "MIT", "Released under the MIT License.")
    ]


def test_every_license_template_is_found(spark):
    texts = [f"Text.\n{notice}\nMore" for _, notice in TEMPLATES]
    found = {r["doc_id"]: r["license"] for r in scan_licenses(frame(spark, texts)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(TEMPLATES)} and "All rights reserved." in dict(TEMPLATES).values()


def test_license_notices_within_sentences(spark):
    grant = dict(reversed(TEMPLATES))["ISC"]
    edited = grant.replace("Permission to use", "Permission is given to use")
    notices = ["licensed under the MIT License.", "All rights reserved.", grant, edited, "Licensed under CC BY 4.0."]
    texts = [f"This project, like all of our other small projects and tools, is {notice} More of it." for notice in notices]
    texts.append("".join(texts))
    found = {}
    for r in scan_licenses(frame(spark, texts)).orderBy("doc_id", "start").collect():
        found.setdefault(r["doc_id"], []).append(texts[r["doc_id"]][r["start"] : r["end"]])
    assert found == {i: [notice] for i, notice in enumerate(notices)} | {5: notices}


def test_related_licenses_are_told_apart(spark):
    """Notices as programs carry them, worded or broken into lines otherwise than the templates."""
    gnu = (
        "Frob is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}Public\n"
        " * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version."
    )
    bsd = dict(reversed(TEMPLATES))["BSD-2-Clause"].replace("met: ", "met:\n1. ").replace("disclaimer. ", "disclaimer.\n2. ")
    disclaimer = "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS \"AS IS\"."
    no_name = "\n3. Neither the name of Frob Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    file = "(the \"License\"); you may not use this file except in compliance with the License."
    cases = [
        ("GPL-2.0-or-later", gnu.format("General ", "2")),
        ("GPL-3.0-or-later", gnu.format("General ", "3")),
        ("LGPL-2.1-or-later", gnu.format("Lesser General ", "2.1")),
        ("LGPL-3.0-or-later", gnu.format("Lesser General ", "3")),
        ("AGPL-3.0-or-later", gnu.format("Affero General ", "3")),
        ("GPL-2.0-only", "Frob is licensed under the terms of the GNU General Public License v2."),
        ("GPL-2.0-or-later", "Released under the GNU General Public License, version 2 or (at your option) any later version."),
        ("BSD-2-Clause", bsd + disclaimer),
        ("BSD-3-Clause", bsd + no_name + disclaimer),
        ("Apache-1.1", f"Licensed under the Apache License, Version 1.1 {file}"),
        ("Apache-2.0", f"Licensed under the Apache License, Version 2.0 {file}"),
        ("Apache-2.0", "Frob is licensed under the Apache License 2.0 since May."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed"),
        ("0BSD", f"{grant}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"."),
        ("ISC", f"{grant}, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("MPL-2.0", "// SPDX-License-Identifier: MPL-2.0"),
        ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ]
    found = {}
    for r in scan_licenses(frame(spark, [text for _, text in cases])).collect():
        found.setdefault(r["doc_id"], []).append(r["license"])
    assert found == {i: [name] for i, (name, _) in enumerate(cases)}


def test_words_about_licenses_are_no_notices(spark):
    texts = ["You need a license to drive. " * 3000, "He asked for permission to use the MIT library.", "The GNU General Public License is long.", "reserved", "cc"]
    assert scan_licenses(frame(spark, texts)).count() == 0


def test_license_notices_in_capitals(spark):
    short = [(name, text) for name, text in TEMPLATES if len(text) < 100]
    found = {r["doc_id"]: r["license"] for r in scan_licenses(frame(spark, [text.upper() for _, text in short])).collect()}
    assert found == {i: name for i, (name, _) in enumerate(short)}


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for result in (remove_repeats(none), near_duplicates(none), bpe.encode(none, ranks), score_texts(none, F.lit(True)), scan_licenses(none)):
        assert result.count() == 0


def test_points_tie_whatever_may_link():
    """Rows of a lot that the counts do not keep apart end up connected, in small lots and in large ones."""
    pick = np.random.default_rng(4)
    for width in (2, 5, 16, 40):
        base = pick.integers(0, 2**63, (4, 60)).astype(np.uint64)
        sets = [np.unique(np.concatenate((base[pick.integers(4)][: pick.integers(45, 60)], pick.integers(0, 2**63, 5).astype(np.uint64)))) for _ in range(3 * width)]
        points, sizes, lots = np.stack([group_counts(s) for s in sets]).astype(np.uint16), np.array([len(s) for s in sets]), np.repeat([3, 7, 9], width)
        root = list(range(len(sets)))
        for a, b in plausible_pairs(lots, points, sizes, 80).tolist():
            assert lots[a] == lots[b]
            root = [root[a] if r == root[b] else r for r in root]
        for a in range(len(sets)):
            for b in range(a):
                assert lots[a] != lots[b] or not similar(sets[a], sets[b], 80) or root[a] == root[b]
    assert plausible_pairs(lots[:0], points[:0], sizes[:0], 80).shape == (0, 2)


def test_parts_of_a_single_set_take_little_memory():
    """Long sets that share hardly a part: the parts are held as numbers, not as an array each."""
    rand = np.random.default_rng(1)
    sets = [np.unique(rand.integers(0, 2**63, 2000).astype(np.uint64)) for _ in range(60)]
    sets += sets[:2]
    parts = sum(len(part_signatures(s, 80)) for s in sets)
    tracemalloc.start()
    try:
        found = [lot.tolist() for lot in shared_parts(sets, 80)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {tuple(lot) for lot in found} == {(0, 60), (1, 61)}
    assert peak < 100 * parts
