"""Licence notices in texts, recognised by how well a known wording helps to compress them.

A block of text around each word that speaks of licences is compressed alone and with each
template as a dictionary. Templates are ranked by the bytes they save. The first one whose
differences from the block, word by word, leave the meaning alone names the licence.
"""

from __future__ import annotations

import difflib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import map_batches, whole_text

# SPDX identifiers of licences, and names by which short notices refer to them.
NAMES = (
    ("0BSD", "BSD Zero Clause License"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
)

# GNU licences: identifier, name and version.
GNU = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_2 = (
    f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution."
)
_NO_NAME = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Longer notices, as the publishers of the licences word them.
NOTICES = (
    ("0BSD", f"{_ISC}."),
    (
        "Apache-1.1",
        f"{_BSD_2} The end-user documentation included with the redistribution, if any, must include the following"
        " acknowledgment: \"This product includes software developed by the Apache Software Foundation\"",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} {_NO_NAME}"),
    (
        "BSD-3-Clause",
        f"{_BSD_2} The name of the author may not be used to endorse or promote products derived from this software without"
        " specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        f"{_BSD_2} All advertising materials mentioning features or use of this software must display the following"
        f" acknowledgement: This product includes software developed by the organization. {_NO_NAME}",
    ),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this"
        " file except in compliance with the License.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # SPDX lists no identifiers for these, but allows names of this form. The first is a notice cut short.
    ("LicenseRef-BSD", _BSD),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def _gnu_notices(name: str, title: str, version: str) -> list[tuple[str, str]]:
    terms = f"free software: you can redistribute it and/or modify it under the terms of the {title} as published by the"
    return [
        (f"{name}-only", f"{terms} Free Software Foundation, version {version} of the License."),
        (f"{name}-only", f"Licensed under the {title}, version {version}."),
        (f"{name}-only", f"under the terms of version {version} of the {title}"),
        (
            f"{name}-or-later",
            f"{terms} Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        ),
        (f"{name}-or-later", f"Licensed under the {title}, version {version} or later."),
    ]


def _templates() -> tuple[tuple[str, str], ...]:
    found = [*NOTICES, *((name, f"Licensed under {'' if title.startswith('CC') else 'the '}{title}.") for name, title in NAMES)]
    found += [notice for licence in GNU for notice in _gnu_notices(*licence)]
    listed = sorted({name for name, _ in found if not name.startswith("LicenseRef-")})
    return (*found, *((name, f"SPDX-License-Identifier: {name}") for name in listed))


TEMPLATES = _templates()

# Words that speak of licences. Every template has one among its first LEAD words.
CUE = r"(?i)licen[cs]|redistribut|permission|reserved|\bcc\b"
LEAD = 20

# Notices of so few words may differ from their template only in words without weight.
SHORT_WORDS = 15
LIGHT_WORDS = frozenset("a an and any are at conditions international is license of option or the terms this version v your".split())

# Words that tell related licences apart, besides version numbers.
TELLING_WORDS = frozenset("affero apache eclipse general lesser library later mozilla".split())

# What follows a notice that is only the beginning of another licence's.
CONTINUED = re.compile(
    r"(?:\d+ )?(?:of the license )?"
    r"(?:neither the name|the names? of|all advertising|the end-user documentation|provided that|or later|or any later|or at your option)\b"
)

_WORD = re.compile(r"[^\s\"'(),;:]+")
_NUMBER = re.compile(r"v?(\d+(?:\.\d+)*)")
_SAME = {word: "licensed" for word in ("available", "distributed", "licenced", "provided", "published", "released")} | {"licence": "license"}


def _plain(word: str) -> str:
    """The form in which words are compared: version 2.0 is version 2, and texts may be released or licensed."""
    word = word.lower().strip("./*#<>[]{}`_=-!")
    if number := _NUMBER.fullmatch(word):
        return re.sub(r"(\.0)+$", "", number[1])
    return _SAME.get(word, word)


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Compared forms of a text's words, and their places; marks without letters or digits are no words."""
    found = [(plain, m.span()) for m in _WORD.finditer(text) if (plain := _plain(m[0]))]
    return [w for w, _ in found], [span for _, span in found]


class Scanner:
    """Templates ready to serve as dictionaries."""

    def __init__(self, templates: tuple[tuple[str, str], ...], similarity: float):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
        self.similarity = similarity
        self.cue = re.compile(CUE)
        self.templates = []
        self.barren: set[str] = set()
        for name, text in templates:
            words, spans = _words(text)
            if not any(self.cue.search(text[a:b]) for a, b in spans[:LEAD]):
                raise ValueError(f"no word that speaks of licences begins the template {text!r}")
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            helped = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
            self.templates.append((name, words, set(words) - LIGHT_WORDS, helped.compress))
        self.longest = max(len(words) for _, words, _, _ in self.templates)

    def room(self, words: int) -> int:
        """How many words a notice may take up: as many as the template, the tolerated and some light ones."""
        return words + int((1 - self.similarity) * words) + 8

    def least(self, words: list[str]) -> float:
        """Share of a template's words in which a notice must agree, light ones apart."""
        return 1 if len(words) <= SHORT_WORDS else self.similarity

    def confirmed(self, template: int, own: list[str], begin: int, cue: int) -> tuple | None:
        """Start, end, similarity, missing and added words of the template's notice around the word ``cue``."""
        name, words, _, _ = self.templates[template]
        block = own[begin : cue + self.room(len(words))]
        same = difflib.SequenceMatcher(None, words, block, autojunk=False).get_matching_blocks()[:-1]
        if not same:
            return None

        def gap(left: difflib.Match, right: difflib.Match) -> int:
            return sum(w not in LIGHT_WORDS for w in block[left.b + left.size : right.b])

        # Single words far from the rest agree by chance.
        while len(same) > 1 and gap(same[0], same[1]) > same[0].size + 2:
            same.pop(0)
        while len(same) > 1 and gap(same[-2], same[-1]) > same[-1].size + 2:
            same.pop()
        first, last = same[0].b, same[-1].b + same[-1].size
        if not begin + first <= cue < begin + last:
            return None
        known = {k for m in same for k in range(m.a, m.a + m.size)}
        met = {k for m in same for k in range(m.b, m.b + m.size)}
        missing = [w for k, w in enumerate(words) if k not in known]
        added = [block[k] for k in range(first, last) if k not in met]
        if any(w in TELLING_WORDS for w in missing + added) or any(_NUMBER.fullmatch(w) for w in missing):
            return None
        least = self.least(words)
        edits = max(sum(w not in LIGHT_WORDS for w in side) for side in (missing, added))
        if 1 - edits / len(words) < least - 1e-9:
            return None
        after = " ".join(own[begin + last : begin + last + 8])
        if CONTINUED.match(after) and not name.startswith("LicenseRef-"):
            return None
        return begin + first, begin + last, 1 - edits / len(words), missing, added

    def notice(self, own: list[str], begin: int, cue: int) -> tuple | None:
        """Name and saving of the notice around the word ``cue``, then what :meth:`confirmed` returns."""
        text = " ".join(own[begin : cue + self.room(self.longest)])
        # Texts that say the same again and again are looked at once.
        seen = f"{cue - begin} {text}"
        if seen in self.barren:
            return None
        block = text.encode()
        alone = len(self.plain(block))
        ranked = sorted(((len(compress(block)) - alone, k) for k, (*_, compress) in enumerate(self.templates)))
        held = set(own[begin : cue + self.room(self.longest)])
        for grown, k in ranked:
            _, words, heavy, _ = self.templates[k]
            # Too many words differ wherever the notice begins.
            if len(heavy - held) > (1 - self.least(words)) * len(words) + 1e-9:
                continue
            if found := self.confirmed(k, own, begin, cue):
                return self.templates[k][0], -grown / len(block), *found
        self.barren.add(seen)
        return None

    def notices(self, text: str) -> list[tuple]:
        """All notices of a text: name, start, end, saving, similarity, missing and added words."""
        own, spans = _words(text)
        found, free = [], 0
        for cue, (a, b) in enumerate(spans):
            if cue < free or not self.cue.search(text[a:b]):
                continue
            if result := self.notice(own, max(free, cue - LEAD), cue):
                name, saving, first, free, *rest = result
                found.append((name, spans[first][0], spans[free - 1][1], saving, *rest))
        return found


def scan_licenses(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = 0.9, id_column: str = "doc_id"
) -> DataFrame:
    """``doc_id, license, start, end, saving, similarity, missing, added``: one row for each notice found.

    start and end count characters of the text. Notices may begin anywhere in it. saving is the
    share of the block's bytes that the template spares, negative where it costs some; missing and
    added list the words in which the notice differs from it, in the form in which they are compared.
    Of an SPDX line with several identifiers, the first counts. Null and empty texts have no notices;
    repeated rows give equal rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        scanner = Scanner(templates, similarity)
        rows, found = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for notice in scanner.notices(text):
                rows.append(row)
                found.append(notice)
        if not rows:
            return None
        columns = [pa.array(c) for c in list(zip(*found, strict=True))[:5]]
        words = [pa.array(c, pa.list_(pa.string())) for c in list(zip(*found, strict=True))[5:]]
        names = [id_column, "license", "start", "end", "saving", "similarity", "missing", "added"]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns, *words], names)

    texts = docs.where(F.col("text").rlike(CUE)).select(id_column, whole_text().alias("text"))
    schema = f"`{id_column}` {kind}, license string, start long, end long, saving double, similarity double"
    return map_batches(texts, scan, schema + ", missing array<string>, added array<string>")
