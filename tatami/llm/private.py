"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find values in their usual form. People also write them in other ways, such as
``ann (at) mail (dot) com`` or a phone number without country code, and other numbers look much the
same. For those, generous patterns propose overlapping spans, boosted trees score each by its format
and the text around it, and a threshold per kind, calibrated on values the trees have not seen,
selects what counts. The trees learn from made-up values and look-alikes put into text of the corpus.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.boosting import Trees, fit_trees
from tatami.llm.common import map_batches, whole_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers begin where no digit comes before and give nothing back, so long runs of digits take linear
# time. The first digit stands before that test because a search for one digit is fast.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def small_part(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits.lstrip("0") or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the values in their usual form; those of one kind do not overlap."""
    found = []
    free = 0
    for host in _HOST.finditer(text):
        before = text[free : host.start()]
        name = len(before) - len(before.rstrip(LOCAL))
        free = host.start() + 1
        if name:
            free = host.end()
            found.append((host.start() - name, free, "email"))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(small_part, m.group().split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m.group())) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Ways to write the at sign and the dots of an address, in brackets or as words.
_AT = re.compile(r"(?:@|at|AT|ät|arroba)(?:\s?[\])}>]\s?|\s)")
_SPELT_NAME = re.compile(r"([A-Za-z0-9._%+-]+)(?:\s?[\[({<]\s?|\s)\Z")
_SPELT_HOST = re.compile(
    r"[A-Za-z0-9-]+(?:(?:\s?[\[({<]\s?(?:\.|dot|punkt|punto|point)\s?[\])}>]\s?|\sdot\s|\s\.\s|\.)[A-Za-z0-9-]+)+", re.I
)
_SPELT_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]{0,2}+(?:\s?[\[({]?\s?\.\s?[\])}]?\s?[0-9]{1,3}){3}(?![0-9])")
_IP6 = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4})?(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z:])")
_HAS_IP6 = re.compile(r":[0-9A-Fa-f]{1,4}:")
_NUMBER = re.compile(r"[0-9](?<![0-9A-Za-z][0-9])[0-9]*+\)?(?:[ ./-]{1,3}\(?[0-9]++\)?)*+")
_GROUP = re.compile(r"\(?[0-9]+\)?")


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data in an unusual form; they may overlap, and most are not."""
    found = []
    for at in _AT.finditer(text):
        if text[at.start() - 1 : at.start()].isalnum():
            continue
        name = _SPELT_NAME.search(text[max(0, at.start() - 64) : at.start()])
        host = name and _SPELT_HOST.match(text, at.end())
        if host:
            found.append((at.start() - len(name.group()), host.end(), "email"))
    found += [(*m.span(), "ip") for m in _SPELT_IP.finditer(text)]
    if _HAS_IP6.search(text):
        found += [(*m.span(), "ip") for m in _IP6.finditer(text)]
    for number in _NUMBER.finditer(text):
        if number.end() - number.start() < 7 or text[number.end() : number.end() + 1].isalpha():
            continue
        first = number.start() - (text[number.start() - 1 : number.start()] == "(")
        groups = [g.span() for g in _GROUP.finditer(text, first, number.end())]
        # The whole number, and the number without its first or last group.
        for some in (groups, groups[1:], groups[:-1]):
            if not some or some[-1][1] - some[0][0] > 60:
                continue
            size = sum(c.isdigit() for c in text[some[0][0] : some[-1][1]])
            if 7 <= size <= 15:
                found.append((some[0][0], some[-1][1], "phone"))
            if 12 <= size <= 19:
                found.append((some[0][0], some[-1][1], "card"))
    return found


_DATE = re.compile(r"(?:[12][0-9]{3}[ ./-][01]?[0-9][ ./-][0-3]?[0-9]|[0-3]?[0-9][ ./-][01]?[0-9][ ./-][12][0-9]{3})(?![0-9])")
# Words that announce a value of each kind, and words that announce some other number.
_CUES = [
    re.compile(r"mail|contact|write|schreib|écri|escrib", re.I),
    re.compile(r"\bip\b|host|server|address|adresse|ping|dns", re.I),
    re.compile(r"card|karte|carte|tarjeta|visa|credit|kredit", re.I),
    re.compile(r"phone|\btel|call|mobil|fax|whatsapp|anruf|appel|llam|móvil|handy", re.I),
    re.compile(r"\bno\b|order|isbn|version|invoice|\bid\b|page|art\.|serial|code|item|nr|[$€£#§]|rechnung|facture|pedido", re.I),
]


def features(text: str, span: Span) -> list[float]:
    """Numbers that describe a span's format and its surroundings."""
    start, end, kind = span
    value = text[start:end]
    groups = _NOT_DIGITS.sub(" ", value).split() or ["0"]
    digits = "".join(groups)
    around = text[max(0, start - 24) : start]
    brackets = sum(value.count(c) for c in "[({<")
    return [
        *(kind == k for k in KINDS),
        len(value), len(digits), len(groups), max(map(len, groups)), min(map(len, groups)), len(groups[0]), len(groups[-1]),
        *(value.count(c) for c in " .-/:@"), brackets, value[0] == "(", digits[0] == "0", digits[:2] == "00",
        luhn(digits), all(map(small_part, groups)), bool(_DATE.match(value)), len(set(map(len, groups))),
        len(re.split(r"[^A-Za-z]+", value)[-1]), sum(c.isalpha() for c in value),
        *(bool(cue.search(around)) for cue in _CUES),
        around[-1:].isalnum(), around[-1:] in tuple("$€£#§.,:/-"), text[end : end + 1] in tuple("%$€£/:-"),
    ]


def _digits(pick: random.Random, count: int) -> str:
    return "".join(pick.choice("0123456789") for _ in range(count))


def _card(pick: random.Random, valid: bool) -> str:
    start = pick.choice("3456") + _digits(pick, pick.choice([13, 14, 14, 14]))
    return next(start + d for d in pick.sample("0123456789", 10) if luhn(start + d) == valid)


def _grouped(pick: random.Random, digits: str, sizes: list[int], separators: list[str]) -> str:
    separator, parts = pick.choice(separators), []
    for size in sizes:
        parts.append(digits[:size])
        digits = digits[size:]
    return separator.join(p for p in [*parts, digits] if p)


def example(pick: random.Random, kind: str, real: bool) -> tuple[str, str]:
    """A made-up value in an unusual form, or a look-alike, with the words before it."""

    def word() -> str:
        return "".join(pick.choice("abcdefghiklmnoprstuvw") for _ in range(pick.randint(2, 9)))

    if kind == "email":
        opening, closing = pick.choice(["[]", "()", "{}", "<>"])
        if real:
            at = pick.choice([f" {opening}at{closing} ", f"{opening}at{closing}", f"{opening}@{closing}", " @ ", " at "])
            dot = pick.choice([f" {opening}dot{closing} ", f"{opening}dot{closing}", " dot "] + ([".", " . "] if at != " at " else []))
            return pick.choice(["", "", "mail ", "contact: "]), word() + at + word() + dot + pick.choice(["com", "org", "net", "de", "fr", "es", "io"])
        return pick.choice(["", "look ", "they "]), word() + pick.choice([" at ", " at ", " @ "]) + pick.choice(
            [f"{word()}.{word()}", f"{word()}.com", f"{pick.randint(1, 99)}.{_digits(pick, 2)}", f"{word()}.{word().title()}"]
        )
    if kind == "ip":
        if real:
            if pick.random() < 0.3:
                return pick.choice(["", "ip ", "host "]), ":".join(f"{pick.randrange(1 << 16):x}" for _ in range(8))
            parts = [str(pick.randint(0, 255)) for _ in range(4)]
            return pick.choice(["", "ip ", "server "]), pick.choice(["[.]", " . ", "(.)", " [.] "]).join(parts)
        return pick.choice(["", "at ", "version "]), pick.choice(
            [
                ":".join(f"{pick.randrange(60):02d}" for _ in range(3)),
                ":".join(f"{pick.randrange(256):02x}" for _ in range(6)),
                " . ".join(str(pick.randint(200, 999)) for _ in range(4)),
                ". ".join(str(pick.randint(1, 40)) for _ in range(4)),
            ]
        )
    if kind == "card":
        cue = pick.choice(["", "", "card ", "visa: "]) if real else pick.choice(["", "", "no ", "order ", "card "])
        return cue, _grouped(pick, _card(pick, real), pick.choice([[4, 4, 4], [4, 6], []]) if not real else [4, 4, 4], [".", " - ", "/", "  "] if real else [".", " ", "-", " - "])
    if real:
        area, rest = pick.choice("23456789") + _digits(pick, 2), _digits(pick, 7)
        return pick.choice(["", "tel ", "phone: ", "call ", "fax "]), pick.choice(
            [
                f"({area}) {rest[:3]}-{rest[3:]}", f"{area}-{rest[:3]}-{rest[3:]}", f"{area}.{rest[:3]}.{rest[3:]}",
                f"0{area} {rest}", f"00{pick.randint(30, 49)} {area} {rest}", f"0{area[0]} {area[1:]} {rest[:2]} {rest[2:4]} {rest[4:6]}",
            ]
        )
    return pick.choice(["", "", "", "no ", "order ", "on ", "isbn ", "id ", "$"]), pick.choice(
        [
            f"{pick.randint(1900, 2099)}-{pick.randint(1, 12):02d}-{pick.randint(1, 28):02d}",
            f"{pick.randint(1, 28)}.{pick.randint(1, 12)}.{pick.randint(1900, 2099)}",
            f"{pick.randint(1900, 2050)}-{pick.randint(1900, 2050)}",
            f"978-{_digits(pick, 1)}-{_digits(pick, 2)}-{_digits(pick, 6)}-{_digits(pick, 1)}",
            f"{pick.randint(0, 99)}.{_digits(pick, pick.randint(6, 14))}", _digits(pick, pick.randint(7, 15)),
            " ".join(_digits(pick, pick.randint(1, 3)) for _ in range(pick.randint(4, 6))),
        ]
    )


@dataclass
class Finder:
    """Trees that score candidates, and the least score that counts for each kind."""

    trees: Trees
    thresholds: dict[str, float]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Strict spans, and the selected candidates, which overlap neither them nor each other."""
        strict, chosen = strict_spans(text), []
        proposed = open_candidates(text, strict)
        if proposed:
            scores = self.trees.chance(np.array([features(text, c) for c in proposed], float))
            taken = bytearray(len(text))
            for score, (start, end, kind) in sorted(zip(scores.tolist(), proposed, strict=True), key=lambda s: (-s[0], s[1])):
                if score >= self.thresholds[kind] and not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    chosen.append((start, end, kind))
        return strict, chosen


def open_candidates(text: str, strict: list[Span]) -> list[Span]:
    """Different candidates that overlap no strict span."""
    proposed = list(dict.fromkeys(candidates(text)))
    if proposed and strict:
        taken = bytearray(len(text))
        for start, end, _ in strict:
            taken[start:end] = b"\1" * (end - start)
        proposed = [c for c in proposed if not any(taken[c[0] : c[1]])]
    return proposed


def fit_finder(contexts: list[str], examples: int = 8000, precision: float = 0.99) -> Finder:
    """Trees and thresholds learned from made-up values and look-alikes put into ``contexts``.

    A quarter of the examples only calibrates: a kind's threshold is the least score above which
    ``precision`` of its candidates are real. A kind that never gets there selects nothing.
    """
    pick = random.Random(0)
    rows: list[list[float]] = []
    labels: list[bool] = []
    kinds: list[str] = []
    checks: list[bool] = []
    for number in range(examples):
        kind, real = KINDS[number % 4], number % 8 < 4
        cue, value = example(pick, kind, real)
        context = pick.choice(contexts or [""])
        cut = context.find(" ", len(context) // 2) + 1
        before = context[:cut] + cue
        text = before + value + pick.choice([" ", " ", ". ", ", "]) + context[cut:]
        start, end = len(before), len(before) + len(value)
        for candidate in open_candidates(text, strict_spans(text)):
            if candidate[0] < end and start < candidate[1]:
                rows.append(features(text, candidate))
                labels.append(real and candidate == (start, end, kind))
                kinds.append(candidate[2])
                checks.append(number // 8 % 4 == 0)
    table, label, held = np.array(rows, float), np.array(labels, float), np.array(checks)
    trees = fit_trees(table[~held], label[~held])
    scores, names = trees.chance(table), np.array(kinds)
    thresholds = {}
    for kind in KINDS:
        own = np.flatnonzero(held & (names == kind))
        own = own[np.argsort(-scores[own], kind="stable")]
        right = np.cumsum(label[own]) / np.arange(1, len(own) + 1)
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = float(scores[own[enough[-1]]]) if len(enough) else np.inf
    return Finder(trees, thresholds)


def sample_contexts(docs: DataFrame, most_rows: int = 2000, size: int = 160) -> list[str]:
    """``size`` characters from anywhere in at most ``most_rows`` texts, both chosen by a hash of the row."""
    rows = docs.select(whole_text().alias("text")).where(F.length("text") >= size).withColumn("hash", F.xxhash64("text"))
    at = (1 + F.pmod("hash", F.length("text") - size + 1)).cast("int")
    parts = rows.select("hash", F.substring("text", at, F.lit(size)).alias("part"))
    return [r["part"] for r in parts.orderBy("hash", "part").limit(most_rows).collect()]


def find_private(docs: DataFrame, finder: Finder, id_column: str = "doc_id") -> DataFrame:
    """``id, spans`` for each row of ``docs``: the personal data in its whole text.

    Each span has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and whether it is
    ``strict``, found by a pattern alone. They come by start, then kind. Strict spans of different
    kinds may overlap. Null and empty texts have no spans. Each row stands for itself: ids may repeat
    or be null. Only the id and text columns are read.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text in batch.column("text").to_pylist():
            strict, chosen = finder.spans(text)
            both = [(s, True) for s in strict] + [(s, False) for s in chosen]
            both.sort(key=lambda s: (s[0][0], KINDS.index(s[0][2])))
            spans.append([{"kind": k, "start": a, "end": b, "strict": known} for (a, b, k), known in both])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], ["id", "spans"])

    texts = docs.select(F.col(id_column).alias("id"), whole_text().alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,strict:boolean>>"
    return map_batches(texts, run, schema).withColumnRenamed("id", id_column)


def redact(docs: DataFrame, finder: Finder, text_column: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets; all columns stay.

    Overlapping spans are replaced as one, named after the first. Null texts stay null.
    """
    fields = docs.schema.names
    place = fields.index(text_column)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        cleaned = []
        for text in batch.column(place).to_pylist():
            if text is not None:
                parts, done = [], 0
                for start, end, kind in sorted(sum(finder.spans(text), [])):
                    if start >= done:
                        parts += [text[done:start], f"[{kind}]"]
                    done = max(done, end)
                text = "".join([*parts, text[done:]])
            cleaned.append(text)
        columns = [*batch.columns]
        columns[place] = pa.array(cleaned, batch.schema.field(place).type)
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return map_batches(docs, run, docs.schema)
