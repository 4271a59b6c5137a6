"""Byte-level BPE tokens of whole texts, and back.

Texts are split by a pattern, and each distinct piece is encoded once per worker. DuckDB does
that for many pieces at a time with a recursive query: tokens are rows, neighbours join the table
of merges, and each piece contracts its pairs of least rank, from the left, until none is left.
Decoding joins tokens with their bytes and concatenates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import flat, map_batches, whole_text

# The split pattern that belongs to the vocabulary's ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# The id of the row that ends a piece.
END = 1 << 30

MOST_CACHED = 300_000
BATCH_CHARS = 200_000
WORD_CHARS = 60

# A place is a piece's number and a position in it. Each piece ends with a row that merges with
# nothing, so neighbours in the whole table are neighbours in a piece. A merged pair keeps its
# first place; the second one is void. In a run of overlapping pairs every other one is merged.
CONTRACT_SQL = """
found AS (SELECT place, after, row, merged FROM pairs JOIN merges USING (pair)),
least AS (SELECT place >> 32 AS piece, min(merged) AS merged FROM found GROUP BY ALL),
equal AS (
  SELECT place, after, found.merged, row, row - row_number() OVER (ORDER BY place) AS run
  FROM found JOIN least ON piece = place >> 32 AND least.merged = found.merged),
chosen AS (SELECT place, after, merged FROM equal QUALIFY (row - min(row) OVER (PARTITION BY run)) % 2 = 0),
edits AS (SELECT place, merged FROM chosen UNION ALL SELECT after, NULL FROM chosen)
"""

# Every step passes on all tokens of the pieces that are still open. That is quick, but keeps the
# rows of all steps, so it is for pieces of few steps.
ENCODE_WORDS_SQL = f"""
WITH RECURSIVE tokens(place, id, open) AS (
  SELECT place, id, true FROM pieces
  UNION ALL
  (WITH pairs AS (
     SELECT place, (id::BIGINT << 32) | lead(id) OVER w AS pair, lead(place) OVER w AS after, row_number() OVER w AS row
     FROM tokens WHERE open WINDOW w AS (ORDER BY place)),
   {CONTRACT_SQL}
   SELECT tokens.place, coalesce(edits.merged, id), piece IS NOT NULL
   FROM tokens LEFT JOIN edits ON edits.place = tokens.place LEFT JOIN least ON piece = tokens.place >> 32
   WHERE open AND (edits.place IS NULL OR edits.merged IS NOT NULL))
)
SELECT place >> 32 AS piece, id FROM tokens WHERE NOT open AND id < 1 << 30 ORDER BY place
"""

# Every step replaces tokens in place, so memory does not grow with the number of steps.
ENCODE_LONG_SQL = f"""
WITH RECURSIVE tokens(place, id) USING KEY (place) AS (
  SELECT place, id FROM pieces
  UNION
  (WITH pairs AS (
     SELECT place, (id::BIGINT << 32) | lead(id) OVER w AS pair, lead(place) OVER w AS after, row_number() OVER w AS row
     FROM recurring.tokens
     WHERE id IS NOT NULL AND place >> 32 IN (SELECT place >> 32 FROM tokens)
     WINDOW w AS (ORDER BY place)),
   {CONTRACT_SQL}
   SELECT place, merged FROM edits)
)
SELECT place >> 32 AS piece, id FROM tokens WHERE id < 1 << 30 ORDER BY place
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS decoded FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file; by default the 50k one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encodes and decodes in one process, with a bounded memory of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        rows = [
            ((ranks[token[:k]] << 32) | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        merges = pa.table({"pair": [r[0] for r in rows], "merged": pa.array([r[1] for r in rows], pa.int32())})
        # One character stands for each byte.
        words = pa.table({"id": pa.array(list(ranks.values()), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", words)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS FROM given")

    def learn(self, pieces: list[str], statement: str) -> None:
        """Encode pieces that are not known yet."""
        texts = [p.encode() for p in pieces]
        sizes = np.array([len(t) for t in texts], np.int64)
        number = np.repeat(np.arange(len(texts)), sizes)
        offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.single[np.frombuffer(b"".join(texts), np.uint8)]
        place = np.concatenate([(number << 32) | offset, (np.arange(len(texts)) << 32) | sizes])
        self.db.register("pieces", pa.table({"place": place, "id": np.concatenate([ids, np.full(len(texts), END, np.int32)])}))
        found = self.db.execute(statement).fetchnumpy()
        packed = np.asarray(found["id"]).astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(np.asarray(found["piece"]), minlength=len(texts))) * 4
        start = 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.known[piece] = packed[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        split = [self.split(text) for text in texts]
        fresh = list(dict.fromkeys(p for pieces in split for p in pieces if p not in self.known))
        words = [p for p in fresh if len(p) <= WORD_CHARS]
        for statement, new in ((ENCODE_WORDS_SQL, words), (ENCODE_LONG_SQL, [p for p in fresh if len(p) > WORD_CHARS])):
            for lot in _lots(new, BATCH_CHARS):
                self.learn(lot, statement)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        sizes = [len(x) for x in ids]
        rows = {"text": np.repeat(np.arange(len(ids)), sizes), "place": np.arange(sum(sizes)), "id": flat(ids, np.int32).astype(np.int32)}
        self.db.register("ids", pa.table(rows))
        texts = dict(self.db.execute(DECODE_SQL).fetchall())
        return [texts.get(k, "").encode("latin-1") for k in range(len(ids))]


@cache
def _coder(tokens: tuple[bytes, ...], ranks: tuple[int, ...]) -> Coder:
    return Coder(dict(zip(tokens, ranks, strict=True)))


def _lots(values: Iterable, most: int) -> Iterator[list]:
    """Consecutive lots of about ``most`` characters or ids."""
    lot, size = [], 0
    for value in values:
        lot.append(value)
        size += len(value)
        if size > most:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _coded(docs: DataFrame, ranks: dict[bytes, int], source: Column, columns: dict[str, str], work: Callable) -> DataFrame:
    """``docs`` with the new ``columns`` (name to type) that ``work(coder, values of source)`` gives."""
    rest = docs.drop(*columns)
    fields = [f.name for f in rest.schema.fields]
    shared = docs.sparkSession.sparkContext.broadcast((tuple(ranks), tuple(ranks.values())))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = work(_coder(*shared.value), batch.column("__source"))
        return pa.RecordBatch.from_arrays([*(batch.column(f) for f in fields), *found], [*fields, *columns])

    schema = rest.withColumns({name: F.lit(None).cast(kind) for name, kind in columns.items()}).schema
    return map_batches(rest.withColumn("__source", source), run, schema)


def _encoded(coder: Coder, texts: pa.Array) -> list[bytes]:
    return [p for lot in _lots((t.as_py() for t in texts), 1_000_000) for p in coder.encode(lot)]


def _decoded(coder: Coder, lists: Iterable[np.ndarray]) -> pa.Array:
    return pa.array((t for lot in _lots(lists, 300_000) for t in coder.decode(lot)), pa.binary())


def _ids(found: list[bytes], packed: bool) -> pa.Array:
    if packed:
        return pa.array(found, pa.binary())
    offsets = np.cumsum([0, *(len(p) // 4 for p in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))


def encode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", packed: bool = False) -> DataFrame:
    """``docs`` with the token ids of each whole text, without special tokens.

    Ids are an array or, if ``packed``, binary: little-endian unsigned 32-bit integers. Null and
    empty texts have no ids. Other columns pass unchanged; one already called ``ids`` is replaced.
    Equal texts get equal ids.
    """
    kind = "binary" if packed else "array<int>"
    return _coded(docs, ranks, whole_text(), {ids: kind}, lambda coder, texts: [_ids(_encoded(coder, texts), packed)])


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids, an array or packed, stand for; null gives no bytes."""

    def numbers(value: bytes | list[int] | None) -> np.ndarray:
        return np.frombuffer(value, "<i4") if isinstance(value, bytes) else np.array(value or [], np.int32)

    return _coded(docs, ranks, F.col(ids), {decoded: "binary"}, lambda coder, lists: [_decoded(coder, (numbers(v.as_py()) for v in lists))])


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded", packed: bool = False
) -> DataFrame:
    """What ``decode(encode(docs))`` gives, with one Python process per task instead of two."""

    def work(coder: Coder, texts: pa.Array) -> list[pa.Array]:
        found = _encoded(coder, texts)
        return [_ids(found, packed), _decoded(coder, (np.frombuffer(p, "<i4") for p in found))]

    return _coded(docs, ranks, whole_text(), {ids: "binary" if packed else "array<int>", decoded: "binary"}, work)
