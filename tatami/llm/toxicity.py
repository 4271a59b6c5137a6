"""Toxic texts: a linear classifier that does not learn group names.

A text is the set of its words and word beginnings, hashed. Training minimises the logistic
loss plus a counterfactual penalty: where a labelled text names a group, the same text with
another group in its place should score the same, and the squared difference is punished.
Weights that the data hardly support are shrunk to zero.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import RangeHash, flat, labelled_sample, map_batches, sigmoid, whole_text

BITS = 20
MOST_ROWS = 12_000

# Names of groups that stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("american", "mexican", "chinese", "african", "european", "arab"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
_NEXT = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
_TERM = re.compile(rf"\b({'|'.join(sorted(_NEXT))})\b")


def swapped(text: str) -> str:
    """``text``, in lower case, with each group name replaced by the next of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[1]], text.lower())


def features(text: str) -> np.ndarray:
    """Sorted distinct buckets of the text's words and of their first four and six bytes."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False]))))
    if not len(edges):
        return np.empty(0, np.int32)
    starts, ends = edges[::2], edges[1::2]
    hashes = RangeHash(data)
    words = [hashes.of(starts, ends) * np.uint64(3)]
    for size in (4, 6):
        long = ends - starts >= size
        words.append(hashes.of(starts[long], starts[long] + size))
    return np.unique((np.concatenate(words) >> np.uint64(64 - BITS)).astype(np.int32))


def train(
    rows: list[np.ndarray],
    labels: np.ndarray,
    twins: dict[int, np.ndarray],
    fairness: float = 2.0,
    support: float = 3.0,
    epochs: int = 15,
    rate: float = 0.3,
) -> tuple[np.ndarray, float]:
    """Weight of each bucket, and the bias. ``twins`` has the swapped text of rows that name a group.

    A bucket keeps a weight only if more than about ``support`` rows speak for it.
    """
    if not len(rows):
        return np.zeros(1 << BITS), 0.0
    sparsity = support / len(rows)
    weights = np.zeros(1 << BITS)
    slopes = np.full(1 << BITS, 1e-3)
    share = (np.sum(labels) + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            used = [rows[k] for k in batch] + [twins[k] for k in batch if k in twins]
            paired = [n for n, k in enumerate(batch) if k in twins]
            sizes = np.array([len(u) for u in used])
            columns, owner = flat(used, np.int32), np.repeat(np.arange(len(used)), sizes)
            score = sigmoid(np.bincount(owner, weights[columns], minlength=len(used)) + bias)
            pull = np.zeros(len(used))
            pull[: len(batch)] = score[: len(batch)] - labels[batch]
            gap = score[paired] - score[len(batch) :]
            slope = score * (1 - score)
            pull[paired] += 2 * fairness * gap * slope[paired]
            pull[len(batch) :] -= 2 * fairness * gap * slope[len(batch) :]
            touched, place = np.unique(columns, return_inverse=True)
            gradient = np.bincount(place, pull[owner]) / len(batch)
            slopes[touched] += gradient**2
            step = rate / np.sqrt(slopes[touched])
            moved = weights[touched] - step * gradient
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
            bias -= rate * pull[: len(batch)].mean() / 10
    return weights, bias


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, id_column: str = "doc_id") -> DataFrame:
    """``text, toxic`` of at most ``most_rows`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull()).select(id_column, "toxic").distinct()
    chosen = known.orderBy(F.xxhash64(id_column), "toxic").limit(most_rows)
    return docs.select(id_column, "text").join(F.broadcast(chosen), id_column).select("text", "toxic")


def fit_toxicity(rows: DataFrame, label: str = "toxic", most_rows: int = MOST_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets with a weight, their weights and the bias, learned from ``rows(text, label)``.

    At most ``most_rows`` labelled rows are used; null labels are left out. Without any, every
    text scores one half.
    """

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        own = [features(t) for t in texts]
        twin = [features(swapped(t)) if _TERM.search(t.lower()) else None for t in texts]
        kind = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(own, kind), pa.array(twin, kind), batch.column("label").cast(pa.int64())], ["own", "twin", "label"])

    sample = labelled_sample(rows, label, most_rows).withColumn("label", F.col("label").cast("long"))
    found = map_batches(sample.repartition(16), described, "own array<int>, twin array<int>, label long").toArrow()
    own = [x.values.to_numpy() for x in found.column("own")]
    twins = {k: x.values.to_numpy() for k, x in enumerate(found.column("twin")) if x.is_valid}
    weights, bias = train(own, found.column("label").to_numpy(), twins)
    used = np.flatnonzero(weights)
    return used, weights[used].astype(np.float32), bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], score: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, by their whole text, that they are toxic.

    Null and empty texts get the score of a text without words. Other columns pass unchanged; one
    already called ``score`` is replaced. Equal texts get equal scores.
    """
    used, values, bias = model
    rest = docs.drop(score)
    fields = [f.name for f in rest.schema.fields]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = np.zeros(1 << BITS, np.float32)
        weights[used] = values
        totals = [float(weights[features(t)].sum()) + bias for t in batch.column("__text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(f) for f in fields), pa.array(sigmoid(np.array(totals)), pa.float64())], [*fields, score]
        )

    return map_batches(rest.withColumn("__text", whole_text()), run, rest.withColumn(score, F.lit(0.0)).schema)
