"""Language identification: averaged subword embeddings with a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams, and a linear layer with a
softmax turns the mean into a probability per language. Both are trained together by stochastic
gradient descent. Rows held back from training calibrate the probabilities and set the
confidence below which a prediction counts as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import labelled_sample, map_batches, whole_text

BUCKETS = 1 << 14
UNKNOWN = "und"


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's n-grams of two to four bytes, in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.float32)
    gram = data
    for size in (2, 3, 4):
        gram = (gram[:-1] << np.uint32(8)) | data[size - 1 :]
        bucket = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(18)
        counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages, one score per bucket and language, and how to read the scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_confidence: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(axis=-1, keepdims=True)

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / np.maximum(counts.sum(axis=-1, keepdims=True), 1) + self.bias


def dense(counts: list[tuple[np.ndarray, np.ndarray]], chosen: np.ndarray) -> np.ndarray:
    """The chosen rows of sparse counts, each one given as its buckets and how often they are hit."""
    rows = np.zeros((len(chosen), BUCKETS), np.float32)
    for row, k in zip(rows, chosen, strict=True):
        buckets, hits = counts[k]
        row[buckets] = hits
    return rows


def train(
    counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16, epochs: int = 12, rate: float = 20.0, precision: float = 0.99
) -> LanguageModel | None:
    """A model of the labelled sparse counts; None without any. Every fifth row only calibrates."""
    if not labels:
        return None
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    held = np.arange(len(labels)) % 5 == 4 if len(labels) >= 20 else np.zeros(len(labels), bool)
    random = np.random.default_rng(0)
    embedding = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer = random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    fitted = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 32)):
            rows = dense(counts, batch)
            mean = rows / rows.sum(axis=1, keepdims=True)
            hidden = mean @ embedding
            error = LanguageModel(languages, embedding, bias).probabilities(hidden @ layer + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            gradient = mean.T @ (error @ layer.T)
            layer -= step / 10 * hidden.T @ error
            bias -= step / 100 * error.sum(axis=0)
            embedding -= step * gradient
    model = LanguageModel(languages, embedding @ layer, bias)
    if held.any():
        logits = np.concatenate([model.logits(dense(counts, part)) for part in np.array_split(np.flatnonzero(held), 10)])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(held.sum()), target[held]] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.3, 10, 60), key=loss)
        chance = model.probabilities(logits)
        order = np.argsort(-chance.max(axis=1))
        right = np.cumsum(chance.argmax(axis=1)[order] == target[held][order]) / np.arange(1, held.sum() + 1)
        enough = np.flatnonzero(right >= precision)
        model.least_confidence = float(chance.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def fit_language(rows: DataFrame, label: str = "lang", most_rows: int = 4000) -> LanguageModel | None:
    """A model learned from ``rows(text, label)``; at most ``most_rows`` of them, null labels left out."""

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        used, values = [], []
        for text in batch.column("text").to_pylist():
            counts = subword_counts(text)
            used.append(np.flatnonzero(counts).astype(np.int32))
            values.append(counts[used[-1]])
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(values), batch.column("label")], ["used", "values", "label"])

    sample = map_batches(labelled_sample(rows, label, most_rows), described, "used array<int>, values array<float>, label string")
    found = sample.toArrow()
    counts = [(u.values.to_numpy(), v.values.to_numpy()) for u, v in zip(found.column("used"), found.column("values"), strict=True)]
    return train(counts, found.column("label").to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated probability ``score`` and ``rejected``.

    Whole texts are read. Null texts, texts without a letter and all texts of a model that saw no
    labels are ``und`` with score 0 and rejected. Other columns pass unchanged, except that ones
    already called lang_pred, score or rejected are replaced. Equal texts get equal results.
    """
    rest = docs.drop("lang_pred", "score", "rejected")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = [f.name for f in rest.schema.fields]

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages, scores, rejected = [], [], []
        for text, known in zip(batch.column("__text").to_pylist(), batch.column("__known").to_pylist(), strict=True):
            if not known or model is None:
                best, score = UNKNOWN, 0.0
            else:
                chance = model.probabilities(model.logits(subword_counts(text)))
                best, score = model.languages[chance.argmax()], float(chance.max())
            languages.append(best)
            scores.append(score)
            rejected.append(best == UNKNOWN or score < model.least_confidence)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(f) for f in fields), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            [*fields, "lang_pred", "score", "rejected"],
        )

    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema
    return map_batches(rest.withColumns({"__text": whole_text(), "__known": letters}), predict, schema)
