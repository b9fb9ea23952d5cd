"""Ordinal quality classifier: one weight per hashed text feature, shared by all grades,
and one ordered threshold between each grade and the next.

With score ``s`` and thresholds ``t1 < t2 < ...`` the model says
``P(grade >= k) = sigmoid(s - t_k)``. The sum of these tail probabilities is the expected
grade, and the tail at a chosen grade selects documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import extended, map_texts, slices
from turnstile.llm.words import mix, word_hashes

#: Weights of the model; features are hashed into this many.
FEATURES = 1 << 18
#: Rated documents a model is fitted on at most, chosen by a hash of their id.
RATED_DOCUMENTS = 12_000
#: Penalty on the size of each weight; most words end with a weight of zero.
SPARSITY = 1e-4
#: Characters scored at a time.
WINDOW = 500_000
# Byte classes for the shape features: lower case, upper case, digit, letters beyond ASCII;
# other bytes stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 1, 2, 3, 1


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k = 1, 2, ..., one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document index, feature and value. A text's distinct words count one each; repeats
    of a word right after itself and three-byte shapes count by their share of the text."""
    owner, words = word_hashes(texts)
    size = np.uint64(FEATURES)
    held = np.unique(owner * FEATURES + (words % size).astype(np.int64))
    docs, cols, vals = [held // FEATURES], [held % FEATURES], [np.ones(len(held))]
    n_words = np.bincount(owner, minlength=len(texts))
    again = (owner[1:] == owner[:-1]) & (words[1:] == words[:-1])
    repeats = np.bincount(owner[1:][again], minlength=len(texts)) if len(owner) else np.zeros(len(texts))
    docs.append(np.arange(len(texts)))
    cols.append(np.zeros(len(texts), np.int64))
    vals.append(10 * repeats / np.maximum(1, n_words))
    for i, text in enumerate(texts):
        raw = _SHAPE[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)].astype(np.uint32)
        if len(raw) >= 3:
            found = np.bincount(_shape_slots(raw), minlength=_SLOTS)
            at = np.flatnonzero(found)
            docs.append(np.full(len(at), i))
            cols.append((mix(at.astype(np.uint64) + np.uint64(1)) % size).astype(np.int64))
            vals.append(10 * found[at] / len(raw))
    return np.concatenate(docs), np.concatenate(cols), np.concatenate(vals)


_SLOTS = 1 << 15


def _shape_slots(raw: np.ndarray) -> np.ndarray:
    return ((raw[:-2] * 1021 + raw[1:-1] * 131 + raw[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def fit_quality(docs: DataFrame, ratings: DataFrame, limit: int = RATED_DOCUMENTS, steps: int = 150) -> QualityModel:
    """Fit the classifier on documents with a graded rating.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1, ... in order of quality). Rows with a
    null in either are ignored, and of more than ``limit`` rated documents those with the
    lowest hash of their id are used: the fit works on a bounded sample, scoring on every
    document. A document rated twice counts with its lowest grade. Without ratings, or
    with one grade only, every document is expected to have the lowest grade above zero
    with even odds.
    """
    rated = (
        ratings.where("doc_id is not null and grade is not null")
        .groupBy("doc_id")
        .agg(F.min(F.col("grade").cast("int")).alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def extract(batches):
        for part, texts in slices(batches, "text", WINDOW):
            docs_at, cols, vals = _features(texts)
            order = np.argsort(docs_at, kind="stable")
            bounds = pa.array(np.searchsorted(docs_at[order], np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("grade"),
                    pa.ListArray.from_arrays(bounds, pa.array(cols[order].astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(vals[order].astype(np.float32))),
                ],
                ["grade", "cols", "vals"],
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(rated), "doc_id")
        .select("grade", "text")
        .transform(map_texts, extract, "grade int, cols array<int>, vals array<float>")
        .toArrow()
    )
    grades = rows.column("grade").to_numpy()
    top = int(grades.max()) if len(grades) else 1
    if not len(grades) or grades.min() == top:
        return QualityModel(np.zeros(FEATURES), np.zeros(max(1, top)))
    cols = np.concatenate([c.flatten().to_numpy() for c in rows.column("cols").chunks]).astype(np.int64)
    vals = np.concatenate([c.flatten().to_numpy() for c in rows.column("vals").chunks]).astype(np.float64)
    lengths = np.concatenate([c.value_lengths().to_numpy() for c in rows.column("cols").chunks])
    return _fit(np.repeat(np.arange(len(grades)), lengths), cols, vals, grades, top, steps)


def _fit(rows, cols, vals, grades, top: int, steps: int) -> QualityModel:
    """Minimise the penalised cumulative-link loss by full-batch adaptive steps."""
    often = np.bincount(cols, minlength=FEATURES) >= 5  # rare features say nothing about other texts
    rows, cols, vals = rows[often[cols]], cols[often[cols]], vals[often[cols]]
    reached = grades[:, None] >= np.arange(1, top + 1)[None, :]
    share = np.clip(reached.mean(0), 0.01, 0.99)
    weights, thresholds = np.zeros(FEATURES), -np.log(share / (1 - share))
    model = QualityModel(weights, thresholds)
    first, second = np.zeros(FEATURES + top), np.zeros(FEATURES + top)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, vals * weights[cols], minlength=len(grades))
        wrong = model.tails(scores) - reached
        slope = np.bincount(cols, vals * wrong.sum(1)[rows], minlength=FEATURES) / len(grades) 
        slope = np.concatenate([slope, -wrong.mean(0)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        rate = 0.05 / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        move = rate * first / (1 - 0.9**step)
        weights -= move[:FEATURES]
        weights[:] = np.sign(weights) * np.maximum(0, np.abs(weights) - SPARSITY * rate[:FEATURES])
        thresholds -= move[FEATURES:]
        thresholds.sort()
    return model


def grade_documents(docs: DataFrame, model: QualityModel, grade: int, cutoff: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with ``expected_grade``, ``tail_probability`` (that its grade
    is at least ``grade``) and ``selected`` (whether that reaches ``cutoff``).

    A null text is scored as an empty one: it has no features, so it gets the odds of the
    thresholds alone. Other columns pass through, except old columns of those names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("expected_grade", "tail_probability", "selected")

    def score(batches):
        model = shared.value
        for part, texts in slices(batches, "text", WINDOW):
            rows, cols, vals = _features(texts)
            tails = model.tails(np.bincount(rows, vals * model.weights[cols], minlength=part.num_rows))
            tail = tails[:, grade - 1]
            new = [pa.array(tails.sum(1)), pa.array(tail), pa.array(tail >= cutoff)]
            yield pa.RecordBatch.from_arrays(
                part.columns + new, part.schema.names + ["expected_grade", "tail_probability", "selected"]
            )

    return map_texts(docs, score, extended(docs, "expected_grade double, tail_probability double, selected boolean"))
