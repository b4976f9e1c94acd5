"""Quality classification with a factorisation machine.

A text becomes a sparse vector of hashed words, measures of its structure and
its length.  The machine weighs each feature and, by vectors of low rank, each
pair of features.  The sum over all pairs needs no pairs: it is half of the
square of the sum less the sum of the squares, so scoring is linear in the text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty

WORD_BUCKETS = 1 << 14
#: Shares of bytes by class, then measures of words, lines and length.
BYTE_CLASSES = ((65, 90), (97, 122), (48, 57), (33, 47), (58, 64), (91, 96), (123, 126), (9, 13), (32, 32), (128, 255))
STRUCTURE = len(BYTE_CLASSES) + 4
FEATURES = WORD_BUCKETS + STRUCTURE
CACHED_WORDS = 1_000_000

#: Labelled rows that a model is fitted on at most, chosen by the hash of their id.
SAMPLE_ROWS = 3_000


class Features:
    """Turns a text into ids and values of its features."""

    def __init__(self):
        self.buckets: dict[str, int] = {}

    def bucket(self, word: str) -> int:
        found = self.buckets.get(word)
        if found is None:
            found = self.buckets[word] = zlib.crc32(word.encode()) % WORD_BUCKETS
        return found

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if len(self.buckets) > CACHED_WORDS:
            self.buckets.clear()
        words = text.split()
        ids, counts = np.unique(np.fromiter(map(self.bucket, words), np.int32, len(words)), return_counts=True)
        values = np.sqrt(counts)
        values /= max(1e-9, np.sqrt(counts.sum()))
        return np.append(ids, np.arange(WORD_BUCKETS, FEATURES)).astype("<i4"), np.append(values, self.structure(text, words, len(ids))).astype("<f4")

    @staticmethod
    def structure(text: str, words: list[str], distinct: int) -> list[float]:
        data = np.frombuffer(text.encode(), np.uint8)
        total = np.append(0, np.cumsum(np.bincount(data, minlength=256)))
        size = max(1, data.size)
        shares = [(total[last + 1] - total[first]) / size for first, last in BYTE_CLASSES]
        lines = text.count("\n") + 1
        return shares + [distinct / max(1, len(words)), len(text) / max(1, len(words)) / 20, np.log1p(len(words) / lines) / 5, np.log1p(len(text)) / 10]


@dataclass(frozen=True)
class Machine:
    """A fitted factorisation machine; ``center`` and ``scale`` standardise the structure measures."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def standard(self, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        at = ids - WORD_BUCKETS
        dense = at >= 0
        values = values.astype(np.float64)
        values[dense] = np.clip((values[dense] - self.center[at[dense]]) * self.scale[at[dense]], -3, 3) / 3
        return values

    def margins(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds of each row; rows lie one after another from ``starts``."""
        parts = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        squares = np.add.reduceat((parts * parts).sum(1), starts)
        return self.bias + np.add.reduceat(self.weights[ids] * values, starts) + ((sums * sums).sum(1) - squares) / 2


def fit(docs: DataFrame, labels: DataFrame, rank: int = 6, passes: int = 10, penalty: float = 1e-4, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """A machine that tells label 1 from label 0.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  At most ``sample_rows`` labels are used, those whose id has the
    smallest hash, so the fit doesn't depend on how the tables are stored.  Rows
    without a label are left out, null texts count as empty.  Without rows of
    both labels the machine only knows which label there is, or gives even odds.
    """
    extract = text_function(lambda: feature_frames(Features()), "struct<ids:binary,values:binary>")
    sample = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", extract(text_or_empty()).alias("x"))
        .select("doc_id", "label", "x.ids", "x.values")
        .toPandas()
        .sort_values(["doc_id", "ids"], ignore_index=True)
    )
    labels = rows["label"].to_numpy(np.float64)
    blank = Machine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, rank)), np.zeros(STRUCTURE), np.ones(STRUCTURE))
    if len(set(labels)) < 2:
        return Machine(float(labels[:1].sum() * 8 - 4) if labels.size else 0.0, blank.weights, blank.factors, blank.center, blank.scale)
    each = [np.frombuffer(x, "<i4") for x in rows["ids"]]
    ids = np.concatenate(each)
    values = np.concatenate([np.frombuffer(x, "<f4") for x in rows["values"]])
    starts = np.cumsum([0] + [x.size for x in each[:-1]])
    dense = values[ids >= WORD_BUCKETS].reshape(-1, STRUCTURE)
    model = Machine(0.0, blank.weights, np.random.default_rng(7).normal(0, 0.05, (FEATURES, rank)), dense.mean(0), 1 / (dense.std(0) + 1e-6))
    return descend(model, ids, model.standard(ids, values), starts, labels, passes, penalty)


def descend(model: Machine, ids, values, starts, labels, passes: int, penalty: float, batch: int = 250, rate: float = 0.02) -> Machine:
    """Descent on the logistic loss over batches of rows, with a step size of its own for each parameter.

    A batch is a dense matrix of about 16 MB, so sums over features are matrix products.
    """
    ends = np.append(starts[1:], ids.size)
    state = [np.zeros(1), model.weights.copy(), model.factors.copy()]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    order, step = np.random.default_rng(11), 0
    for _ in range(passes):
        for rows in np.array_split(order.permutation(labels.size), max(1, labels.size // batch)):
            step += 1
            x = np.zeros((rows.size, FEATURES), np.float32)
            for k, row in enumerate(rows):
                x[k, ids[starts[row] : ends[row]]] = values[starts[row] : ends[row]]
            bias, weights, factors = state
            squared, sums = x * x, x @ factors.astype(np.float32)
            margins = bias + x @ weights.astype(np.float32) + ((sums * sums).sum(1) - squared @ (factors**2).sum(1).astype(np.float32)) / 2
            error = ((1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[rows]) / rows.size).astype(np.float32)
            gradient = [
                np.array([error.sum()]),
                error @ x + penalty * weights,
                x.T @ (error[:, None] * sums) - (error @ squared)[:, None] * factors + penalty * factors,
            ]
            for now, g, m, v in zip(state, gradient, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                now -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Machine(float(state[0][0]), state[1], state[2], model.center, model.scale)


def feature_frames(features: Features):
    def frame(texts: list[str]) -> pd.DataFrame:
        rows = [features(text) for text in texts]
        return pd.DataFrame({"ids": [i.tobytes() for i, _ in rows], "values": [v.tobytes() for _, v in rows]})

    return frame


def quality_score(docs: DataFrame, model: Machine) -> Column:
    """The chance, 0 to 1, that a row's ``text`` has label 1.

    Null counts as the empty text, which gets a score like any other.  The
    expression works on any frame with a ``text`` column; ``docs`` only lends its
    session.  The model has a fixed size of about one megabyte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        machine, features = shared.value, Features()

        def scores(texts: list[str]) -> list[float]:
            rows = [features(text) for text in texts]
            ids = np.concatenate([i for i, _ in rows])
            starts = np.cumsum([0] + [i.size for i, _ in rows[:-1]])
            values = machine.standard(ids, np.concatenate([v for _, v in rows]))
            return (1 / (1 + np.exp(-np.clip(machine.margins(ids, values, starts), -30, 30)))).tolist()

        return scores

    return text_function(scorer, "double")(text_or_empty())
