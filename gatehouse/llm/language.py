"""Language identification with string kernels.

Two texts are as alike as the character n-grams that occur in both: for each
length of n-gram the number of shared ones, divided by the root of the product
of both texts' numbers, and then the mean over the lengths.  Kernel ridge
regression tells each language from the rest; landmarks (a few training texts)
stand for the whole training set, so a batch of texts is scored by two matrix
products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty

#: Buckets for the n-grams of one, two and three characters.
BUCKETS = (1 << 9, 1 << 12, 1 << 13)
WIDTH = sum(BUCKETS)
EDGES = np.append(0, np.cumsum(BUCKETS))
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

#: Training texts at most, shared evenly among the languages, and landmarks among them.
SAMPLE_ROWS = 3_000
LANDMARKS = 120


def presence(text: str) -> np.ndarray:
    """Which n-gram buckets occur in a text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    found = np.zeros(WIDTH, bool)
    mixed = np.zeros(codes.size, np.uint32)
    for n, (edge, size) in enumerate(zip(EDGES, BUCKETS)):
        if codes.size <= n:
            break
        mixed = (mixed[: codes.size - n] + codes[n:]) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
        found[edge + (mixed & np.uint32(size - 1))] = True
    return found


def normalised(found: np.ndarray) -> np.ndarray:
    """Rows whose inner products are the blended kernel."""
    rows = found.astype(np.float32)
    for first, last in zip(EDGES, EDGES[1:]):
        rows[:, first:last] /= np.sqrt(np.maximum(1, rows[:, first:last].sum(1, keepdims=True)) * len(BUCKETS))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks (normalised rows), the weight of each for each language, and the languages."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def __call__(self, texts: list[str]) -> list[dict]:
        out = []
        for at in range(0, len(texts), 256):
            part = texts[at : at + 256]
            scores = normalised(np.stack([presence(t) for t in part])) @ self.landmarks.T @ self.weights
            for text, row in zip(part, scores):
                best = int(row.argmax()) if row.size and LETTER.search(text) else None
                score = 0.0 if best is None else float(np.clip((row[best] + 1) / 2, 0, 1))
                out.append({"lang": UNKNOWN if best is None else self.languages[best], "score": score})
        return out


def fit(known: DataFrame, sample_rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """A model of the languages in ``known`` (``doc_id``, ``text``, ``lang``).

    At most ``sample_rows`` texts are used, and of each language as many, those
    whose id has the smallest hash.  Rows without a language or a letter teach
    nothing.  Without any row, the model answers ``und``.
    """
    labelled = known.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().limit(sample_rows).collect())
    if not languages:
        return LanguageModel(np.zeros((1, WIDTH), np.float32), np.zeros((1, 0), np.float32), [])
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen_rows = labelled.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= max(1, sample_rows // len(languages)))
    packed = text_function(lambda: lambda texts: [np.packbits(presence(t)).tobytes() for t in texts], "binary")
    sample = (
        known.select("doc_id", "lang", "text").where(F.col("text").rlike(r"\p{L}"))
        .join(F.broadcast(chosen_rows), ["doc_id", "lang"])
        .select("lang", "nth", packed("text").alias("found"))
        .toPandas()
        .sort_values(["nth", "lang"])
    )
    if sample.empty:
        return LanguageModel(np.zeros((1, WIDTH), np.float32), np.zeros((1, 0), np.float32), [])
    x = normalised(np.stack([np.unpackbits(np.frombuffer(b, np.uint8), count=WIDTH) for b in sample["found"]]))
    chosen = x[: max(landmarks, len(languages))]  # the first of each language, then the second, ...
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = (x @ chosen.T) @ whiten
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    gram = features.T @ features + ridge * len(x) * np.eye(features.shape[1])
    return LanguageModel(chosen, (whiten @ np.linalg.solve(gram, features.T @ target)).astype(np.float32), languages)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang`` and ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.  There is one
    row for each row of ``docs``, repeated rows included; other columns are
    ignored.  The model's size is fixed by its landmarks (about six megabytes).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    guess = text_function(lambda: dicts_to_frame(shared.value), "struct<lang:string,score:double>")
    return docs.select("doc_id", guess(text_or_empty()).alias("guess")).select("doc_id", "guess.lang", "guess.score")


def dicts_to_frame(function):
    return lambda texts: pd.DataFrame(function(texts), columns=["lang", "score"])
