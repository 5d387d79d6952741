"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  Document frequencies
are counted over every training document by Spark; the weights are fitted on a
bounded sample of them by follow-the-regularised-leader with elastic-net
penalties, which leaves most weights exactly zero.  A temperature fitted on
documents kept out of the training makes the scores honest probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import values

FEATURES = 1 << 13
TRAIN_DOCUMENTS, MAX_LANGUAGES = 4000, 1000
UNKNOWN = "und"

_PIECE = 1 << 20  # characters hashed at once


@cache
def _letter_codes() -> np.ndarray:
    """For each code point the code of its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(len(codes)):
        if (char := chr(point)).isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of 1- to 3-grams of letters, with word ends as a letter; None if the text has no letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    letters = False
    for at in range(0, len(points), _PIECE):
        piece = points[max(0, at - 2) : at + _PIECE]
        codes = _letter_codes()[piece]
        padded = np.concatenate((np.zeros(2, np.uint32), codes)) if at == 0 else codes
        if at + _PIECE >= len(points):
            padded = np.append(padded, np.uint32(0))
        letters = letters or bool(codes.any())
        one, two, three = padded[2:], padded[1:-1], padded[:-2]
        single = one * np.uint32(0x9E3779B1)
        double = single ^ (two * np.uint32(0x85EBCA77))
        triple = double ^ (three * np.uint32(0xC2B2AE3D))
        for hashed in (single, double, triple):
            counts += np.bincount((hashed ^ (hashed >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES)
    return counts if letters else None


def document_frequencies(text: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of a one-column table each feature occurs, and the number of texts with letters.

    Every task returns one fixed-size count array, whatever its rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for value in values(batch.column(0)):
                if (counts := ngram_counts(value)) is not None:
                    seen += counts > 0
                    texts += 1
        columns = [pa.array(np.arange(FEATURES + 1), pa.int32()), pa.array(np.append(seen, texts))]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "texts"])

    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for feature, texts in text.mapInArrow(count, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts")).collect():
        total[feature] = texts
    return total[:-1], int(total[-1])


@dataclass
class LanguageModel:
    """Weights per feature and language over TF-IDF vectors of length 1."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf
        return values / max(np.sqrt(values @ values), 1e-12)

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return self.vector(counts) @ self.weights + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ("und", 0) for a text without letters."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(counts) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], classes: int, rate: float = 0.5, l1: float = 0.05, l2: float = 0.01, passes: int = 3):
    """Weights and bias by per-coordinate FTRL-proximal; ``vectors`` are (features, values)."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(rows) -> np.ndarray:
        kept = np.abs(z[rows]) > l1
        return np.where(kept, -(z[rows] - np.sign(z[rows]) * l1) / ((1 + np.sqrt(n[rows])) / rate + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for row in order.permutation(len(vectors)):
            features, values = vectors[row]
            features, values = np.append(features, FEATURES), np.append(values, 0.1)
            now = weights(features)
            error = softmax(values @ now)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = n[features] + gradient**2
            z[features] += gradient - (np.sqrt(grown) - np.sqrt(n[features])) / rate * now
            n[features] = grown
    full = weights(slice(None))
    return full[:-1], full[-1] * 0.1


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on documents outside the training.

    The loss is taken as if one document more had come out wrong, or a model without
    errors there would claim to be certain.
    """
    grid = np.geomspace(0.01, 10, 120)
    wrong = 1 / (len(labels) + 2)
    losses = []
    for t in grid:
        chances = np.log(softmax(logits / t) + 1e-12)
        right = chances[np.arange(len(labels)), labels]
        losses.append(-((1 - wrong) * right + wrong * (chances.sum(axis=1) - right) / max(1, logits.shape[1] - 1)).mean())
    return float(grid[int(np.argmin(losses))])


def train_language_model(docs: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit a model on ``docs`` (text, lang).

    Document frequencies cover all rows with a language.  The weights are fitted
    on at most ``max_documents`` rows, shared evenly among the languages and drawn
    by a hash of the text; a fifth of them only sets the temperature.  The same rows
    give the same model however they are partitioned.  Only the ``max_languages``
    commonest languages are learned, since the weights grow with their number.  Null
    languages and texts without letters teach nothing; without any labelled text
    the model knows no language.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    frequency, texts = document_frequencies(known.select("text"))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()}
    languages = sorted(counts)
    idf = np.log((1 + texts) / (1 + frequency)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model

    @F.pandas_udf("struct<features:array<int>,values:array<float>>")
    def vector(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            counts = ngram_counts(text)
            values = model.vector(counts) if counts is not None else np.zeros(0)
            features = np.flatnonzero(values)
            rows.append((features.astype(np.int32), values[features].astype(np.float32)))
        return pd.DataFrame(rows, columns=["features", "values"])

    draw, share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)), F.lit(0)
    for language, count in counts.items():
        part = int((1 << 30) * min(1.0, max_documents / len(languages) / count))
        share = F.when(F.col("lang") == language, part).otherwise(share)
    sample = known.withColumn("draw", draw).where(F.col("draw") < share)
    drawn = sample.select("lang", vector("text").alias("v"), "draw", F.crc32(F.col("text").cast("binary")).alias("crc"))
    rows = drawn.orderBy("draw", "crc", "lang").limit(max_documents).select("lang", "v", F.pmod("draw", F.lit(5)).alias("fold")).collect()
    rows = [row for row in rows if row["v"]["features"]]
    index = {language: k for k, language in enumerate(languages)}
    data = [((np.array(r["v"]["features"]), np.array(r["v"]["values"])), index[r["lang"]], r["fold"] == 0) for r in rows]
    fitted, held = [d for d in data if not d[2]], [d for d in data if d[2]]
    if fitted:
        model.weights, model.bias = fit_ftrl([d[0] for d in fitted], [d[1] for d in fitted], len(languages))
    if held:
        logits = np.array([values @ model.weights[features] + model.bias for (features, values), _, _ in held])
        model.temperature = fit_temperature(logits, np.array([d[1] for d in held]))
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) of a text column; null texts and texts without letters give ``und`` and 0."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(column: pa.Array) -> pa.Array:
        found = [model.predict(value) for value in values(column)]
        columns = [pa.array([language for language, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    return predicted(text)
