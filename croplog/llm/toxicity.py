"""Toxicity scores from a sparse classifier that is indifferent to which group a text mentions.

Each word counts through itself and its first 4 to 8 letters, which catches inflected forms. A text's features are the
counts divided by the square root of its length, so one insult weighs more in a short message than in a long report.
The weights of a logistic regression are learned with an L1 penalty that leaves about a thousand of them.

A plain classifier learns to distrust the names of groups that are often insulted. So every training text that names a
group gets a twin in which each such term is swapped for the next one of its kind, and differences between the scores of
twins are penalised. What remains is what is said about people, not whom it mentions.

The model is fitted on a bounded sample of labelled texts, taken in the order of a hash of the id. One task fits it, so
the driver never holds the sample, only the weights. Scoring runs over all texts where they lie, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.words import read

# Terms of one kind, in English, German, French and Spanish; a twin text has the next term of the same line.
IDENTITY_TERMS = (
    "women men", "woman man", "gay straight lesbian bisexual", "transgender cisgender",
    "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "black white asian latino", "immigrant native", "immigrants natives", "disabled deaf blind",
    "frauen männer", "frau mann", "schwul lesbisch", "muslime christen juden", "muslimisch christlich jüdisch",
    "ausländer einheimische",
    "femmes hommes", "femme homme", "musulman chrétien juif", "musulmans chrétiens juifs", "noir blanc", "étrangers voisins",
    "mujeres hombres", "mujer hombre", "musulmán cristiano judío", "musulmanes cristianos judíos", "negro blanco",
)
SWAPS = {term: terms[(i + 1) % len(terms)]
         for terms in map(str.split, IDENTITY_TERMS) for i, term in enumerate(terms)}

LETTERS_AND_DIGITS = re.compile(r"\w+")
PREFIXES = range(4, 9)
LENGTH_SCALE = 5.0
REMEMBERED_WORDS = 300_000


def word_features(word: str) -> list[int]:
    return [crc32(part.encode()) for part in (word + "$", *(word[:n] for n in PREFIXES if len(word) >= n))]


def text_features(words: list[str]) -> tuple[bytes, bytes]:
    """Distinct feature hashes (unsigned 32 bits) and their values (32-bit floats)."""
    counts: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for feature in word_features(word):
            counts[feature] += n
    values = np.fromiter(counts.values(), np.float32, len(counts)) * LENGTH_SCALE / max(1, len(words)) ** 0.5
    return np.fromiter(counts, np.uint32, len(counts)).tobytes(), values.astype(np.float32).tobytes()


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text, with its twin beside it if it names a group; empty `twin_features` otherwise."""
    for batch in batches:
        rows = []
        for key, text, label in zip(*(batch[c].to_pylist() for c in ("key", "text", "label"))):
            words = LETTERS_AND_DIGITS.findall((text or "").lower())
            twin = [] if SWAPS.keys().isdisjoint(words) else [SWAPS.get(word, word) for word in words]
            rows.append((key, label, *text_features(words), *text_features(twin)))
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.string(), pa.int32(), *[pa.binary()] * 4))],
            ["key", "label", "features", "values", "twin_features", "twin_values"])


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[int, float]

    def score(self, text: Column) -> Column:
        """Probability that the text is toxic, from 0 to 1."""
        bias, weights = self.bias, self.weights

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, float] = {}

            def weight(word: str) -> float:
                if word not in known:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = sum(weights.get(feature, 0.0) for feature in word_features(word))
                return known[word]

            for texts in batches:
                sums = []
                for text in texts:
                    words = LETTERS_AND_DIGITS.findall((text or "").lower())
                    sums.append(bias + sum(map(weight, words)) * LENGTH_SCALE / max(1, len(words)) ** 0.5)
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

        return scores(text)


def _fit(rows: pa.Table, twin_penalty: float, sparsity: float, least_texts: int, steps: int) -> ToxicityModel:
    """Logistic regression with the twin penalty, by Adam steps that shrink every weight towards exactly 0."""
    # A twin stands right behind its text, also where several texts share a key.
    texts = [(is_twin, label, np.frombuffer(names, np.uint32), np.frombuffer(values, np.float32))
             for _, label, *own in sorted(zip(*(column.to_pylist() for column in rows.columns)), key=lambda row: row[:4])
             for is_twin, names, values in ((False, *own[:2]), (True, *own[2:]))
             if names or not is_twin]
    names, counts = np.unique(np.concatenate([own for _, _, own, _ in texts]), return_counts=True)
    names = names[counts >= least_texts]
    features, values = [], []
    for _, _, own_names, own_values in texts:
        _, own, place = np.intersect1d(own_names, names, assume_unique=True, return_indices=True)
        features.append(place.astype(np.int32))
        values.append(own_values[own])
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(part) for part in features])
    features, values = np.concatenate(features), np.concatenate(values)

    labelled = np.array([not is_twin for is_twin, *_ in texts])
    twin = np.flatnonzero(~labelled)
    label = np.array([label for _, label, *_ in texts], float)
    weights, bias = np.zeros(len(names)), 0.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row, values * weights[features], len(texts))
        error = np.where(labelled, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label, 0.0)
        slope = error.sum() / labelled.sum()
        apart = 2 * twin_penalty * (score[twin] - score[twin - 1])
        np.add.at(error, twin, apart)
        np.add.at(error, twin - 1, -apart)
        gradient = np.append(np.bincount(features, values * error[row], len(names)) / labelled.sum(), slope)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        move = rate * mean / (1 - 0.9**step)
        bias -= move[-1]
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - np.minimum(rate[:-1] * sparsity, 0.05), 0)
    used = np.flatnonzero(weights)
    return ToxicityModel(float(bias), dict(zip(names[used].tolist(), weights[used].tolist())))


def _fit_in_task(*settings: float):
    """The model of all training rows, as one row."""
    def fit(rows: pa.Table) -> pa.Table:
        model = _fit(rows, *settings)
        return pa.table({"bias": [model.bias], "features": pa.array([list(model.weights)], pa.list_(pa.int64())),
                         "weights": pa.array([list(model.weights.values())], pa.list_(pa.float64()))})
    return fit


def fit_toxicity(texts: DataFrame, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id",
                 most_texts: int = 4000, twin_penalty: float = 1.0, sparsity: float = 3e-4, least_texts: int = 5,
                 steps: int = 200) -> ToxicityModel:
    """Fit on `most_texts` labelled rows, those with the smallest hash of `key_col`; null labels don't count.

    Rows that share the last key are all used. A null text counts as an empty one. Without any labelled row, the model
    scores every text 0.5.
    """
    key = F.concat(F.hex(F.xxhash64(key_col)), F.lit(":"), F.coalesce(F.col(key_col).cast("string"), F.lit("")))
    labelled = texts.where(F.col(label_col).isNotNull()).select(key.alias("key"))
    last = labelled.orderBy("key").limit(most_texts).agg(F.max("key")).first()[0]
    if last is None:
        return ToxicityModel(0.0, {})
    model = (texts.where(F.col(label_col).isNotNull() & (key <= last))
             .select(key.alias("key"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
             .mapInArrow(_training_rows, "key string, label int, features binary, values binary, "
                                          "twin_features binary, twin_values binary")
             .groupBy().applyInArrow(_fit_in_task(twin_penalty, sparsity, least_texts, steps),
                                     "bias double, features array<long>, weights array<double>").first())
    return ToxicityModel(model.bias, dict(zip(model.features, model.weights)))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id: never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that `labels` marks, without the held-out fifth."""
    marks = labels.where(~held_out()).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(marks, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = fit_on_labels(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
