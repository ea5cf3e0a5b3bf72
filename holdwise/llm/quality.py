"""Telling well-written text from junk with a regularised quadratic discriminant.

A text is described by a few statistics of its characters, words and lines,
transformed to be roughly normal.  Each class gets a mean and a covariance,
drawn towards the covariance of both classes together; the score compares the
log-densities of the two normal distributions, from their Mahalanobis
distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.store import documents, saved
from holdwise.llm.utf8 import LOWER, Stretches, parts, runs, utf8, words
from holdwise.sources.tables import table_path

_CODES = np.arange(256)
_CLASSES = {
    "letter": (_CODES >= 65) & (_CODES <= 90) | (_CODES >= 97) & (_CODES <= 122) | (_CODES >= 128),
    "capital": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, list(b".,;:?'\"-()")),
    "symbol": (_CODES > 32) & (_CODES < 127) & ~np.isin(_CODES, list(b".,;:?'\"-()")) & ~((_CODES >= 48) & (_CODES <= 57))
              & ~((_CODES >= 65) & (_CODES <= 90)) & ~((_CODES >= 97) & (_CODES <= 122)),
}
#: Words, word length, shares of capitals, digits, stops and symbols, repeated words, words like the one before, lines, repeated lines.
N_FEATURES = 10


def _distinct(keys: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys of each of ``n`` texts."""
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return np.bincount(of[new], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """Statistics (texts x ``N_FEATURES``) of whole texts; a null text is empty."""
    found = [np.empty((0, N_FEATURES))]
    for part in parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        data, bounds = utf8(part["text"])
        n = len(part)
        share = {}
        for name, members in _CLASSES.items():
            upto = np.concatenate([[0], np.cumsum(members[data])])
            share[name] = upto[bounds[1:]] - upto[bounds[:-1]]
        size = np.maximum(np.diff(bounds), 1)
        word, of = words(LOWER[data], bounds)
        count = np.bincount(of, minlength=n)
        same = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
        start, end = runs(data != 10, bounds)
        line_of = np.searchsorted(bounds, start, "right") - 1
        lines = np.bincount(line_of, minlength=n)
        ratio = lambda a, b: a / np.maximum(b, 1)
        rare = lambda x: np.log(x + 0.01)
        found.append(np.stack([
            np.log1p(count), np.log1p(ratio(size, count)), rare(ratio(share["capital"], share["letter"])), rare(share["digit"] / size),
            rare(share["stop"] / size), rare(share["symbol"] / size),
            # Long texts repeat more of their words: compare with the square root of their number.
            ratio(_distinct(word, of, n), count) + 0.05 * np.log1p(count), rare(ratio(np.bincount(of[1:][same], minlength=n), count)),
            np.log1p(ratio(lines * 100, count)), rare(1 - ratio(_distinct(Stretches(data).hash(start, end), line_of, n), lines)),
        ], axis=1))
    return np.concatenate(found)


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log-weight."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [o - 0.5 * (((features - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Fit on ``labelled (features, label)``: sums over all rows, in one aggregation.

    A class with fewer than two rows takes the mean and covariance of all rows,
    so that scores are then the classes' shares.
    """
    x = [F.col("features")[i] for i in range(N_FEATURES)]
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i + 1)]
    rows = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(a) for a in x]).alias("sums"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    n, sums, products = np.zeros(2), np.zeros((2, N_FEATURES)), np.zeros((2, N_FEATURES, N_FEATURES))
    for r in rows:
        n[r.label], sums[r.label] = r.n, r.sums
        for (i, j), value in zip(pairs, r.products):
            products[r.label, i, j] = products[r.label, j, i] = value

    def moments(n: float, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums / max(n, 1)
        return mean, products / max(n, 1) - np.outer(mean, mean)

    everything = moments(n.sum(), sums.sum(axis=0), products.sum(axis=0))
    spread = np.diag(np.diag(everything[1])) + 1e-4 * np.eye(N_FEATURES)
    means, factors, offsets = [], [], []
    for label in (0, 1):
        mean, covariance = moments(n[label], sums[label], products[label]) if n[label] > 1 else everything
        root = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread)
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log((n[label] + 1) / (n.sum() + 2)) - np.log(np.diag(root)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def features_of(text: Column | str) -> Column:
    def features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(text_features(texts).ravel()), N_FEATURES).cast(pa.list_(pa.float64()))

    return F.arrow_udf(features, "array<double>")(text)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score of each whole text, 0 to 1; an empty or null one is scored too."""
    return F.arrow_udf(lambda texts: pa.array(model.score(text_features(texts))), "double")(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on the documents of ``docs`` that ``labels`` marks; rows without a mark or an id are not used."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    described = saved(docs.select(F.col(id_col).alias("id"), features_of(text_col).alias("features")), "features")
    return fit_quality(described.join(marks, "id"))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels`` but for a fifth of the ids, by CRC-32, that is held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
