"""Document quality by regularised quadratic discriminant analysis.

Twelve statistics of a text, transformed to be roughly normal, are modelled by one Gaussian per class.  Each class
covariance is shrunk towards the pooled one, so rare classes stay well conditioned.  The score is the logistic of the
difference of the two log densities, computed from Cholesky factors that are made once when the model is fitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..session import ship_package
from .encoding import per_text

SYMBOLS = b"#*$%&<>|^~_=+{}[]\\/@"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "exclamations", "bars", "commas",
            "repeated_neighbours", "repeated_pairs", "repeated_lines", "words_per_line")


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverted Cholesky factors, log determinants and log priors; classes are 0 and 1."""

    means: tuple[np.ndarray, np.ndarray]
    whitening: tuple[np.ndarray, np.ndarray]
    log_scale: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1 for rows of features."""
        density = [s - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                   for m, w, s in zip(self.means, self.whitening, self.log_scale)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -40, 40)))


def statistics(text: str | None) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``; a null text counts as empty."""
    raw = (text or "").encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)

    def share(chars: bytes) -> float:
        return math.sqrt((len(raw) - len(raw.translate(None, chars))) / size)

    return (math.log1p(len(words)), math.log(size / n), share(CAPITALS), share(DIGITS), share(SYMBOLS), share(b"!"),
            share(b"|"), share(b",.;:"), math.sqrt(sum(map(eq, words, words[1:])) / n),
            math.sqrt(1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)) if len(words) > 1 else 0.0,
            math.sqrt(1 - len(set(lines)) / max(len(lines), 1)) if lines else 0.0, math.log1p(n / max(len(lines), 1)))


def features(text: Column | str) -> Column:
    """The features of a text column as an array."""
    return per_text(statistics, T.ArrayType(T.DoubleType()))(text)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", shrinkage: float = 0.1, ridge: float = 1e-3) -> QualityModel | None:
    """Fit the model to every labelled document.

    Spark sums the features and their products per class, so only two rows reach the driver however many labels
    there are.  Labels other than 0 and 1 are ignored.  Returns None when a class has no document.
    """
    ship_package(docs.sparkSession)
    d = len(FEATURES)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")) \
        .filter(F.col("_label").isin(0, 1))
    rows = docs.select(F.col(id_col).alias("_id"), features(F.col(text_col)).alias("_x")).join(known, "_id")
    sums = [F.sum(F.col("_x")[i]).alias(f"s{i}") for i in range(d)] + \
           [F.sum(F.col("_x")[i] * F.col("_x")[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    found = {r["_label"]: r for r in rows.groupBy("_label").agg(F.count("*").alias("n"), *sums).collect()}
    if len(found) < 2:
        return None
    means, spreads, counts = [], [], []
    for label in (0, 1):
        row, n = found[label], found[label]["n"]
        mean = np.array([row[f"s{i}"] for i in range(d)]) / n
        products = np.array([[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / n
        means.append(mean)
        spreads.append(products - np.outer(mean, mean))
        counts.append(n)
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / sum(counts)
    whitening, scale = [], []
    for label in (0, 1):
        own = d / (d + counts[label])  # few rows: rely more on the pooled covariance
        share = max(shrinkage, own)
        cov = (1 - share) * spreads[label] + share * pooled + ridge * np.eye(d)
        lower = np.linalg.cholesky(cov)
        whitening.append(np.linalg.inv(lower))
        scale.append(math.log(counts[label] / sum(counts)) - float(np.log(np.diag(lower)).sum()))
    return QualityModel(tuple(means), tuple(whitening), tuple(scale))


def score(model: QualityModel | None, text: Column | str) -> Column:
    """Score of each text from 0 to 1, higher when class 1 is likelier; 0.5 for all without a model."""
    if model is None:
        return F.lit(0.5)
    return per_text(lambda x: float(model.score(np.array([statistics(x)]))[0]), T.DoubleType())(text)
