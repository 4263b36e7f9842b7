"""Tell good documents from bad ones by a quadratic discriminant.

Each class is a normal distribution over transformed statistics of the text.
Class covariances are estimated from few labels and many features at once, so
they are shrunk towards the pooled covariance and a multiple of the identity.
A score is the difference of the log densities, from Mahalanobis distances
under each class's Cholesky factor, as a probability.
"""

from __future__ import annotations

import functools
import math
import operator
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character classes whose shares are features, by Unicode category.
CLASSES = {"Lu": 1, "Lt": 1, "Nd": 2, "Zs": 3, "Zl": 4, "Zp": 4, "Sc": 5, "Sk": 5, "Sm": 5, "So": 5, "Cc": 5, "Co": 5, "Cn": 5, "Po": 6, "Pd": 6, "Ps": 6, "Pe": 6, "Pi": 6, "Pf": 6, "Pc": 6}
SENTENCE_MARKS = ".,"
FEATURES = 13


@functools.cache
def _class_table() -> np.ndarray:
    table = np.array([CLASSES.get(unicodedata.category(chr(c)), 0) for c in range(0x10000)], dtype=np.uint8)
    table[[ord("\n"), ord("\r")]] = 4
    table[ord("\t")] = 3
    table[[ord(c) for c in SENTENCE_MARKS]] = 7
    return table


def text_features(text: str | None) -> list[float]:
    """Statistics of a whole text on scales on which they spread evenly."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shares = np.bincount(_class_table()[np.minimum(codes, 0xFFFF)], minlength=8)[1:8] / max(len(codes), 1)
    words = text.split()
    n = max(len(words), 1)
    distinct = len(set(words))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    return [
        math.log1p(len(codes)),
        *np.log(shares + 0.005).tolist(),
        math.log((distinct + 1) / (n + 1)),
        math.log(repeats + 0.005),
        math.log(sum(map(len, words)) / n + 1),
        math.log(max(map(len, words), default=0) + 1),
        sum(map(str.isupper, words)) / n,
    ]


def features(text: str | Column) -> Column:
    """The features of a text column; null counts as empty."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return measured(text)


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor, log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        low, high = (prior - 0.5 * (log_det + np.square((x - mean) @ inverse.T).sum(axis=1)) for prior, mean, inverse, log_det in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant | None:
    """Learn from all rows of (features, label). The sums of a class and of
    its products are all that reaches the driver. None without both classes.

    ``shrink`` is the weight of the pooled covariance, ``ridge`` that of the
    identity scaled to the mean variance.
    """
    pairs = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
    x = [F.get("features", F.lit(i)) for i in range(FEATURES)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs)).collect()
    if len(sums) < 2:
        return None
    moments = []
    for row in sorted(sums, key=lambda r: r["label"]):
        n, mean = row[1], np.array(row[2 : 2 + FEATURES]) / row[1]
        products = np.zeros((FEATURES, FEATURES))
        for (i, j), v in zip(pairs, row[2 + FEATURES :]):
            products[i, j] = products[j, i] = v / n
        moments.append((n, mean, products - np.outer(mean, mean)))
    total = sum(n for n, _, _ in moments)
    pooled = sum(n * c for n, _, c in moments) / total
    classes = []
    for n, mean, own in moments:
        covariance = (1 - shrink) * own + shrink * pooled
        covariance = (1 - ridge) * covariance + ridge * max(np.trace(pooled) / FEATURES, 1e-6) * np.eye(FEATURES)
        factor = np.linalg.cholesky(covariance)
        classes.append((math.log(n / total), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return Discriminant(tuple(classes))


def score(features: Column, model: Discriminant | None) -> Column:
    """Probability of class 1, from 0 to 1; 0.5 if there is no model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_list()))) if len(rows) else pd.Series(dtype=float)

    return scored(features)
