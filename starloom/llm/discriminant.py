"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Both classes are described by the mean and covariance of their documents'
transformed statistics.  Each covariance is shrunk towards its own diagonal
and widened by a small constant, and its Cholesky factor is computed once.  A
document's score compares the two log densities.

The class moments are sums over all labelled rows; only those sums, about
twenty numbers for each class, reach Spark's driver.  Rows whose label is null
are not used.  Null and empty texts have the statistics of no words and are
scored like any other text.  If one class has no rows, every score is the share of the
other class: 0 or 1, and 0.5 without any labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import gaussian
from starloom.llm.text_statistics import quality_features, text_counts
from starloom.operators.materialize import materialize

SHRINKAGE = 0.2
WIDENING = 0.05  # added to each feature's standard deviation, in quadrature


@dataclass(frozen=True)
class ClassDensity:
    """A normal density: log weight (prior and determinant), centre and inverse Cholesky factor."""

    log_weight: float
    centre: list[float]
    whitener: list[float]

    def log_density(self, features: list[Column]) -> Column:
        return self.log_weight - 0.5 * gaussian.squared_distance(features, self.centre, self.whitener)


def fit_class(moments: np.ndarray, size: int, share: float) -> ClassDensity:
    _, centre, covariance = gaussian.unpack(moments, size)
    shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(np.diag(covariance)) + WIDENING**2 * np.eye(size)
    log_weight = math.log(share) - 0.5 * float(np.linalg.slogdet(shrunk)[1])
    return ClassDensity(log_weight, centre.tolist(), gaussian.whitening(shrunk))


def fit(labelled: DataFrame, counts: str, label: str) -> dict[int, ClassDensity]:
    """Densities of the classes 0 and 1 of column ``label``, from the struct column ``counts``."""
    features = quality_features(F.col(counts))
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(*gaussian.moment_sums(features)).collect()
    total = sum(row["m"] for row in rows)
    return {row[label]: fit_class(np.array(row[1:], dtype=float), len(features), row["m"] / total) for row in rows}


def score(densities: dict[int, ClassDensity], counts: Column) -> Column:
    """The probability of class 1."""
    if set(densities) != {0, 1}:
        return F.lit({(): 0.5, (0,): 0.0, (1,): 1.0}[tuple(densities)])
    features = quality_features(counts)
    # Divided by the number of features, which are not independent, so that scores do not all end at 0 or 1.
    evidence = (densities[1].log_density(features) - densities[0].log_density(features)) / len(features)
    return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -evidence))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> dict[int, ClassDensity]:
    """Densities learned from the documents that ``labels`` covers; ``docs`` has ``doc_id`` and ``counts``."""
    return fit(docs.join(labels.select("doc_id", label), "doc_id"), "counts", label)


def with_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("counts", text_counts(F.col("text")))


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float) -> DataFrame:
    """The documents that score at least ``least_score``, with their own columns."""
    counted = materialize(with_counts(docs.select("doc_id", "text")).drop("text"), "text_counts")
    densities = train(counted, labels)
    return docs.where(score(densities, text_counts(F.col("text"))) >= least_score)
