"""Moments of feature vectors, and Mahalanobis distances as column expressions.

Moments are plain sums (rows, sums, sums of products), so any number of rows
is aggregated with partial sums on every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_names(size: int) -> list[str]:
    """Column names of the moments of ``size`` features, in the order of :func:`unpack`."""
    pairs = [f"m{i}_{j}" for i in range(size) for j in range(i + 1)]
    return ["m", *[f"m{i}" for i in range(size)], *pairs]


def moment_sums(features: Sequence[Column]) -> list[Column]:
    """Aggregates that give the moments of the grouped rows."""
    size = len(features)
    products = [features[i] * features[j] for i in range(size) for j in range(i + 1)]
    values = [F.lit(1.0), *features, *products]
    return [F.sum(value).alias(name) for value, name in zip(values, moment_names(size))]


def pack(rows: np.ndarray) -> np.ndarray:
    """The moments of a matrix with one row for each observation."""
    low = np.tril_indices(rows.shape[1])
    return np.concatenate([[len(rows)], rows.sum(axis=0), (rows.T @ rows)[low]])


def unpack(moments: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Number of rows, mean and covariance."""
    n = moments[0]
    mean = moments[1 : size + 1] / n
    low = np.tril_indices(size)
    second = np.zeros((size, size))
    second[low] = moments[size + 1 :] / n
    second = second + second.T - np.diag(np.diag(second))
    return n, mean, second - np.outer(mean, mean)


def squared_distance(features: Sequence[Column], centre: Sequence, whitener: Sequence) -> Column:
    """Squared Mahalanobis distance, given the centre and the inverse Cholesky factor.

    ``whitener`` lists the lower triangle row by row.  Both may hold numbers
    or columns.
    """
    shifted = [feature - value for feature, value in zip(features, centre)]
    total, at = F.lit(0.0), 0
    for i in range(len(shifted)):
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + shifted[j] * whitener[at]
            at += 1
        total = total + row * row
    return total


def whitening(covariance: np.ndarray) -> list[float]:
    """The inverse of the Cholesky factor of ``covariance``, lower triangle row by row."""
    inverse = np.linalg.inv(np.linalg.cholesky(covariance))
    return inverse[np.tril_indices(len(inverse))].tolist()
