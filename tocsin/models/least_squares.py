"""Least squares from sums of products.

Spark sums the pairwise products of a regression's columns in a single mergeable aggregation,
regardless of row count. Only these few sums per model are sent to Python, where models are solved
in vectorized batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Relative tolerance below which a variance or eigenvalue is treated as numerical noise.
_TOLERANCE = 1e-12


def product_sums(columns: Sequence[str], where: str = "true") -> list[str]:
    """Build sum-of-products SQL aggregates for each pair of ``columns`` (upper triangle only)."""
    return [
        (
            "0D"
            if "0" in (a, b)
            else f"coalesce(sum(double({a}) * {b}) FILTER (WHERE {where}), 0D)"
        )
        for a, b in combinations_with_replacement(columns, 2)
    ]


def gram_matrices(sums: pd.Series) -> np.ndarray:
    """Convert a batch of ``product_sums`` arrays to a stack of symmetric Gram matrices."""
    triangles = np.stack(sums.to_numpy())
    size = isqrt(2 * triangles.shape[1])
    rows, columns = np.triu_indices(size)
    gram = np.empty((len(triangles), size, size))
    gram[:, rows, columns] = gram[:, columns, rows] = triangles
    return gram


@F.pandas_udf(ArrayType(DoubleType()))
def solve_through_origin(sums: pd.Series) -> pd.Series:
    """Return the slopes, given the product sums of ``[*features, target]``."""
    return pd.Series(list(_solve_min_norm(gram_matrices(sums))))


@F.pandas_udf(ArrayType(DoubleType()))
def solve_with_intercept(sums: pd.Series) -> pd.Series:
    """Return ``[intercept, *slopes]``, given the product sums of ``[1, *features, target]``."""
    gram = gram_matrices(sums)
    count, totals = gram[:, 0, 0], gram[:, 0, 1:]
    uncentred = count[:, None, None] * gram[:, 1:, 1:]
    centred = uncentred - totals[:, :, None] * totals[:, None, :]
    has_variance = np.linalg.diagonal(centred) > _TOLERANCE * np.linalg.diagonal(
        uncentred
    )
    slopes = _solve_min_norm(
        centred * has_variance[:, :, None] * has_variance[:, None, :]
    )
    intercept = (totals[:, -1] - np.vecdot(totals[:, :-1], slopes)) / count
    return pd.Series(list(np.column_stack([intercept, slopes])))


def _solve_min_norm(gram: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Rank is determined on unit-scaled features, so a 0/1 flag is not mistaken for noise next to
    counts in the millions. The norm is that of the unscaled slopes.
    """
    xtx, xty = gram[:, :-1, :-1], gram[:, :-1, -1:]
    scale = np.sqrt(np.linalg.diagonal(xtx))[:, :, None]
    scale = np.where(scale > 0, scale, 1.0)
    eigvals, eigvecs = np.linalg.eigh(xtx / scale / scale.mT)
    eigvecs = eigvecs / scale
    is_nonzero = (eigvals > _TOLERANCE)[:, None, :]
    inv_eigvals = np.where(
        is_nonzero, 1 / np.maximum(eigvals, _TOLERANCE)[:, None, :], 0.0
    )
    slopes = (eigvecs * inv_eigvals) @ (eigvecs.mT @ xty)
    null_space = eigvecs / np.linalg.norm(eigvecs, axis=1, keepdims=True) * ~is_nonzero
    return (slopes - null_space @ np.linalg.pinv(null_space) @ slopes)[:, :, 0]
