"""Per-group linear models fitted from sufficient statistics aggregated in Spark.

A least-squares fit needs only the Gram matrix of its columns. Its entries are partially
aggregated before the shuffle, so a group of any size reduces to one small row, and those rows
are solved in vectorised batches.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from numpy.linalg import diagonal
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf

from galeworks.functions import ColumnLike, as_column
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CONSTANT_TOLERANCE = 1e-12


def gram_sums(columns: Sequence[str]) -> Column:
    """Aggregate the upper triangle of ``Z'Z``, where ``Z`` is a column of ones followed by ``columns``.

    The solvers below treat the last column as the target.
    """
    pairs = combinations_with_replacement(["1D", *columns], 2)
    return expr(f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)})")


def expanding_gram_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, sums_col: str, num_columns: int
) -> DataFrame:
    """Replace each segment's ``sums_col`` with the cumulative sums of its key's earlier segments.

    This computes every expanding training window in one pass over the rows. A key's first
    segment has no training data and is dropped.
    """
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_col} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    indices = range((num_columns + 1) * (num_columns + 2) // 2)
    cumulative_sums = ", ".join(
        f"sum({sums_col}[{i}]) OVER ({window_spec})" for i in indices
    )
    return df.withColumn(sums_col, expr(f"array({cumulative_sums})")).where(
        f"{sums_col}[0] > 0"
    )


def to_gram_matrix(sums: ArrayLike) -> np.ndarray:
    """Expand the upper triangle from ``gram_sums`` into a symmetric matrix. Supports batched input."""
    sums = np.asarray(sums, float)
    size = int(np.sqrt(2 * sums.shape[-1]))
    rows, columns = np.triu_indices(size)
    matrix = np.zeros((*sums.shape[:-1], size, size))
    matrix[..., rows, columns] = matrix[..., columns, rows] = sums
    return matrix


def _outer(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first[..., :, None] * second[..., None, :]


def solve_ridge(gram: np.ndarray, alpha: ArrayLike) -> np.ndarray:
    """Return the intercept and weights minimising squared error plus ``alpha`` times squared weights.

    The intercept isn't penalised, and a constant feature gets a weight of exactly 0.
    """
    column_sums = gram[..., 0, 1:]
    means = column_sums / gram[..., 0, :1]
    centred = gram[..., 1:, 1:] - _outer(column_sums, means)
    has_variance = diagonal(centred) > CONSTANT_TOLERANCE * diagonal(gram)[..., 1:]
    centred *= _outer(has_variance, has_variance)
    lhs = centred[..., :-1, :-1] + np.multiply.outer(alpha, np.eye(means.shape[-1] - 1))
    scale = np.sqrt(diagonal(lhs))
    rhs = (centred[..., :-1, -1] / scale)[..., None]
    weights = np.linalg.solve(lhs / _outer(scale, scale), rhs)[..., 0] / scale
    intercept = means[..., -1] - np.vecdot(weights, means[..., :-1])
    return np.concatenate([intercept[..., None], weights], axis=-1) + 0.0


def solve_non_negative(gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares without an intercept; return the MSE followed by the weights.

    The optimum is the unconstrained fit on some subset of the columns, so all subsets are tried.
    This is only intended for a few columns, and stays exact when they are nearly collinear.
    """
    xtx = gram[..., 1:-1, 1:-1]
    xty = gram[..., 1:-1, -1:]
    num_features = xtx.shape[-1]
    yty = gram[..., -1:, -1:]
    best_weights, best_sse = np.zeros(xty.shape), yty
    for size in range(1, num_features + 1):
        for subset in map(list, combinations(range(num_features), size)):
            weights = np.zeros(xty.shape)
            subset_xtx = xtx[..., subset, :][..., subset]
            weights[..., subset, :] = np.linalg.pinv(subset_xtx) @ xty[..., subset, :]
            sse = yty - 2 * weights.mT @ xty + weights.mT @ xtx @ weights
            is_better = (weights.min(axis=-2, keepdims=True) >= 0) & (sse < best_sse)
            best_weights = np.where(is_better, weights, best_weights)
            best_sse = np.where(is_better, sse, best_sse)
    return np.concatenate(
        [best_sse.clip(0) / gram[..., :1, :1], best_weights], axis=-2
    )[..., 0]


def ridge_coefficients(sums: ColumnLike, alpha: ColumnLike) -> Column:
    """Apply ``solve_ridge`` to each row, returning an array of the intercept and the weights."""

    @pandas_udf("array<double>")
    def solve(sums_batch: pd.Series, alphas: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                solve_ridge(to_gram_matrix(sums_batch.tolist()), alphas.to_numpy(float))
            )
        )

    return solve(as_column(sums), as_column(alpha))


def non_negative_blend(sums: ColumnLike) -> Column:
    """Apply ``solve_non_negative`` to each row, returning an array of the MSE and the weights."""

    @pandas_udf("array<double>")
    def solve(sums_batch: pd.Series) -> pd.Series:
        return pd.Series(list(solve_non_negative(to_gram_matrix(sums_batch.tolist()))))

    return solve(as_column(sums))


def linear_prediction(coefficients: str, features: Sequence[str]) -> Column:
    """Return the linear prediction from a ``coefficients`` array whose first element is the intercept."""
    terms = (
        f"{coefficients}[{i}] * {feature}" for i, feature in enumerate(features, 1)
    )
    return expr(f"{coefficients}[0] + {' + '.join(terms)}")
