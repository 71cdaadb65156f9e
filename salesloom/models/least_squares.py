"""Multiple linear regression on a small number of features, using the normal equations.

Spark aggregates the rows into one equation per term, and only that small system is solved in NumPy.
MLlib's solver is not used because it picks an arbitrary solution when features are collinear.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the unit-scaled Gram matrix up to this value times the term count are treated as 0.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = (
            F.col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, start=F.lit(self.intercept))


def fit_linear_model(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept in one pass. The input must have no nulls."""
    columns = [*features, target]
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a in features for b in columns
    )
    moments = df.selectExpr(
        f"array({', '.join(f'avg(double({name}))' for name in columns)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)}) AS varies",
        f"array({covariances_sql}) AS covariances",
    ).first()
    means, has_variance, cov_matrix = (
        np.nan_to_num(np.array(field, dtype=float)) for field in moments
    )
    # Zero the covariances of constant columns: they are rounding error that scaling would amplify.
    cov_matrix = cov_matrix.reshape(len(features), -1) * np.outer(
        has_variance[:-1], has_variance
    )
    weights = minimum_norm_solution(cov_matrix[:, :-1], cov_matrix[:, -1])
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())))


def minimum_norm_solution(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of `gram @ x = moments`.

    Rank is determined after scaling to a unit diagonal, so a 0/1 feature is not mistaken for noise
    next to a feature in the billions. The norm is measured in the original units.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * len(eigenvalues)
    directions = eigenvectors / scale[:, None]
    solution = directions[:, is_nonzero] @ (
        directions[:, is_nonzero].T @ moments / eigenvalues[is_nonzero]
    )
    null_basis, _ = np.linalg.qr(directions[:, ~is_nonzero])
    return solution - null_basis @ (null_basis.T @ solution)
