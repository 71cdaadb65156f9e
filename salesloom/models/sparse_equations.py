"""Conjugate gradient solver for normal equations with any number of terms.

The matrix X'WX is never materialized. The sparse design rows stay in a table, and each iteration
uses them for a matrix-vector product. The solver only holds vectors with one element per term.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.errors import SalesloomError
from salesloom.kernels.gram import gram_product, partial_products

# Up to this many total entries, collect the rows to the driver to avoid a scan on every iteration.
MAX_FETCHED_ENTRIES = 500_000

# Extra iterations allowed per solve beyond two per term, which suffice in exact arithmetic.
_SPARE_STEPS = 1000

# Tolerances for residual convergence and for treating a null-space component as noise.
_RESIDUAL_TOLERANCE = 1e-13
_NULL_SPACE_TOLERANCE = 1e-9

LinearOperator = Callable[[np.ndarray], np.ndarray]


class SparseNormalEquations:
    """Matrix-free X'WX, backed by stored rows of `terms` (IDs), their `values` and a `weight`.

    `ids` lists all term IDs in ascending order. `diagonal` is the scale of each diagonal element.
    """

    def __init__(self, rows: DataFrame, ids: np.ndarray, diagonal: np.ndarray):
        self._rows = rows.select("terms", "values", "weight")
        self._ids = ids
        self._sizes = np.where(diagonal > 0, diagonal, 1.0)
        (entry_count,) = self._rows.agg(F.zeroifnull(F.sum(F.size("terms")))).first()
        fits_on_driver = entry_count <= MAX_FETCHED_ENTRIES
        self._fetched = (
            self._rows.toArrow().combine_chunks().to_batches()
            if fits_on_driver
            else None
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply X'WX by `vector`."""
        product = np.zeros(len(self._ids))
        if self._fetched is not None:
            return sum(
                (gram_product(batch, self._ids, vector) for batch in self._fetched),
                product,
            )
        multiply_batches = partial(partial_products, ids=self._ids, vector=vector)
        partial_products_df = self._rows.mapInArrow(
            multiply_batches, "place bigint, value double"
        )
        sums_table = (
            partial_products_df.groupBy("place")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        product[sums_table["place"].to_numpy()] = sums_table["value"].to_numpy()
        return product

    def solve(self, moments: np.ndarray, target_sum_squares: float) -> np.ndarray:
        """Solve the normal equations, where `moments` is X'Wy and `target_sum_squares` is y'Wy."""
        limit = _RESIDUAL_TOLERANCE**2 * target_sum_squares
        return _solve_conjugate_gradient(
            self.times, moments, self._scaled, self._sizes, limit
        )

    def shortest(self, solution: np.ndarray, metric: LinearOperator) -> np.ndarray:
        """Return the x that minimises x' metric(x) among those with the same fit as `solution`.

        These solutions differ by a vector in the matrix's null space, so conjugate gradient is run
        on the metric with a preconditioner that projects every step onto that null space.
        """
        gradient = metric(solution)
        limit = _NULL_SPACE_TOLERANCE**2 * (gradient @ self._scaled(gradient))

        def project_onto_null_space(residual: np.ndarray) -> np.ndarray:
            step = self._scaled(residual)
            # The second pass removes the first pass's error, which can far exceed the projection.
            for _ in range(2):
                if (squared_norm := step @ (self._sizes * step)) > limit:
                    step = step - self.solve(self.times(step), squared_norm)
            return step

        return solution - _solve_conjugate_gradient(
            metric, gradient, project_onto_null_space, self._sizes, limit
        )

    def _scaled(self, vector: np.ndarray) -> np.ndarray:
        return vector / self._sizes


def _solve_conjugate_gradient(
    matvec: LinearOperator,
    rhs: np.ndarray,
    precondition: LinearOperator,
    diagonal: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Iterate from zero until the preconditioned residual's weighted squared norm is <= `limit`."""
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual, prev_squared_norm = rhs, 1.0
    for _ in range(2 * len(rhs) + _SPARE_STEPS):
        preconditioned_residual = precondition(residual)
        # Permanently discard the projected-out component (Gould, Hribar and Nocedal, 2001).
        residual = diagonal * preconditioned_residual
        if (squared_norm := residual @ preconditioned_residual) <= limit:
            return solution
        direction = (
            preconditioned_residual + squared_norm / prev_squared_norm * direction
        )
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_squared_norm = squared_norm
    raise SalesloomError("The least-squares fit did not converge.")
