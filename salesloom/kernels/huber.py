"""Huber linear regression for short monthly time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_STEPS = 10_000
_TOLERANCE = 1e-11


def huber_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `residuals` with their fitted `intercept_shift` and `slope_shift`."""
    for batch in batches:
        series = zip(batch["residuals"].to_pylist(), batch["cutoff"].to_pylist())
        coefs = np.array(
            [huber_line(np.array(y), cutoff) for y, cutoff in series]
        ).reshape(-1, 2)
        fitted = batch.drop_columns("residuals")
        fitted = fitted.append_column("intercept_shift", pa.array(coefs[:, 0]))
        yield fitted.append_column("slope_shift", pa.array(coefs[:, 1]))


def huber_line(y: np.ndarray, cutoff: float) -> np.ndarray:
    """Return the intercept and slope that minimize Huber loss over x = 1, 2, ..., len(y).

    Both are zero if `cutoff` is 0, and NaN if the fit does not converge.

    Iteratively reweighted least squares always reduces the loss, but converges slowly. A Newton
    step reaches the minimum once the inlier set is correct. Each iteration takes the step with the
    lower loss.
    """
    coefs = np.zeros(2)
    if cutoff == 0:
        return coefs
    design = np.column_stack([np.ones(len(y)), np.arange(1, len(y) + 1)])
    target = y / cutoff
    for _ in range(_MAX_STEPS):
        residuals = target - design @ coefs
        neg_grad = design.T @ np.clip(residuals, -1, 1)
        if np.abs(neg_grad).max() <= _TOLERANCE * len(y):
            return coefs * cutoff
        is_inlier = np.abs(residuals) <= 1
        weightings = [is_inlier] if is_inlier.sum() >= 2 else []
        weightings.append(1 / np.maximum(np.abs(residuals), 1))
        steps = [
            np.linalg.solve((design.T * weights) @ design, neg_grad)
            for weights in weightings
        ]
        coefs = (
            coefs
            + steps[
                np.argmin([_huber_loss(residuals - design @ step) for step in steps])
            ]
        )
    return np.full(2, np.nan)


def _huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()
