"""Partial matrix-vector products for the weighted Gram matrix X'WX."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def gram_product(
    batch: pa.RecordBatch, ids: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Compute X'WXv for a batch of sparse rows (`terms`, `values`, `weight`).

    `ids` must be sorted, and `vector` must be aligned with it.
    """
    row_idx = batch["terms"].value_parent_indices().to_numpy()
    col_idx = np.searchsorted(ids, batch["terms"].flatten().to_numpy())
    values = batch["values"].flatten().to_numpy()
    fitted = (
        np.bincount(row_idx, values * vector[col_idx], len(batch))
        * batch["weight"].to_numpy()
    )
    return np.bincount(col_idx, values * fitted[row_idx], len(ids))


def partial_products(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, vector: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum `gram_product` over a partition; yield each non-zero `value` and its index (`place`)."""
    total = sum(
        (gram_product(batch, ids, vector) for batch in batches), np.zeros(len(ids))
    )
    indices = np.flatnonzero(total)
    yield pa.record_batch({"place": indices, "value": total[indices]})
