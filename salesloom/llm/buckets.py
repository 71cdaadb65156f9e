"""Pack small records into per-bucket arrays, which Spark shuffles much faster than single rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = dict[str, np.ndarray]


def pack_by_bucket(bucket_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Group records into one row per `bucket`, collecting each column into a flat array."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    arrays = {
        name: pa.ListArray.from_arrays(offsets * values[:1].size, values[order].ravel())
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[starts]], **arrays})


def unpack_columns(packed: pa.Table | pa.RecordBatch, names: Sequence[str]) -> Columns:
    """Flatten each named list column into a NumPy array."""
    return {name: pc.list_flatten(packed[name]).to_numpy() for name in names}


def concat_columns(parts: Sequence[Columns]) -> Columns:
    """Concatenate each column's arrays across all parts."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def select_records(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select records by boolean mask or index array."""
    return {name: values[indexer] for name, values in columns.items()}


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), np.bool_)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)
