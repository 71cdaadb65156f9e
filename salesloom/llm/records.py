"""Serialize fixed-size records as one binary value per bucket and field, opaque to Spark."""

import gc
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from salesloom.llm.buckets import Columns, concat_columns, find_run_starts

# Tasks partition this many records at a time, so that each bucket's row holds many records.
_TARGET_BATCH_RECORDS = 200_000


class RecordLayout:
    """The schema of a fixed-size record: field names and their NumPy dtypes."""

    def __init__(self, **fields: DTypeLike):
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in fields)])

    def pack(self, bucket_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Serialize records into one row per `bucket`, preserving input order within each."""
        indices = argsort_buckets(bucket_ids)
        starts = find_run_starts(bucket_ids[indices])
        values = {
            name: to_binary(
                columns[name].astype(dtype.base, copy=False).take(indices, 0), starts
            )
            for name, dtype in self.fields.items()
        }
        return pa.record_batch({"bucket": bucket_ids[indices[starts]], **values})

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> Columns:
        """Deserialize all rows into one concatenated array per field."""
        return {
            name: from_binary(rows[name], dtype) for name, dtype in self.fields.items()
        }


def argsort_buckets(bucket_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of bucket ids. NumPy sorts narrow integer types in linear time."""
    return np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )


def sort_keys_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes and return them with their original indices."""
    # Sorting with the index in each key's low bits is much faster than argsort, but approximate.
    index_mask = (1 << len(keys).bit_length()) - 1
    indices = keys & ~index_mask
    indices |= np.arange(len(keys))
    indices.sort()
    indices &= index_mask
    keys = keys[indices]
    if (keys[1:] >= keys[:-1]).all():
        return keys, indices
    exact_order = np.argsort(keys, kind="stable")
    return keys[exact_order], indices[exact_order]


def to_binary(values: np.ndarray, starts: np.ndarray | int = 0) -> pa.BinaryArray:
    """Split `values` at `starts` and serialize each slice as one binary value."""
    offsets = pa.array(np.append(starts, len(values)) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialize a binary column into one concatenated array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def to_byte_planes(values: np.ndarray, starts: np.ndarray | int = 0) -> pa.BinaryArray:
    """Serialize like `to_binary`, but group bytes by byte position for better compression."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.copy()
    bounds = pairwise(np.append(starts, len(values)).tolist())
    return pa.array(
        [planes[:, start:end].tobytes() for start, end in bounds], pa.binary()
    )


def from_byte_planes(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> np.ndarray:
    """Deserialize a column produced by `to_byte_planes` into one concatenated array."""
    width = np.dtype(dtype).itemsize
    rows = [
        np.frombuffer(row.as_buffer(), np.uint8).reshape(width, -1) for row in column
    ]
    planes = np.concatenate([np.empty((width, 0), np.uint8), *rows], axis=1)
    return np.column_stack(planes).view(dtype).ravel()


def coalesce_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Combine small batches into larger ones, never yielding an empty batch."""
    _freeze_gc()
    pending, num_records = [], 0
    for batch in batches:
        pending.append(batch)
        num_records += max(map(len, batch.values()))
        if num_records >= _TARGET_BATCH_RECORDS:
            yield concat_columns(pending)
            pending, num_records = [], 0
    if num_records:
        yield concat_columns(pending)


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so a worker's GC skips pandas and Arrow after each short task."""
    gc.freeze()
