"""A size-bounded Bloom filter that prunes non-matching keys before a join's shuffle.

It has no false negatives but allows some false positives, so the join determines the final result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from salesloom.llm.records import RecordLayout

# Each key sets four bits in one 64-bit cell. The key's low bits select the cell, and the 6-bit
# fields at these offsets select the bits.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)
_KEYS_PER_CELL = 4

# From 512 KB to 64 MB. Exceeding that capacity only increases the false positive rate.
MIN_CELLS = 1 << 16
MAX_CELLS = 1 << 23

_KEY_LAYOUT = RecordLayout(keys=np.int64)

KeyReader = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


def broadcast_filter(
    rows: DataFrame,
    key: str | KeyReader,
    max_cells: int = MAX_CELLS,
    n_keys: int | None = None,
) -> Broadcast:
    """Build a Bloom filter of 64-bit hashes on the cluster and broadcast it.

    `key` is the hash column's name or a function that extracts the hashes. `max_cells` must be a
    power of two and at least MIN_CELLS. The filter is sized for about `n_keys` keys. If `n_keys`
    is omitted, `rows` is counted and therefore read twice.
    """
    target_cells = (
        1
        << ((rows.count() if n_keys is None else n_keys) // _KEYS_PER_CELL).bit_length()
    )
    cells = np.zeros(min(max(target_cells, MIN_CELLS), max_cells), np.int64)
    rows, read_keys = (
        (rows.select(key), _read_first_column) if isinstance(key, str) else (rows, key)
    )
    keys = rows.mapInArrow(
        partial(_partition_by_segment, read=read_keys, cells=len(cells)),
        _KEY_LAYOUT.schema,
    )
    segments = keys.groupBy("bucket").applyInArrow(
        _build_filter_segment, "bucket long, cells binary"
    )
    for segment_index, segment in segments.collect():
        cells.reshape(-1, MIN_CELLS)[segment_index] = np.frombuffer(segment, np.int64)
    return rows.sparkSession.sparkContext.broadcast(cells)


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that may be in the filter."""
    masks = _bit_masks(keys)
    return (cells[keys & (len(cells) - 1)] & masks) == masks


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return reduce(
        or_, (np.int64(1) << ((keys >> offset) & 63) for offset in _HASH_BIT_OFFSETS)
    )


def _read_first_column(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch[0].to_numpy() for batch in batches)


def _partition_by_segment(
    batches: Iterable[pa.RecordBatch], read: KeyReader, cells: int
) -> Iterator[pa.RecordBatch]:
    """Partition the keys by filter segment. Each segment has MIN_CELLS cells."""
    for keys in read(batches):
        yield _KEY_LAYOUT.pack((keys & (cells - 1)) // MIN_CELLS, {"keys": keys})


def _build_filter_segment(rows: pa.Table) -> pa.Table:
    keys = _KEY_LAYOUT.unpack(rows)["keys"]
    cells = np.zeros(MIN_CELLS, np.int64)
    np.bitwise_or.at(cells, keys & (MIN_CELLS - 1), _bit_masks(keys))
    return pa.table({"bucket": rows["bucket"][:1], "cells": [cells.tobytes()]})
