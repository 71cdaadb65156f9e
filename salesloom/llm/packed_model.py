"""Packed model format: many n-grams per row, which Spark stores and shuffles as opaque binary.

Each packed row holds `size` n-grams with the same `order` and `occurrences`. Keys are delta-encoded
and lie between `low` and `high`, except for the key of the empty n-gram.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from salesloom.llm.buckets import Columns, find_run_starts, select_records
from salesloom.llm.gram_keys import KeyRange, indices_in_range
from salesloom.llm.records import (
    to_byte_planes,
    argsort_buckets,
    from_byte_planes,
    coalesce_batches,
    sort_keys_with_indices,
)

MODEL_COLUMNS = ("gram", "order", "occurrences", "weight")
MODEL_SCHEMA = "gram long, order int, occurrences long, weight long"
RUN_SCHEMA = "order int, occurrences long, size long, steps binary, weights binary"
PACKED_SCHEMA = f"{RUN_SCHEMA}, low long, high long"


def is_packed(model: DataFrame) -> bool:
    """Return whether the model has packed rows rather than one row per n-gram."""
    return "gram" not in model.columns


def pack_model(model: DataFrame) -> DataFrame:
    """Convert a model with one row per n-gram to the packed format."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {name: batch[name].to_numpy() for name in MODEL_COLUMNS}
            for batch in batches
        )
        for entries in coalesce_batches(chunks):
            runs = pack_runs(entries)
            runs = runs.append_column("low", np.full(len(runs), entries["gram"].min()))
            yield runs.append_column("high", np.full(len(runs), entries["gram"].max()))

    return model.select(*MODEL_COLUMNS).mapInArrow(pack, PACKED_SCHEMA)


def unpack_model(model: DataFrame) -> DataFrame:
    """Return the model with one row per n-gram, unpacking it if necessary."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in batches:
            run_indices = np.arange(len(runs)).repeat(runs["size"].to_numpy())
            run_columns = {
                name: runs[name].take(run_indices) for name in ("order", "occurrences")
            }
            weights = from_byte_planes(runs["weights"], np.int32).astype(np.int64)
            yield pa.record_batch(
                {"gram": _decode_keys(runs), **run_columns, "weight": weights}
            )

    return model.mapInArrow(unpack, MODEL_SCHEMA) if is_packed(model) else model


def pack_runs(entries: Columns) -> pa.RecordBatch:
    """Encode n-grams as RUN_SCHEMA rows, one per distinct (`order`, `occurrences`) pair."""
    order = entries["order"].astype(np.int32)
    occurrences = entries["occurrences"].astype(np.int64)
    run_ids, _ = pd.factorize(
        occurrences * (order.max(initial=0) + 1) + order, sort=True
    )
    _, indices = sort_keys_with_indices(entries["gram"])
    indices = indices[argsort_buckets(run_ids[indices])]
    starts = find_run_starts(run_ids[indices])
    grams = entries["gram"][indices]
    deltas = np.diff(grams, prepend=0)
    deltas[starts] = grams[starts]
    return pa.record_batch(
        {
            "order": order[indices[starts]],
            "occurrences": occurrences[indices[starts]],
            "size": np.diff(starts, append=len(indices)),
            "steps": to_byte_planes(deltas, starts),
            "weights": to_byte_planes(
                entries["weight"].astype(np.int32)[indices], starts
            ),
        }
    )


def keys_within(
    batches: Iterable[pa.RecordBatch], keys: KeyRange
) -> Iterator[np.ndarray]:
    """Decode packed rows and yield the n-gram keys within the given range."""
    for grams in map(_decode_keys, batches):
        yield grams[indices_in_range(grams, keys)]


def read_weights_in_range(
    batches: Iterable[pa.RecordBatch], keys: KeyRange
) -> Iterator[Columns]:
    """Decode packed rows and yield `gram` and `weight` for the keys within the given range."""
    for runs in batches:
        entries = {
            "gram": _decode_keys(runs),
            "weight": from_byte_planes(runs["weights"], np.int32),
        }
        yield select_records(entries, indices_in_range(entries["gram"], keys))


def _decode_keys(runs: pa.RecordBatch) -> np.ndarray:
    deltas = from_byte_planes(runs["steps"], np.int64)
    sizes = runs["size"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    # Deltas restart from zero in each row, so subtract the previous row's last key from the first.
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas)
