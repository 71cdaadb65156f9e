"""Compute exact n-gram counts and discounts over a corpus for Kneser-Ney smoothing.

N-grams are bucketed by context. Skew is bounded: however frequent a context is, it contributes at
most one n-gram per vocabulary word. Stored buckets are dictionary-encoded, so each word key is
stored once and referenced by a short code.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from salesloom.llm.buckets import Columns, concat_columns, find_run_starts
from salesloom.llm.gram_keys import (
    START,
    assign_buckets,
    tokenize_with_padding,
    assign_partitions,
    ngrams_ending_at,
)
from salesloom.llm.records import (
    RecordLayout,
    to_binary,
    argsort_buckets,
    from_binary,
    coalesce_batches,
    sort_keys_with_indices,
)
from salesloom.llm.words import row_hashes, slice_by_text_bytes
from salesloom.sources.storage import PartitionedScratchStore

# Weights are fixed-point, in units of 1 / WEIGHT_SCALE nats, so sums are order-independent.
WEIGHT_SCALE = 1 << 20

# Number of partitions counted per shuffle. Each shuffle is cleaned up before the next is written.
_PARTITIONS_PER_SHUFFLE = 4

# A task merges its buffered counts once they outnumber both this limit and its distinct n-grams.
_MAX_WAITING_GRAMS = 500_000


@dataclass(frozen=True)
class NgramLevel:
    """The stored n-grams of one order, with their total count and total occurrences.

    `seen` holds the counts of counts: the number of n-grams with count 0, 1, 2, 3, 4 and 5 or more.
    """

    stored: PartitionedScratchStore
    seen: np.ndarray
    discounts: np.ndarray
    total: int
    tokens: int


def count_ngrams(
    texts: DataFrame,
    order: int,
    num_partitions: int,
    buckets: int,
    fallback_discounts: tuple[float, ...],
    release: Callable[[], None] | None = None,
) -> dict[int, NgramLevel]:
    """Count the `text` column's n-grams up to `order`, using `buckets` buckets per partition.

    Below the highest order, `count` is the continuation count (the number of distinct preceding
    words) and `weight` is the backoff weight. Start tokens only serve as context and have count 0.
    `release` is called after the last read of `texts`.
    """
    levels = {}
    source_df = texts
    extract_ngrams = partial(_extract_highest_order_ngrams, order=order)
    for length in range(order, 0, -1):
        layout = RecordLayout(words=(np.int64, (length,)), **_values(length, order))
        store = PartitionedScratchStore(texts.sparkSession, "gram-counts")
        step = _PARTITIONS_PER_SHUFFLE if length > 1 else num_partitions
        for start in range(0, num_partitions, step):
            partition_mask = np.isin(
                np.arange(num_partitions), range(start, start + step)
            )
            count_by_bucket = partial(
                _count_by_bucket,
                find=extract_ngrams,
                wanted=partition_mask,
                layout=layout,
                buckets=buckets,
            )
            store.add(
                _merge_partial_counts(
                    source_df.mapInArrow(count_by_bucket, layout.schema),
                    layout,
                    buckets,
                )
            )
        if release and length == order:
            release()
        source_df = store.rows()
        *counts_of_counts, total, tokens = source_df.selectExpr(
            *(f"sum(tally[{n}])" for n in range(8))
        ).first()
        discounts = _estimate_discounts(counts_of_counts, fallback_discounts)
        levels[length] = NgramLevel(
            store, np.array(counts_of_counts), discounts, total, tokens
        )
        extract_ngrams = partial(
            _derive_lower_order_ngrams, length=length, order=order, discounts=discounts
        )
    return levels


def read_buckets(
    batches: Iterable[pa.RecordBatch], length: int, order: int
) -> Iterator[Columns]:
    """Decode each stored bucket into `words` (a matrix), `count`, `occurrences` and `weight`.

    N-grams within a bucket are grouped by context.
    """
    layout = RecordLayout(**_values(length, order))
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        words = _dictionary_decode(row, length)
        values = layout.unpack(row)
        weight = np.zeros(len(words), np.int32)
        yield {
            "words": words,
            "count": values["occurrences"],
            "weight": weight,
        } | values


def compute_context_stats(
    grams: Columns, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, total count and backoff factor of each context in a bucket."""
    starts = find_run_starts(row_hashes(grams["words"][:, :-1]))
    total = np.add.reduceat(grams["count"], starts)
    discounted_mass = np.add.reduceat(
        discounts.take(grams["count"], mode="clip"), starts
    )
    return starts, total, discounted_mass / total


def to_log_weight(factor: np.ndarray) -> np.ndarray:
    """Return the natural log of `factor` in fixed-point units of 1 / WEIGHT_SCALE."""
    return np.rint(np.log(factor) * WEIGHT_SCALE).astype(np.int64)


def _values(length: int, order: int) -> dict[str, type]:
    """Return the names and dtypes of the fields summed for each n-gram."""
    lower_order_fields = (
        {"count": np.uint32, "weight": np.int32} if length < order else {}
    )
    return {"occurrences": np.int64, **lower_order_fields}


def _dictionary_encode(words: np.ndarray) -> dict[str, pa.Array]:
    """Encode words as a vocabulary and codes, byte-shuffled so that similar bytes are adjacent."""
    encoded = pa.array(words.T.ravel()).dictionary_encode()
    codes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4)
    return {
        "vocabulary": to_binary(encoded.dictionary.to_numpy()),
        "codes": to_binary(codes.T),
    }


def _dictionary_decode(row: pa.RecordBatch, length: int) -> np.ndarray:
    codes = np.column_stack(from_binary(row["codes"], np.uint8).reshape(4, -1)).view(
        np.int32
    )
    return from_binary(row["vocabulary"], np.int64).take(
        np.column_stack(codes.reshape(length, -1))
    )


def _estimate_discounts(
    n: list[int], fallback_discounts: tuple[float, ...]
) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from one order's counts of counts, `n`."""
    discounts = fallback_discounts
    if all(n[1:5]):
        ratio = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
        discounts = estimates if min(estimates) > 1e-6 else discounts
    return np.round([0, *discounts], 9)


def _extract_highest_order_ngrams(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray, order: int
) -> Iterator[Columns]:
    """Yield the highest-order n-grams in the partitions selected by the `wanted` mask."""
    for batch in slice_by_text_bytes(batches):
        tokens, _ = tokenize_with_padding(batch["text"], order)
        windows = sliding_window_view(tokens, order)
        mask = wanted[assign_partitions(windows, len(wanted))] & (
            windows[:, -1] != START
        )
        ends = np.flatnonzero(mask) + order - 1
        yield {
            "words": ngrams_ending_at(tokens, ends, order),
            "occurrences": np.ones_like(ends),
        }


def _derive_lower_order_ngrams(
    batches: Iterable[pa.RecordBatch],
    wanted: np.ndarray,
    length: int,
    order: int,
    discounts: np.ndarray,
) -> Iterator[Columns]:
    """Yield the n-grams' suffix counts and context backoff weights for the `wanted` partitions."""
    for grams in read_buckets(batches, length, order):
        words = grams["words"]
        occurrences = grams["occurrences"]
        indices = np.flatnonzero(
            wanted[assign_partitions(words[:, 1:], len(wanted))] & (grams["count"] > 0)
        )
        yield {
            "words": words.take(indices, 0)[:, 1:],
            "occurrences": occurrences[indices],
            "count": np.ones_like(indices),
            "weight": np.zeros_like(indices),
        }
        indices = np.flatnonzero(wanted[assign_partitions(words[:, :-1], len(wanted))])
        selected_grams = {
            "words": words.take(indices, 0),
            "count": grams["count"][indices],
        }
        starts, _, backoff = compute_context_stats(selected_grams, discounts)
        contexts = selected_grams["words"].take(starts, 0)[:, :-1]
        is_start_token = contexts[:, -1] == START
        yield {
            "words": contexts,
            "occurrences": np.add.reduceat(occurrences[indices], starts)
            * is_start_token,
            "count": np.zeros_like(starts),
            "weight": to_log_weight(backoff),
        }


def _count_by_bucket(
    batches: Iterable[pa.RecordBatch],
    find: Callable[..., Iterator[Columns]],
    wanted: np.ndarray,
    layout: RecordLayout,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the n-grams produced by `find` and bucket them by context.

    Unigrams have no context, so they are bucketed by the word itself.
    """
    for grams in map(_sum_by_ngram, coalesce_batches(find(batches, wanted))):
        words = grams["words"]
        bucket = assign_buckets(
            row_hashes(words[:, : max(words.shape[1] - 1, 1)]), buckets
        )
        yield layout.pack(
            assign_partitions(words, len(wanted)) * buckets + bucket, grams
        )


def _merge_partial_counts(
    partial_counts: DataFrame, layout: RecordLayout, buckets: int
) -> DataFrame:
    """Merge partial counts into one row per bucket.

    `part` is the bucket's partition, and `tally` is its contribution to the `NgramLevel` statistics.
    """
    value_dtypes = {
        name: dtype for name, dtype in layout.fields.items() if name != "words"
    }

    def merge_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks, num_buffered = [], 0
        for batch in batches:
            chunks.append(layout.unpack(batch))
            num_buffered += len(chunks[-1]["words"])
            if num_buffered > max(_MAX_WAITING_GRAMS, len(chunks[0]["words"])):
                chunks = [_sum_by_ngram(concat_columns(chunks))]
                num_buffered = 0
        grams, bucket = _sum_by_ngram(concat_columns(chunks)), key[0].as_py()
        sort_indices = _argsort_by_context(grams["words"])
        grams = {name: values.take(sort_indices, 0) for name, values in grams.items()}
        count = grams.get("count", grams["occurrences"])
        counts_of_counts = np.bincount(np.minimum(count, 5), minlength=6)
        stats = np.append(counts_of_counts, [count.sum(), grams["occurrences"].sum()])
        row = {
            "part": [bucket // buckets],
            "tally": [stats],
            **_dictionary_encode(grams["words"]),
        }
        row |= {
            name: to_binary(grams[name].astype(dtype))
            for name, dtype in value_dtypes.items()
        }
        yield pa.record_batch(row)

    binary_fields = ", ".join(
        f"{name} binary" for name in ("vocabulary", "codes", *value_dtypes)
    )
    schema = f"part long, tally array<long>, {binary_fields}"
    return partial_counts.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _argsort_by_context(words: np.ndarray) -> np.ndarray:
    """Return indices that group n-grams by context and roughly cluster contexts by last word."""
    _, sort_indices = sort_keys_with_indices(row_hashes(words[:, :-1]))
    return sort_indices[
        argsort_buckets(row_hashes(words[:, -2:-1]).astype(np.uint16)[sort_indices])
    ]


def _sum_by_ngram(grams: Columns) -> Columns:
    """Group by n-gram and sum the value columns."""
    words = grams["words"]
    hashes, sort_indices = sort_keys_with_indices(row_hashes(words))
    first_indices = sort_indices[find_run_starts(hashes)]
    # Most n-grams occur only once, so start from first occurrences and add only the duplicates.
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    targets = duplicates - np.arange(len(duplicates))
    sources = sort_indices[duplicates + 1]
    sums = {"words": words.take(first_indices, 0)}
    for name in grams.keys() - {"words"}:
        sums[name] = grams[name][first_indices].astype(np.int64, copy=False)
        np.add.at(
            sums[name], targets, grams[name][sources].astype(np.int64, copy=False)
        )
    return sums
