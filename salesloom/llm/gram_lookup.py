"""Sum the n-gram weights of each text by joining to a model that no task loads in full.

Each block of texts requests each distinct n-gram once, and the weights are returned to that block.
This limits skew: even an n-gram present in every text adds only one join entry per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.buckets import Columns, concat_columns, find_run_starts
from salesloom.llm.gram_keys import (
    WORD_BITS,
    KeyRange,
    assign_buckets,
    ngram_keys,
    tokenize_with_padding,
    indices_in_range,
    ngrams_ending_at,
)
from salesloom.llm.key_filter import might_contain
from salesloom.llm.packed_model import read_weights_in_range
from salesloom.llm.records import (
    RecordLayout,
    to_binary,
    to_byte_planes,
    argsort_buckets,
    from_binary,
    from_byte_planes,
    coalesce_batches,
    sort_keys_with_indices,
)
from salesloom.llm.words import slice_by_text_bytes

_WEIGHT_LAYOUT = RecordLayout(gram=np.int64, weight=np.int32)

_TEXT_COLUMNS = ("text_hash", "n_words", "weight")

# `owners` holds the text index of each occurrence of the `rare_grams`. `firsts` is a bitmap over
# `owners` that marks where each n-gram starts. `stretch` is the key range index; only a block's
# row for the first key range lists its texts.
_REQUEST_SCHEMA = (
    "stretch long, rare_grams array<long>, owners binary, firsts binary, n_texts long, "
    "text_hash binary, n_words binary, weight binary"
)


def build_lookup_requests(
    texts: DataFrame,
    order: int,
    frequent_ngrams: Broadcast,
    bloom_filter: Broadcast,
    key_ranges: Sequence[KeyRange],
    buckets: int,
) -> DataFrame:
    """Build one request row per block of texts and key range. The ranges must be contiguous.

    Weights of `frequent_ngrams` are resolved locally; other n-grams are requested if they pass
    `bloom_filter`. Materialize the result before using it.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_range = key_ranges[0][0], key_ranges[-1][1]
        for block in coalesce_batches(
            _looked_up(batches, order, frequent_ngrams, bloom_filter, full_range)
        ):
            yield from _build_block_requests(block, key_ranges, buckets)

    # A block's rows are consecutive, so the ID of its first row serves as the block ID.
    first_row_id = F.monotonically_increasing_id() - F.col("stretch")
    return texts.mapInArrow(build_requests, _REQUEST_SCHEMA).withColumn(
        "block", first_row_id
    )


def resolve_lookup_requests(
    requests: DataFrame, model: DataFrame, keys: KeyRange, buckets: int
) -> DataFrame:
    """Resolve one key range's materialized requests into per-text `sums`, one row per `block`."""
    weights = model.mapInArrow(
        partial(_bucket_weights, keys=keys, buckets=buckets), _WEIGHT_LAYOUT.schema
    )
    bucketed_requests = requests.select("block", "rare_grams").mapInArrow(
        partial(_bucket_requests, buckets=buckets),
        "bucket long, block long, grams binary",
    )
    responses = (
        bucketed_requests.groupBy("bucket")
        .cogroup(weights.groupBy("bucket"))
        .applyInArrow(_lookup_weights, "bucket long, block long, weights binary")
    )
    return (
        requests.select("block", "owners", "firsts", "n_texts")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(_sum_weights_by_text, "block long, sums binary")
    )


def aggregate_text_weights(requests: DataFrame, found: DataFrame) -> DataFrame:
    """Aggregate resolved requests into `text_hash`, `n_words` and `weight` per distinct text."""
    blocks = requests.where("stretch = 0").select("block", *_TEXT_COLUMNS)
    cogrouped = blocks.groupBy("block").cogroup(found.groupBy("block"))
    # Deduplicate, since a text that appears in several batches is scored once per batch.
    return cogrouped.applyInArrow(
        _add_rare_weights, "text_hash long, n_words long, weight long"
    ).distinct()


def _looked_up(
    batches: Iterable[pa.RecordBatch],
    order: int,
    frequent_ngrams: Broadcast,
    bloom_filter: Broadcast,
    keys: KeyRange,
) -> Iterator[Columns]:
    """Sum each text's frequent n-gram weights and list its rare n-grams that pass the filter."""
    frequent_keys, frequent_weights = _build_hash_table(*frequent_ngrams.value, keys)
    for batch in slice_by_text_bytes(batches):
        hashes, unique_indices = np.unique(
            batch["text_hash"].to_numpy(), return_index=True
        )
        tokens, offsets = tokenize_with_padding(
            batch["text"].take(unique_indices), order
        )
        grams, text_indices = _ngrams_in_range(tokens, offsets, order, keys).values()
        slots = grams & (len(frequent_keys) - 1)
        is_frequent = frequent_keys[slots] == grams
        hits = np.flatnonzero(is_frequent)
        misses = np.flatnonzero(~is_frequent)
        totals = np.zeros(len(hashes), np.int64)
        np.add.at(
            totals, text_indices[hits], frequent_weights[slots[hits]].astype(np.int64)
        )
        misses = misses[might_contain(bloom_filter.value, grams[misses])]
        yield {
            "text_hash": hashes,
            "n_words": np.diff(offsets) - order,
            "weight": totals,
            "n_rare": np.bincount(text_indices[misses], minlength=len(hashes)),
            "rare_grams": grams[misses[argsort_buckets(text_indices[misses])]],
        }


def _build_hash_table(
    grams: np.ndarray, weights: np.ndarray, keys: KeyRange
) -> tuple[np.ndarray, np.ndarray]:
    """Build a hash table of the n-grams and weights in a key range, indexed by the low key bits.

    On a collision the first n-gram is kept. The others are looked up in the model as rare n-grams.
    """
    in_range = indices_in_range(grams, keys)
    size = 4 << len(in_range).bit_length()
    slots, first_indices = np.unique(grams[in_range] & (size - 1), return_index=True)
    # An empty slot holds a sentinel key that maps to a different slot, so it can never match.
    table_keys = np.arange(size) ^ 1
    table_weights = np.zeros(size, np.int32)
    table_keys[slots], table_weights[slots] = (
        grams[in_range[first_indices]],
        weights[in_range[first_indices]],
    )
    return table_keys, table_weights


def _ngrams_in_range(
    tokens: np.ndarray, offsets: np.ndarray, order: int, keys: KeyRange
) -> Columns:
    """Return the n-grams in a key range with their text indices.

    N-grams are only generated around words that can produce a key in the range.
    """
    candidates = indices_in_range(tokens, (keys[0] & WORD_BITS, keys[1] | ~WORD_BITS))
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(candidates, offsets))
    )
    first_word = offsets[text_indices] + order - 1
    text_end = offsets[text_indices + 1]
    chunks = []
    for length in range(1, order + 1):
        ends = candidates + (length > 1)
        # Start tokens are not predicted, but they are the context of the first word.
        in_bounds = np.flatnonzero(
            (ends >= first_word - (length < order)) & (ends < text_end)
        )
        grams = ngram_keys(ngrams_ending_at(tokens, ends[in_bounds], length))
        in_range = indices_in_range(grams, keys)
        chunks.append(
            {"gram": grams[in_range], "owner": text_indices[in_bounds[in_range]]}
        )
    return concat_columns(chunks)


def _build_block_requests(
    block: Columns, key_ranges: Sequence[KeyRange], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's request for each key range. The first holds the frequent n-gram weights."""
    (grams, sort_indices), n_texts = sort_keys_with_indices(block["rare_grams"]), len(
        block["text_hash"]
    )
    text_indices = np.arange(n_texts, dtype=np.min_scalar_type(n_texts)).repeat(
        block["n_rare"]
    )[sort_indices]
    for range_index, (low, high) in enumerate(key_ranges):
        start = np.searchsorted(grams, low)
        stop = np.searchsorted(grams, high, "right")
        indices = start + argsort_buckets(assign_buckets(grams[start:stop], buckets))
        run_starts = find_run_starts(grams[indices])
        is_run_start = np.zeros(len(indices), np.bool_)
        is_run_start[run_starts] = True
        n_included_texts = 0 if range_index else n_texts
        yield pa.record_batch(
            {
                "stretch": [range_index],
                "rare_grams": pa.ListArray.from_arrays(
                    [0, len(run_starts)], grams[indices[run_starts]]
                ),
                "owners": to_byte_planes(text_indices[indices]),
                "firsts": to_binary(np.packbits(is_run_start)),
                "n_texts": [n_texts],
                **{
                    name: to_binary(block[name][:n_included_texts])
                    for name in _TEXT_COLUMNS
                },
            }
        )


def _bucket_weights(
    batches: Iterable[pa.RecordBatch], keys: KeyRange, buckets: int
) -> Iterator[pa.RecordBatch]:
    for weights in coalesce_batches(read_weights_in_range(batches, keys)):
        yield _WEIGHT_LAYOUT.pack(assign_buckets(weights["gram"], buckets), weights)


def _bucket_requests(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, rare_grams in zip(batch["block"].to_numpy(), batch["rare_grams"]):
            grams = rare_grams.values.to_numpy()
            bucket_ids = assign_buckets(grams, buckets)
            run_starts = find_run_starts(bucket_ids)
            key_columns = {
                "bucket": bucket_ids[run_starts],
                "block": np.full(len(run_starts), block_id),
            }
            yield pa.record_batch(key_columns | {"grams": to_binary(grams, run_starts)})


def _lookup_weights(requests: pa.Table, weights: pa.Table) -> pa.Table:
    """Look up the weights requested from one bucket. N-grams missing from the model get 0."""
    model = _WEIGHT_LAYOUT.unpack(weights)
    grams = from_binary(requests["grams"], np.int64)
    gram_weights = np.append(model["weight"], np.int32(0))[
        pd.Index(model["gram"]).get_indexer(grams)
    ]
    sizes = pc.binary_length(requests["grams"]).to_numpy() // grams.itemsize
    responses = to_binary(gram_weights, np.cumsum(sizes) - sizes)
    return requests.select(["bucket", "block"]).append_column("weights", responses)


def _sum_weights_by_text(request: pa.Table, responses: pa.Table) -> pa.Table:
    """Sum the weights returned for a block, grouped by the text that requested them."""
    sums = np.zeros(request["n_texts"][0].as_py(), np.int64)
    text_indices = from_byte_planes(request["owners"], np.min_scalar_type(len(sums)))
    is_run_start = np.unpackbits(
        from_binary(request["firsts"], np.uint8), count=len(text_indices)
    )
    weights = from_binary(responses.sort_by("bucket")["weights"], np.int32).astype(
        np.int64
    )
    np.add.at(sums, text_indices, weights[np.cumsum(is_run_start, dtype=np.int64) - 1])
    return request.select(["block"]).append_column("sums", to_binary(sums))


def _add_rare_weights(block: pa.Table, found: pa.Table) -> pa.Table:
    texts = {name: from_binary(block[name], np.int64) for name in _TEXT_COLUMNS}
    rare_weights = (
        from_binary(found["sums"], np.int64).reshape(len(found), -1).sum(axis=0)
    )
    return pa.table(texts | {"weight": texts["weight"] + rare_weights})
