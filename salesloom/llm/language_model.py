"""An interpolated modified Kneser-Ney n-gram model, trained and applied using joins.

Smoothing follows Chen and Goodman (1998). Each text is a single word sequence, split on ASCII
whitespace with case and punctuation preserved, and padded with start tokens and an end token.

The model is a table with one `weight` per n-gram, defined so that a text's log probability is the
sum of the weights of its n-grams of all orders; n-grams missing from the table contribute zero.
A weight has two terms: how much more likely the n-gram's last word is than under backoff, and the
backoff penalty when the n-gram is the context of the next word. The empty n-gram, counted once per
word, holds the unknown-word probability. Scoring is therefore one join and one sum, and a text's
n-grams never need to be colocated in one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.buckets import Columns, concat_columns, select_records
from salesloom.llm.corpus import SMALL_BATCH_CONF, with_document_keys
from salesloom.llm.gram_counts import (
    WEIGHT_SCALE,
    NgramLevel,
    compute_context_stats,
    count_ngrams,
    read_buckets,
    to_log_weight,
)
from salesloom.llm.gram_keys import (
    KeyRange,
    assign_buckets,
    ngram_keys,
    partition_key_range,
    assign_partitions,
)
from salesloom.llm.gram_lookup import (
    resolve_lookup_requests,
    build_lookup_requests,
    aggregate_text_weights,
)
from salesloom.llm.key_filter import broadcast_filter
from salesloom.llm.packed_model import (
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    PACKED_SCHEMA,
    RUN_SCHEMA,
    is_packed,
    keys_within,
    pack_model,
    pack_runs,
    unpack_model,
)
from salesloom.llm.records import RecordLayout, coalesce_batches
from salesloom.session import SHUFFLE_CLEANUP_SETTINGS, with_settings
from salesloom.sources.storage import (
    RangePartitionedScratchStore,
    materialize,
    scratch_path,
    temporary_scratch,
    write_binary_parquet,
    write_parquet,
)

# Maximum number of the most frequent n-grams to broadcast, at 16 bytes each.
MAX_REPLICATED_GRAMS = 250_000

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Bytes of training text per n-gram bucket.
_BUCKET_BYTES = 1 << 20

# Weights are computed one partition at a time, so only one partition's shuffle is on disk at once.
# Partitions have up to this many buckets until _MAX_PARTITIONS is reached, after which they grow.
_BUCKETS_PER_PARTITION = 16
_MAX_PARTITIONS = 16

# Fixed regardless of model size, since each shard costs a corpus scan and one row per text.
_SHARDS = 6

# Caps each shard's Bloom filter at 8 MB. Larger shards only get more false positives.
_MAX_FILTER_CELLS = 1 << 20

# N-grams per bucket. A shard with many buckets is joined in up to _MAX_KEY_RANGES rounds.
_BUCKET_GRAMS = 200_000
_BUCKETS_PER_KEY_RANGE = 8
_MAX_KEY_RANGES = 6

_SPARK_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    **SMALL_BATCH_CONF,
    # Partitions are stored as many small files, and each task should read more than two or three.
    "spark.sql.files.openCostInBytes": "256k",
    # Make Parquet delta-encode the sorted keys and bit-pack the weights.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

# Write one row group per request, so each round reads only the requests for its key range.
_REQUEST_WRITE_CONF = {
    "parquet.block.row.count.limit": "1",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Unpacked rows are tiny. With any lower byte limit, Spark checks the batch size after every row.
_ROW_LIMITED_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str((1 << 31) - 1),
}

# N-gram layouts after (weighted) and before (pending) the join on `suffix`. While pending,
# `probability` is only the discounted term, and `backoff` is the probability mass that the context
# reserves for the next lower order.
_ENTRY_FIELDS = {
    "gram": np.int64,
    "occurrences": np.int64,
    "weight": np.int32,
    "probability": np.float64,
}
_WEIGHTED_LAYOUT = RecordLayout(**_ENTRY_FIELDS, order=np.int16)
_PENDING_LAYOUT = RecordLayout(**_ENTRY_FIELDS, suffix=np.int64, backoff=np.float64)

# The store and `release` callback of the innermost `packed_training` context.
_packing_context: ContextVar[
    tuple[RangePartitionedScratchStore, Callable[[], None] | None]
] = ContextVar("packing")


@contextmanager
def packed_training(
    spark: SparkSession, release: Callable[[], None] | None = None
) -> Iterator[RangePartitionedScratchStore]:
    """Yield a new store for the single model trained in this context, which is returned packed.

    A packed model holds the same n-grams in far fewer rows and is much cheaper to apply. `release`
    is called after the last read of the texts, so the caller can free its copy of them.
    """
    store = RangePartitionedScratchStore(spark, "language-model")
    token = _packing_context.set((store, release))
    try:
        yield store
    finally:
        _packing_context.reset(token)


def train_kneser_ney(texts: DataFrame, order: int = 3) -> DataFrame:
    """Train on a `text` column and return `gram` (a hash), `order`, `occurrences` and `weight`.

    The model is a regular table that can be written and read back. Empty input gives an empty
    model. The texts are read several times, and each partition's counts are deleted once its
    weights have been computed.
    """
    if order < 1:
        raise ValueError(f"A model has an order of at least 1, not {order}.")
    spark = texts.sparkSession
    store, release = _packing_context.get((None, None))
    return_packed = store is not None
    store = store or RangePartitionedScratchStore(spark, "language-model")
    with temporary_scratch(spark), with_settings(spark, _SPARK_CONF):
        texts = texts.select(F.col("text").cast("string"))
        (total_bytes,) = texts.selectExpr("sum(zeroifnull(octet_length(text)))").first()
        if total_bytes is None:
            return spark.createDataFrame(
                [], PACKED_SCHEMA if return_packed else MODEL_SCHEMA
            )
        max_partitions = _MAX_PARTITIONS if order > 1 else 1
        n_partitions, buckets = _plan_shuffle_rounds(
            total_bytes // _BUCKET_BYTES + 1, _BUCKETS_PER_PARTITION, max_partitions
        )
        # Counts are smaller than weights and pack more compactly in larger buckets.
        levels = count_ngrams(
            texts, order, n_partitions, -(-buckets // 3), FALLBACK_DISCOUNTS, release
        )
        for part in range(n_partitions):
            store.add(
                _compute_partition_weights(levels, part, n_partitions, buckets),
                *partition_key_range(part, n_partitions),
            )
            for length in range(2, order + 1):
                levels[length].stored.remove(part)
    model = store.rows(PACKED_SCHEMA)
    return model if return_packed else unpack_model(model)


def perplexities(
    documents: DataFrame,
    model: DataFrame,
    shards: int | None = None,
    *,
    release: Callable[[int], None] | None = None,
) -> DataFrame:
    """Return `text_hash`, `n_words` and `perplexity` for each distinct text.

    The end token counts as a word in the perplexity. An empty model gives null perplexities.

    The corpus is scanned once for each of the model's `shards`, so only one shard's n-grams and
    shuffle data are on disk at a time. Tasks look up the most frequent n-grams in a size-bounded
    broadcast. The rest are pruned with a Bloom filter, materialized and joined to the shard.
    The default is six shards regardless of size, but a model that fits in the broadcast is never
    sharded. Neither these optimizations nor packing affect the results.

    After each shard, `release` is called with the key up to which the model will not be read again.
    """
    if shards is not None and shards < 1:
        raise ValueError(f"A model has at least 1 shard, not {shards}.")
    spark = documents.sparkSession
    path = scratch_path(spark, "perplexities")
    with temporary_scratch(spark), with_settings(spark, _SPARK_CONF):
        if not is_packed(model):
            model = _materialize_packed_model(model)
        ngram_count, order = model.selectExpr(
            "zeroifnull(sum(size))", "coalesce(max(order), 1)"
        ).first()
        (unknown_weight,) = _get_empty_ngram(model).agg(F.max("weight")).first()
        shards = (shards or _SHARDS) if ngram_count > MAX_REPLICATED_GRAMS else 1
        shard_buckets = ngram_count // shards // _BUCKET_GRAMS + 1
        n_rounds, buckets = _plan_shuffle_rounds(
            shard_buckets, _BUCKETS_PER_KEY_RANGE, _MAX_KEY_RANGES
        )
        key_ranges = _split_key_space(shards * n_rounds)
        texts = with_document_keys(documents).drop("doc_id")
        frequent_ngrams = _broadcast_frequent_ngrams(model)
        shard_weights = []
        for start in range(0, len(key_ranges), n_rounds):
            shard_ranges = key_ranges[start : start + n_rounds]
            shard_weights.append(
                _compute_shard_weights(
                    texts, model, order, frequent_ngrams, shard_ranges, buckets
                )
            )
            if release:
                release(shard_ranges[-1][1])
        frequent_ngrams.destroy()
        text_weights = (
            reduce(DataFrame.unionByName, shard_weights)
            .groupBy("text_hash", "n_words")
            .agg(F.sum("weight").alias("weight"))
        )
        weight_per_word = F.col("weight") / (F.col("n_words") + 1) + F.lit(
            unknown_weight
        ).cast("long")
        perplexity = F.exp(-weight_per_word / WEIGHT_SCALE).alias("perplexity")
        return write_parquet(
            text_weights.select("text_hash", "n_words", perplexity), path
        )


def unknown_word_perplexity(model: DataFrame) -> float | None:
    """Return the limiting perplexity of fully out-of-vocabulary text, or None for an empty model."""
    return (
        _get_empty_ngram(model).agg(F.exp(-F.max("weight") / WEIGHT_SCALE)).first()[0]
    )


def _get_empty_ngram(model: DataFrame) -> DataFrame:
    return unpack_model(model.where("order = 0"))


def _materialize_packed_model(model: DataFrame) -> DataFrame:
    spark = model.sparkSession
    path = scratch_path(spark, "packed-model")
    with with_settings(spark, _ROW_LIMITED_BATCH_CONF):
        write_binary_parquet(pack_model(model), path)
    return spark.read.schema(PACKED_SCHEMA).parquet(path)


def _plan_shuffle_rounds(
    buckets: int, buckets_per_round: int, max_rounds: int
) -> tuple[int, int]:
    """Return the number of shuffle rounds and the number of buckets in each round."""
    n_rounds = min(-(-buckets // buckets_per_round), max_rounds)
    return n_rounds, -(-buckets // n_rounds)


def _split_key_space(count: int) -> list[KeyRange]:
    """Split the 64-bit key space into `count` disjoint ranges of equal width."""
    boundaries = [(i << 64) // count - (1 << 63) for i in range(count + 1)]
    return [(start, stop - 1) for start, stop in pairwise(boundaries)]


def _compute_shard_weights(
    texts: DataFrame,
    model: DataFrame,
    order: int,
    frequent_ngrams: Broadcast,
    key_ranges: Sequence[KeyRange],
    buckets: int,
) -> DataFrame:
    """Return each distinct text's `n_words` and one model shard's contribution to its `weight`."""
    spark = texts.sparkSession

    def select_overlapping(keys: KeyRange, *columns: str) -> DataFrame:
        rows = model.where((F.col("high") >= keys[0]) & (F.col("low") <= keys[1]))
        return rows.select("size", "steps", *columns)

    path = scratch_path(spark, "weights")
    with temporary_scratch(spark):
        shard_range = key_ranges[0][0], key_ranges[-1][1]
        read_keys = partial(keys_within, keys=shard_range)
        n_keys = len(key_ranges) * buckets * _BUCKET_GRAMS
        bloom_filter = broadcast_filter(
            select_overlapping(shard_range), read_keys, _MAX_FILTER_CELLS, n_keys
        )
        with with_settings(spark, _REQUEST_WRITE_CONF):
            requests = build_lookup_requests(
                texts, order, frequent_ngrams, bloom_filter, key_ranges, buckets
            )
            requests = materialize(requests, "requests")
        bloom_filter.destroy()
        lookup_results = (
            resolve_lookup_requests(
                requests.where(f"stretch = {range_index}"),
                select_overlapping(keys, "weights"),
                keys,
                buckets,
            )
            for range_index, keys in enumerate(key_ranges)
        )
        sums = reduce(
            DataFrame.unionByName, [materialize(df, "found") for df in lookup_results]
        )
        return write_parquet(aggregate_text_weights(requests, sums), path)


def _compute_partition_weights(
    levels: dict[int, NgramLevel], part: int, n_partitions: int, buckets: int
) -> DataFrame:
    """Compute one partition of the model, interpolating each order with the next lower one."""
    order, unigrams = len(levels), levels[1]
    total_discount = unigrams.seen @ unigrams.discounts.take(
        range(len(unigrams.seen)), mode="clip"
    )
    unknown_prob = total_discount / unigrams.total / (unigrams.seen[1:].sum() + 1)
    discounts = unigrams.discounts
    total = unigrams.total

    def pack_entries(entries: Columns, length: int) -> pa.RecordBatch:
        if length == order:
            return pack_runs(entries)
        return _WEIGHTED_LAYOUT.pack(assign_buckets(entries["gram"], buckets), entries)

    def compute_unigram_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams in coalesce_batches(read_buckets(batches, 1, order)):
            # Every partition needs all unigram probabilities, but outputs only its own unigrams.
            in_partition = assign_partitions(grams["words"], n_partitions) == part
            yield pack_entries(
                _build_unigram_entries(
                    grams, in_partition, discounts, total, unknown_prob
                ),
                1,
            )

    def interpolate_order(lower_order: DataFrame, length: int) -> DataFrame:
        def interpolate_bucket(weighted: pa.Table, pending: pa.Table) -> pa.Table:
            entries = _interpolate(
                _WEIGHTED_LAYOUT.unpack(weighted),
                _PENDING_LAYOUT.unpack(pending),
                length,
            )
            return pa.Table.from_batches([pack_entries(entries, length)])

        level = levels[length]
        build_pending = partial(
            _bucket_by_suffix, length=length, order=order, discounts=level.discounts
        )
        counts = level.stored.rows(part)
        higher_order = counts.mapInArrow(
            partial(build_pending, buckets=buckets), _PENDING_LAYOUT.schema
        )
        cogrouped = lower_order.groupBy("bucket").cogroup(
            higher_order.groupBy("bucket")
        )
        return cogrouped.applyInArrow(
            interpolate_bucket,
            _WEIGHTED_LAYOUT.schema if length < order else RUN_SCHEMA,
        )

    rows = unigrams.stored.rows().mapInArrow(
        compute_unigram_weights, _WEIGHTED_LAYOUT.schema if order > 1 else RUN_SCHEMA
    )
    rows = reduce(interpolate_order, range(2, order + 1), rows)
    if part:
        return rows
    empty_ngram = rows.sparkSession.range(1, numPartitions=1).select(
        "id", F.lit(0), F.lit(unigrams.tokens), F.lit(int(to_log_weight(unknown_prob)))
    )
    return rows.union(pack_model(empty_ngram.toDF(*MODEL_COLUMNS)).drop("low", "high"))


def _build_unigram_entries(
    grams: Columns, kept: np.ndarray, discounts: np.ndarray, total: int, unknown: float
) -> Columns:
    """Build unigram entries. Those outside the `kept` mask get order 0 and only a probability."""
    discounted_prob = (
        grams["count"] - discounts.take(grams["count"], mode="clip")
    ) / total
    return {
        "gram": ngram_keys(grams["words"]),
        "occurrences": grams["occurrences"] * kept,
        "weight": (grams["weight"] + to_log_weight(1 + discounted_prob / unknown))
        * kept,
        "probability": discounted_prob + unknown,
        "order": kept.astype(np.int16),
    }


def _bucket_by_suffix(
    batches: Iterable[pa.RecordBatch],
    length: int,
    order: int,
    discounts: np.ndarray,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Bucket stored n-grams by suffix key for the join with the next lower order."""
    for grams in read_buckets(batches, length, order):
        counts, words = grams["count"], grams["words"]
        context_starts, context_totals, backoff = compute_context_stats(
            grams, discounts
        )
        context_sizes = np.diff(context_starts, append=len(counts))
        grams |= {
            "gram": ngram_keys(words),
            "suffix": ngram_keys(words[:, 1:]),
            "probability": (counts - discounts.take(counts, mode="clip"))
            / context_totals.repeat(context_sizes),
            "backoff": backoff.repeat(context_sizes),
        }
        yield _PENDING_LAYOUT.pack(assign_buckets(grams["suffix"], buckets), grams)


def _interpolate(lower_order: Columns, higher_order: Columns, length: int) -> Columns:
    """Join n-grams of the given length to their suffixes and sum the two terms of each weight."""
    suffix_prob = lower_order["probability"][
        pd.Index(lower_order["gram"]).get_indexer(higher_order["suffix"])
    ]
    discounted_prob = higher_order["probability"]
    backoff_prob = higher_order["backoff"] * suffix_prob
    higher_order = higher_order | {
        "weight": higher_order["weight"]
        + to_log_weight(1 + discounted_prob / backoff_prob),
        "probability": discounted_prob + backoff_prob,
        "order": np.full(len(discounted_prob), length, np.int16),
    }
    return concat_columns(
        [
            select_records(lower_order, np.flatnonzero(lower_order["order"])),
            higher_order,
        ]
    )


def _broadcast_frequent_ngrams(model: DataFrame) -> Broadcast:
    """Broadcast the hashes and weights of the most frequent n-grams.

    N-grams with the same frequency are either all included or all excluded.
    """
    histogram = sorted(model.groupBy("occurrences").sum("size").collect(), reverse=True)
    occurrences, ngram_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    cutoff = occurrences[np.cumsum(ngram_counts) > MAX_REPLICATED_GRAMS].max(initial=0)
    frequent_ngrams = unpack_model(model.where(f"occurrences > {cutoff}"))
    table = (
        frequent_ngrams.toArrow()
        .sort_by([("occurrences", "descending")])
        .select(["gram", "weight"])
    )
    return model.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )
