"""Near-duplicate detection using SimHash and multi-index hashing.

Fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m
segments (Norouzi, Punjani and Fleet, 2012). Fingerprints are therefore bucketed by segment value,
with one table per segment. Each non-empty bucket probes a small Hamming ball around its value, and
the resulting candidates are verified on all 64 bits.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles that are
compared in separate tasks, and each task emits only a spanning forest of its matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from salesloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    with_document_keys,
    materialize_in_small_batches,
    exclude_documents,
    deduplicate_documents,
)
from salesloom.llm.hot_groups import join_salted
from salesloom.llm.words import (
    lengths_to_offsets,
    slice_by_cost,
    expand_runs,
    slice_by_text_bytes,
)
from salesloom.operators.joins import join_materialised
from salesloom.sources.storage import materialize

# Average number of fingerprints per tile, and number of pairs a task holds in memory at once.
TILE_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest ID in the connected component. `segments` affects only
    performance; each segment should have at least log2(number of documents) bits.

    Null or blank text has fingerprint zero and is matched like any other. Text is never truncated.
    Duplicate rows get identical results. Rows with a null ID are matched but cannot label a
    component, so one made up entirely of such rows has a null `component_id`. Empty input produces
    empty output.
    """
    fingerprinted = materialize_in_small_batches(
        fingerprints(documents, shingle_words, seed), "fingerprints"
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        _build_edges(distinct_fingerprints, max_distance, segments)
    )
    fingerprint_roots = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    fingerprint_roots = materialize(fingerprint_roots, "rooted-fingerprints")
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_fingerprints = join_salted(
        fingerprint_roots, component_ids, ["root"], ["fingerprint"]
    )
    labeled_documents = join_salted(
        fingerprinted,
        labeled_fingerprints.drop("root", "first_id"),
        ["fingerprint"],
        DOCUMENT_KEY_COLUMNS,
    )
    return labeled_documents.select(
        *DOCUMENT_KEY_COLUMNS, "fingerprint", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, choosing the smallest ID."""
    groups = materialize(near_duplicate_groups(documents, **options), "near-duplicates")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    canonical_rows = groups.filter(is_canonical)
    # If different texts share a non-null ID, break the tie by keeping the smallest text hash.
    min_hashes = canonical_rows.groupBy("doc_id").agg(F.min("text_hash").alias("least"))
    id_duplicates = canonical_rows.join(min_hashes, "doc_id").filter(
        "text_hash > least"
    )
    keys_to_drop = (
        groups.filter(~is_canonical)
        .select(*DOCUMENT_KEY_COLUMNS)
        .unionByName(id_duplicates.select(*DOCUMENT_KEY_COLUMNS))
    )
    return deduplicate_documents(
        exclude_documents(documents, keys_to_drop), canonical_rows
    )


def fingerprints(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the SimHash `fingerprint` as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_by_text_bytes(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _compute_fingerprint(text, shingle_words, seed) for text in texts
            )
            values = pa.array(np.frombuffer(fingerprint_bytes, np.int64))
            yield chunk.select(DOCUMENT_KEY_COLUMNS).append_column(
                "fingerprint", values
            )

    return with_document_keys(documents).mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_edges(
    distinct_fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Build edges that yield the same connected components as all pairs within `max_distance`."""
    if segments < 2 or 64 % segments:
        raise ValueError(f"64 bits cannot be cut into {segments} equal segments.")
    width = 64 // segments
    tile_counts, tiles = _build_segment_tables(distinct_fingerprints, segments, width)
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for radius in range(max_distance // segments + 1)
        for flipped_bits in combinations(range(width), radius)
    ]
    probes = (
        tiles.select("bucket", "tile", F.size("members").alias("size"))
        .withColumn("flips", F.explode(F.lit(np.array(flip_masks, np.int64))))
        .withColumn("other_bucket", F.expr("bucket ^ flips"))
        .filter("other_bucket <= bucket")
    )
    # Generate each tile pair once, from the greater (bucket, tile). Skip singleton self-pairs.
    tile_pairs = (
        probes.join(
            tile_counts.withColumnRenamed("bucket", "other_bucket"), "other_bucket"
        )
        .withColumn("other_tile", F.explode(F.expr("sequence(0, tiles - 1)")))
        .filter(
            "other_bucket < bucket OR other_tile < tile OR (other_tile = tile AND size > 1)"
        )
        .join(tiles, ["bucket", "tile"])
        .join(
            tiles.toDF("other_bucket", "other_tile", "others"),
            ["other_bucket", "other_tile"],
        )
    )
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    return tile_pairs.select("members", "others").mapInArrow(verify_pairs, EDGE_SCHEMA)


def _build_segment_tables(
    distinct_fingerprints: DataFrame, segments: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tile count per (segment, value) bucket and the fingerprints in each tile."""
    bucket_exprs = ", ".join(
        f"{segment << width}L | (shiftright(fingerprint, {segment * width}) & {(1 << width) - 1}L)"
        for segment in range(segments)
    )
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    tile_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    tile_counts = materialize(tile_counts, "bucket-directory")
    entries_with_counts = join_materialised(
        entries, tile_counts.filter("tiles > 1"), ["bucket"], "left"
    )
    tile_id = F.expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1))").alias("tile")
    tiles = entries_with_counts.groupBy("bucket", tile_id).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return tile_counts, materialize(tiles, "bucket-tiles")


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def get_tile_sizes(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        ]

    for batch in batches:
        for chunk in slice_by_cost(
            batch, np.multiply(*get_tile_sizes(batch)), _PAIR_BATCH_SIZE
        ):
            left_sizes, right_sizes = get_tile_sizes(chunk)
            tile_pair_idx, pair_offset = expand_runs(left_sizes * right_sizes)
            left_idx, right_idx = np.divmod(pair_offset, right_sizes[tile_pair_idx])
            left = (
                chunk["members"]
                .flatten()
                .to_numpy()[lengths_to_offsets(left_sizes)[tile_pair_idx] + left_idx]
            )
            right = (
                chunk["others"]
                .flatten()
                .to_numpy()[lengths_to_offsets(right_sizes)[tile_pair_idx] + right_idx]
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield to_star_edges(left[is_match], right[is_match])
