"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span matches the window
if it has at least a required number of those shingles at the same offsets. If a window has n
shingles and r are required, every match must contain at least one of any n - r + 1 of them
(Chaudhuri, Ganti and Kaushik, 2006). This *prefix* is built from the shingles that are rarest in
the corpus, and only the prefix is joined. Length and position filters then prune the candidates,
and the rest are verified word by word.

The corpus is never shuffled. It is scanned twice: once to count shingles, once to find candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    with_document_keys,
    materialize_in_small_batches,
)
from salesloom.llm.key_filter import broadcast_filter, might_contain
from salesloom.llm.words import (
    ALPHANUMERIC,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    split_words,
    expand_runs,
    slice_by_text_bytes,
)
from salesloom.operators.joins import join_lookup, join_null_safe, join_materialised
from salesloom.sources.storage import materialize

_CANDIDATE_SCHEMA = (
    "doc_id long, text_hash long, n_words long, "
    "shingle long, position long, context_start long, context array<string>"
)
_CANDIDATE_BATCH_SIZE = 20_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the document key, `n_words`, `n_hit`, `spans` and `item_ids` for each input row.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is any `window_words` consecutive words of an item,
    or the entire item if it is shorter. It matches a document span of the same length that has at
    least `min_containment` of its shingles; 1 requires an exact match. `spans` holds the merged
    matches as zero-based `start` and exclusive `end` word offsets, and `n_hit` is their total
    length. `item_ids` holds the sorted, distinct ids of the matching items.

    In both inputs, null and wordless texts count as zero words. Long texts are never truncated.
    Duplicate documents get identical results, and duplicate items count once. Items with a null id
    produce hits but are omitted from `item_ids`. An empty benchmark produces no hits, and an empty
    corpus produces no rows.
    """
    if not 0 < min_containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "Lengths must be positive, and the containment above 0 and at most 1."
        )
    shingle_words = min(shingle_words, window_words)
    windows = materialize(
        _build_item_windows(benchmark, window_words, shingle_words), "item-windows"
    )
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    corpus = with_document_keys(documents)
    prefixes = materialize_in_small_batches(
        _select_prefix_shingles(windows, corpus, widths, min_containment), "prefixes"
    )
    find_candidates = partial(
        _find_candidates,
        wanted=broadcast_filter(prefixes, "shingle"),
        widths=widths,
        window_words=window_words,
    )
    scan_results = materialize_in_small_batches(
        corpus.mapInArrow(find_candidates, _CANDIDATE_SCHEMA), "candidates"
    )
    hits = materialize(
        _verify_candidates(scan_results.filter("shingle IS NOT NULL"), prefixes), "hits"
    )

    matched_passages = hits.select(*DOCUMENT_KEY_COLUMNS, "passage").distinct()
    matched_items = (
        join_lookup(
            matched_passages,
            windows.select("passage", "item_id").distinct(),
            ["passage"],
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    all_documents = scan_results.filter("shingle IS NULL").select(
        *DOCUMENT_KEY_COLUMNS, "n_words"
    )
    results = join_null_safe(
        all_documents,
        join_null_safe(_merge_hit_spans(hits), matched_items, DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return results.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Split items into sliding windows, each with its `passage` text and ordered `shingles`.

    Rows also carry the `item_id`, and the window `length` and shingle `width` in words.
    """

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            item_idx, start = expand_runs(
                np.maximum(words.counts - window_words + 1, words.counts > 0)
            )
            first_word = words.bounds[item_idx] + start
            length = np.minimum(words.counts[item_idx], window_words)
            width = np.minimum(length, shingle_words)
            window_idx, offset = expand_runs(length - width + 1)
            hashes = np.stack(ngram_hashes(words.hashes(), shingle_words))
            shingles = hashes[
                width[window_idx], (first_word + width - 1)[window_idx] + offset
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "length": length.astype(np.int32),
                    "width": width.astype(np.int32),
                    "passage": pc.binary_join(words.stretches(first_word, length), " "),
                    "shingles": pa.ListArray.from_arrays(
                        lengths_to_offsets(length - width + 1), shingles
                    ),
                }
            )

    items = benchmark.select("item_id", F.col("text").cast("string"))
    window_schema = "length int, width int, passage string, shingles array<long>"
    return items.mapInArrow(
        extract_windows, f"item_id {items.dtypes[0][1]}, {window_schema}"
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: Sequence[int], min_containment: float
) -> DataFrame:
    """Select each distinct window's rarest shingles, just enough that any match contains one."""
    shingles = (
        windows.drop("item_id")
        .distinct()
        .withColumn(
            "required", F.expr(f"ceil(size(shingles) * {min_containment:.9f}BD)")
        )
        .select("*", F.posexplode("shingles").alias("place", "shingle"))
        .drop("shingles")
    )
    shingles = materialize(shingles, "window-shingles")
    count_shingles = partial(
        _count_shingles, wanted=broadcast_filter(shingles, "shingle"), widths=widths
    )
    frequencies = (
        corpus.select("text")
        .mapInArrow(count_shingles, "shingle long, frequency long")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    rarest_first = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "place"
    )
    return (
        join_lookup(shingles, frequencies, ["shingle"], "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= (length - width + 1) - required + 1 AND frequency > 0")
        .drop("rank", "frequency")
    )


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the spans matching each window, comparing actual words to rule out hash collisions."""
    overlap_expr = """size(filter(sequence(1, length - width + 1),
        at -> slice(stretch, at, width) = slice(words, at, width)))"""
    return (
        join_materialised(candidates, prefixes, ["shingle"])
        .filter("length <= n_words")
        .withColumn("start", F.expr("position - place"))
        .filter("start >= context_start AND start + length <= n_words")
        .withColumn(
            "stretch", F.expr("slice(context, int(start - context_start + 1), length)")
        )
        .withColumn("words", F.split("passage", " "))
        .filter(
            f"stretch = words OR (required <= length - width AND {overlap_expr} >= required)"
        )
        .selectExpr(*DOCUMENT_KEY_COLUMNS, "passage", "start", "start + length AS end")
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping hits within each document."""
    by_position = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.select(*DOCUMENT_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("apart").over(by_position))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _filter_shingles(
    words: Words, wanted: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (width, hashes, text indices, start positions) for shingles that pass the filter."""
    text_idx, position = expand_runs(words.counts)
    hashes = ngram_hashes(words.hashes(), max(widths, default=0))
    for width in widths:
        matches = np.flatnonzero(
            might_contain(wanted, hashes[width]) & (position >= width - 1)
        )
        for offset in range(0, len(matches), _CANDIDATE_BATCH_SIZE):
            ends = matches[offset : offset + _CANDIDATE_BATCH_SIZE]
            yield width, hashes[width][ends], text_idx[ends], position[ends] - (
                width - 1
            )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        for _, shingles, _, _ in _filter_shingles(words, wanted.value, widths):
            yield pa.record_batch(
                list(np.unique_counts(shingles)), ["shingle", "frequency"]
            )


def _find_candidates(
    batches: Iterable[pa.RecordBatch],
    wanted: Broadcast,
    widths: Sequence[int],
    window_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one null-shingle row per document, plus one row per candidate with its context."""
    column_names = [
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        "shingle",
        "position",
        "context_start",
        "context",
    ]
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        doc_rows = batch.select(DOCUMENT_KEY_COLUMNS).append_column(
            "n_words", pa.array(words.counts)
        )
        dtypes = [pa.int64()] * 3 + [pa.list_(pa.string())]
        yield pa.record_batch(
            [*doc_rows.columns, *(pa.nulls(len(doc_rows), dtype) for dtype in dtypes)],
            column_names,
        )
        for width, shingles, text_idx, position in _filter_shingles(
            words, wanted.value, widths
        ):
            start = np.maximum(position - (window_words - width), 0)
            end = np.minimum(position + window_words, words.counts[text_idx])
            context = words.stretches(words.bounds[text_idx] + start, end - start)
            candidate_columns = [shingles, position, start, context]
            yield pa.record_batch(
                [*doc_rows.take(text_idx).columns, *candidate_columns], column_names
            )
