"""Tests that k-d tree shards are complete, balanced, deterministic and clustered by metadata."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from salesloom.llm.sharding import assign_shards, write_shards
from salesloom.session import with_settings
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support.spark import planned


def corpus():
    """Return skewed rows: a third share the same text, and about half share the same source."""
    rng = random.Random(0)
    texts = [generate_text("hot", 30)] * 800 + [
        generate_text(n % 1300, 10 + n % 1300 % 70) for n in range(1600)
    ]
    sources = ["hot"] * 7 + [f"site{n}" for n in range(7)]
    return [
        (n, text, rng.choice(["en", "fr"]), rng.choice(sources))
        for n, text in enumerate(texts)
    ]


def assert_slots_are_contiguous(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    rows = corpus()
    assignments_df = assign_shards(make_documents_df(spark, rows), shards=13)
    assert "Python" not in planned(assignments_df)
    assignments = assignments_df.collect()
    assert_slots_are_contiguous(assignments)
    shard_sizes = Counter()
    bytes_by_hash = Counter()
    shards_by_hash = defaultdict(set)
    lang_counts = defaultdict(Counter)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        bytes_by_hash[row.text_hash] += row.size
        shards_by_hash[row.text_hash].add(row.shard)
        lang_counts[row.shard][rows[row.doc_id][2]] += 1
    assert sorted(shard_sizes) == list(range(13))
    assert all(
        abs(size * 13 / shard_sizes.total() - 1) < 0.03 for size in shard_sizes.values()
    )
    split_threshold = max(
        shard_sizes.total() / 13 / 50, *(row.size for row in assignments)
    )
    assert {
        len(shards_by_hash[key])
        for key, size in bytes_by_hash.items()
        if size <= split_threshold
    } == {1}
    assert sum(max(counts.values()) for counts in lang_counts.values()) > 0.85 * len(
        rows
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rerun_assignments = assign_shards(
            make_documents_df(spark, rows[::-1]), shards=13
        ).collect()
    assert row_multiset(rerun_assignments) == row_multiset(assignments)


def test_splits_widest_dimension_at_weighted_median(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "lpad(id, 4, '0') AS text", "id % 8 AS x", "id div 8 AS y"
    )
    assignments_df = assign_shards(grid_df, target_bytes=16 * 20, dimensions=["x", "y"])
    quadrants = ((n, 2 * (n % 8 >= 4) + (n // 8 >= 4)) for n in range(64))
    assert row_multiset(assignments_df, "doc_id", "shard") == row_multiset(quadrants)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    documents = make_documents_df(spark, edge_case_rows())
    assignments_df = assign_shards(documents, shards=3)
    payloads = [(row[0], (row[1] or "").encode()) for row in edge_case_rows()]
    expected = row_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in payloads
    )
    assert row_multiset(assignments_df, "doc_id", "size", "text_crc32") == expected
    assert_slots_are_contiguous(assignments_df.collect())
    write_shards(documents, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "shard") == row_multiset(
        assignments_df, "doc_id", "shard"
    )
    assert row_multiset(written_df, "doc_id", "text", "lang", "source") == row_multiset(
        edge_case_rows()
    )


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(make_documents_df(spark, []), shards=2).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_positive_sizing_argument(spark, sizes):
    with pytest.raises(ValueError, match="exactly one"):
        assign_shards(make_documents_df(spark, []), **sizes)
