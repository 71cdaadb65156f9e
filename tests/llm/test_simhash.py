"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re

import pytest
import xxhash

from salesloom.llm import simhash
from salesloom.llm.components import connected_components
from salesloom.operators import joins
from tests.llm.support import (
    ascii_lower,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(words[n : n + 3]).encode(), 42):064b}"
        for n in shingle_starts
    ]
    majority_bits = (
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def reference_groups(fingerprints, max_distance):
    groups = []
    for fingerprint in set(fingerprints):
        neighbors = [
            g
            for g in groups
            if any(((fingerprint ^ x) % 2**64).bit_count() <= max_distance for x in g)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            {fingerprint}.union(*neighbors)
        ]
    return {member: group for group in groups for member in group}


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = "changed"
    return " ".join(words)


def test_groups_match_all_pairs_reference(spark):
    chain = [generate_text("chain", 600)]
    for step in range(40):
        chain.append(perturb_text(chain[-1], step))
    texts = [
        *chain,
        "one",
        "ONE",
        "one two",
        "one  two\n",
        *(generate_text(n, 50) for n in range(30)),
    ]
    rows = [
        (100 - n, text, "en", "web") for n, text in enumerate(texts)
    ] + edge_case_rows()
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_groups(fingerprints, 3)
    assert max(map(len, groups.values())) > 5

    def get_component_id(fingerprint):
        ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    expected = row_multiset(
        (row[0], fp, get_component_id(fp)) for row, fp in zip(rows, fingerprints)
    )
    assert (
        row_multiset(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("distance, segments", [(3, 2), (3, 4), (5, 2)])
def test_oversized_buckets_preserve_connected_components(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(14) for _ in range(120)}
    for _ in range(150):
        base = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints |= {base - 2**63, (base ^ flip_mask) - 2**63}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        simhash._build_edges(fingerprints_df, distance, segments)
    )
    groups = reference_groups(fingerprints, distance)
    expected = ((fp, min(group)) for fp, group in groups.items() if fp != min(group))
    assert row_multiset(components_df, "node", "root") == row_multiset(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = generate_text("copied", 300)
    rows = [(doc_id, text, "en", "web") for doc_id in (7, 3, 3, 9, None)]
    rows += [
        (3, text.upper(), "en", "web"),
        (4, generate_text(4, 90), None, None),
        (None, "alone", "en", "web"),
    ]
    documents = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert row_multiset(deduplicated_df, "doc_id", "fingerprint") == row_multiset(
        (doc_id, "extra") for doc_id in (3, 4, None)
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).count() == 0
