"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import math
from collections import defaultdict
from itertools import groupby

import pytest

from salesloom.llm.decontamination import find_contamination
from salesloom.operators import joins
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    reference_words,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark data.
QUESTION = "Which river runs through the old town of Veldmark, and in what year was it first bridged?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Name the town: which river runs through the old town of Veldmark and why"),
    (2, "Zebra crossing"),
    (3, "Quux"),
    (4, "ÉCOLE \u212a"),
    (5, "ha " * 14),
    (6, "one two three four five six seven"),
    (None, "nameless item"),
    (7, None),
    (8, " ... "),
]
TEXTS = [
    f"{generate_text(0, 30)} {QUESTION.upper()} {generate_text(1, 30)} {QUESTION}",
    QUESTION.replace("old", "new"),
    QUESTION.replace("bridged", "crossed"),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:]),
    "zebra, crossing! quux zebra",
    "crossing quuxes",
    "ha " * 9,
    "ha " * 25,
    "zero one two three four five six seven eight",
    "one two three four five six",
    "a nameless item",
]
COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids")


def reference_contamination(
    text, window_words=10, shingle_words=4, min_containment=1.0
):
    words = reference_words(text)
    hit_positions = set()
    item_ids = set()
    positions_by_word = defaultdict(list)
    for position, word in enumerate(words):
        positions_by_word[word].append(position)
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = reference_words(item_text)
        length = min(window_words, len(item_words))
        for item_start in range(len(item_words) - length + 1 if item_words else 0):
            window, k = item_words[item_start : item_start + length], min(
                shingle_words, length
            )
            offsets = range(length - k + 1)
            for start in {
                pos - i for i in offsets for pos in positions_by_word[window[i]]
            }:
                candidate = words[start : start + length] if start >= 0 else []
                overlap = sum(
                    candidate[i : i + k] == window[i : i + k] for i in offsets
                )
                if len(candidate) == length and overlap >= math.ceil(
                    min_containment * len(offsets)
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids.add(item_id)
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(hit_positions)), lambda x: x[1] - x[0])
    )
    return (
        len(words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(item_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_exact_windows_match_brute_force(spark):
    rows = [(i, text, "en", "web") for i, text in enumerate(TEXTS)]
    rows += rows[:1] + edge_case_rows() + [(None, QUESTION, None, None)]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert row_multiset(result_df, *COLUMNS) == row_multiset(
        (row[0], *reference_contamination(row[1])) for row in rows
    )


def test_partial_containment_matches_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    options = dict(window_words=12, shingle_words=2, min_containment=0.75)
    result_df = find_contamination(
        make_documents_df(spark, TEXTS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        **options,
    )
    expected = [
        (i, *reference_contamination(text, 12, 2, 0.75)) for i, text in enumerate(TEXTS)
    ]
    assert expected[1][2] > reference_contamination(TEXTS[1], 12)[1]
    assert row_multiset(result_df, *COLUMNS) == row_multiset(expected)


def test_matches_last_window_of_long_benchmark_item(spark):
    item_text = " ".join(f"w{i}" for i in range(100_000))
    result_df = find_contamination(
        make_documents_df(spark, [item_text[-77:]]),
        make_benchmark_df(spark, [(1, item_text)]),
    )
    assert row_multiset(result_df, *COLUMNS) == row_multiset(
        [(0, 11, 11, [(0, 11)], [1])]
    )


@pytest.mark.parametrize("texts, items", [([], BENCHMARK_ITEMS), ([QUESTION], [])])
def test_empty_inputs_produce_no_matches(spark, texts, items):
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * len(texts)
