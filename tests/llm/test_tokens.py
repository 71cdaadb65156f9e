"""Tests for tokenization, sequence packing and token counts against encoding each text individually."""

import json
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesloom.llm import packing
from salesloom.llm.token_counts import METRIC_COLUMNS, KEY_COLUMNS, TokenLedger
from salesloom.llm.tokenizer import Encoder, TokenizerFile, read_tokenizer
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support.spark import stopping_at

TOKENIZER_NAMES = ("word_bpe_49k", "byte_bpe_50k")
TEXT_FRAGMENTS = [
    *"aZé7Σİ.,!'\n\t\r\x00\x85\u00a0\u0301\u2003\u3000😀×",
    *(" ", "  ", "&#", "'s", "the", "<|endoftext|>"),
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


@cache
def tokenizer(name):
    return Tokenizer.from_str(read_tokenizer(name).definition)


@cache
def encoder(name):
    return Encoder(read_tokenizer(name))


@cache
def plain_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [ids for _, chunk in text_encoder.encode(batch) for ids in chunk.to_pylist()]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.none() | TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).splits_at_words
    assert encode_texts(encoder(name), texts) == [
        plain_ids(name, text) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer("byte_bpe_50k").definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_file = TokenizerFile("prefixed", json.dumps(definition))
    expected = (
        Tokenizer.from_str(tokenizer_file.definition).encode("One, two.\nThree").ids
    )
    assert encode_texts(Encoder(tokenizer_file), ["One, two.\nThree"]) == [expected]


def test_best_fit_closes_the_fullest_window_when_none_fits():
    windows = packing.OpenWindows(capacity=10, limit=2, max_room=10)
    pieces = (
        packing.Piece(0, 0, length, length, b"") for length in (6, 7, 2, 5, 4, 10)
    )
    closed_windows = [
        [piece.length for piece in window] for window in windows.pack(pieces)
    ]
    assert closed_windows == [[7, 2], [6, 4], [10]]
    assert [[piece.length for piece in window] for window in windows.leftovers()] == [
        [5]
    ]


def count_first_fit_decreasing_windows(lengths, capacity):
    """Return the number of windows used by offline first-fit decreasing bin packing."""
    remaining_capacity = [capacity] * len(lengths)
    for length in sorted(lengths, reverse=True):
        remaining_capacity[
            next(n for n, free in enumerate(remaining_capacity) if free >= length)
        ] -= length
    return sum(free < capacity for free in remaining_capacity)


def test_windows_are_filled_by_splitting_documents_that_pack_poorly():
    windows = packing.OpenWindows(capacity=100, limit=4, max_room=1)
    closed_windows = list(
        windows.pack(packing.Piece(n, 0, 51, 51, bytes(204)) for n in range(200))
    )
    closed_windows += packing._repack_pieces(
        sum(windows.leftovers(), []), capacity=100, max_room=1
    )
    window_lengths = [
        sum(piece.length for piece in window) for window in closed_windows
    ]
    assert sum(window_lengths) == 200 * 51
    assert set(window_lengths[:-1]) <= {99, 100}


def test_packed_sequences_contain_every_token_once_with_little_padding(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    rows = [
        (n, generate_text(n, n * 37 % 300), "en", "web") for n in range(600)
    ] + edge_case_rows()
    options = dict(end_id=2, capacity=512, open_windows=16)
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows), read_tokenizer(TOKENIZER_NAMES[0]), **options
    )
    expected, baseline_lengths = Counter(), []
    for doc_id, text, _, _ in rows:
        ids = [*plain_ids(TOKENIZER_NAMES[0], text), 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
        baseline_lengths += [
            min(512, len(ids) - start) for start in range(0, len(ids), 512)
        ]
    sequences, actual = defaultdict(list), Counter()
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids, doc_key = np.frombuffer(piece.ids, "<u4").tolist(), (
            piece.doc_id,
            piece.doc_tokens,
        )
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
        actual.update(doc_key + token for token in enumerate(ids, piece.start))
    assert actual == expected
    assert len(sequences) <= 1.01 * count_first_fit_decreasing_windows(
        baseline_lengths, 512
    )
    for row in packing.training_sequences(pieces_df, pad_id=7, capacity=512).collect():
        padding = [7] * (512 - row.n_tokens)
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == sequences.pop(row.sequence_id) + padding
        )
    assert not sequences


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), read_tokenizer(TOKENIZER_NAMES[0]), end_id=2
    ).isEmpty()


def reference_totals(rows, tokenizer_names=TOKENIZER_NAMES):
    totals = defaultdict(Counter)
    for name in tokenizer_names:
        for _, text, lang, source in rows:
            metrics = (1, len(plain_ids(name, text)), len((text or "").encode()))
            totals[source, lang, read_tokenizer(name).version].update(
                dict(zip(METRIC_COLUMNS, metrics))
            )
    return row_multiset((*key, *sums.values()) for key, sums in totals.items())


def make_ledger(spark, path, tokenizer_names=TOKENIZER_NAMES):
    return TokenLedger(
        spark, str(path), [read_tokenizer(name) for name in tokenizer_names]
    )


def test_totals_reflect_upserts_and_deletes_and_ignore_replayed_batches(
    spark, tmp_path
):
    ledger = make_ledger(spark, tmp_path)
    initial_rows = [
        (n, generate_text(n, 20), "en", f"site{n % 3}") for n in range(9)
    ] + [(9, "rare", "la", "old")]
    assert ledger.apply(
        "first", make_documents_df(spark, initial_rows + edge_case_rows())
    )
    rows_by_id = {
        row[0]: row
        for row in sorted(
            initial_rows + edge_case_rows(), key=lambda row: len(row[1] or "")
        )
    }
    assert row_multiset(
        ledger.totals(), *KEY_COLUMNS, *METRIC_COLUMNS
    ) == reference_totals(rows_by_id.values())

    upserts = [
        (1, "shorter", "en", "site1"),
        (2, initial_rows[2][1], "fr", None),
        initial_rows[3],
        (9, "x", "la", "old"),
    ]
    deletes_df = spark.createDataFrame(
        [(9,), (9,), (9004,), (None,), (404,)], "doc_id long"
    )
    with stopping_at("commits"):
        ledger.apply("second", make_documents_df(spark, upserts), deletes_df)
    assert row_multiset(
        ledger.totals(), *KEY_COLUMNS, *METRIC_COLUMNS
    ) == reference_totals(rows_by_id.values())
    assert ledger.apply("second", make_documents_df(spark, upserts), deletes_df)
    assert not make_ledger(spark, tmp_path).apply(
        "first", make_documents_df(spark, initial_rows)
    )

    rows_by_id |= {row[0]: row for row in upserts}
    remaining_rows = [
        row for doc_id, row in rows_by_id.items() if doc_id not in (9, 9004, None)
    ]
    assert row_multiset(
        ledger.totals(), *KEY_COLUMNS, *METRIC_COLUMNS
    ) == reference_totals(remaining_rows)
    second_batch_df = ledger.journal().filter("batch = 'second'")
    assert set(row_multiset(second_batch_df, "doc_id")) == {
        (1,),
        (2,),
        (9,),
        (9004,),
        (None,),
    }


def test_totals_are_tracked_per_tokenizer_version(spark, tmp_path):
    rows = [(1, "one text", "en", "web"), (2, "another", "en", "web")]
    old_ledger, new_ledger = (
        make_ledger(spark, tmp_path, [name]) for name in TOKENIZER_NAMES
    )
    assert (
        old_ledger.apply("nothing", make_documents_df(spark, []))
        and old_ledger.totals().isEmpty()
    )
    old_ledger.apply("load", make_documents_df(spark, rows))
    new_ledger.apply(
        "recount",
        make_documents_df(spark, rows),
        spark.createDataFrame([(2,)], "doc_id long"),
    )
    assert row_multiset(
        new_ledger.totals(), *KEY_COLUMNS, *METRIC_COLUMNS
    ) == reference_totals(rows[:1])
