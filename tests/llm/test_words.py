"""Tests that byte-level tokenization matches regex tokenization of the text."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import words
from tests.llm.support import ascii_lower

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x1c\x00_.é\u00a0\u212a😀", max_size=12),
    max_size=6,
)


@pytest.mark.parametrize("pattern", [words.NON_BLANK, words.ALPHANUMERIC])
@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_split_words_matches_regex(pattern, texts):
    tokens = words.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], pattern, lower=True
    )
    expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
    assert tokens.stretches(tokens.bounds[:-1], tokens.counts).to_pylist() == expected


def test_ngram_hashes_match_only_for_same_words_in_same_order():
    tokens = words.split_words(pa.array(["a b c a b b a"]), words.NON_BLANK)
    _, unigram_hashes, bigram_hashes = words.ngram_hashes(tokens.hashes(), 2)
    assert bigram_hashes[1] == bigram_hashes[4]
    assert len({*unigram_hashes, *bigram_hashes[1:]}) == 3 + 5


def test_slices_cover_batch_and_stay_near_cost_limit():
    costs = np.array([4, 4, 4, 30, 0, 1, 9, 9])
    slices = list(words.slice_by_cost(pa.record_batch({"cost": costs}), costs, 10))
    costs_by_slice = [batch["cost"].to_pylist() for batch in slices]
    assert sum(costs_by_slice, []) == costs.tolist()
    assert all(sum(slice_costs[:-1]) < 10 for slice_costs in costs_by_slice)
