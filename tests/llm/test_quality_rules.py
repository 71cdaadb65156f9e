"""Tests for quality rule statistics against a pure-Python reference, and for host blocking."""

import re
from collections import Counter

import numpy as np
import pytest

from salesloom.llm import quality_rules
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    texts = [
        "a a a a",
        "a b",
        "c a b c",
        "a b c",
        "x\n\nx\n \n \nx\r\n<é>|",
        "a b c d a b c",
    ]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts)] + edge_case_rows()
    evaluated_df = quality_rules.evaluate_quality_rules(make_documents_df(spark, rows))
    expected = row_multiset((row[0], *reference_statistics(row[1])) for row in rows)
    assert (
        row_multiset(evaluated_df, "doc_id", *quality_rules.STATISTIC_COLUMNS)
        == expected
    )


def test_failed_rules_lists_the_violated_rule(spark):
    # Synthetic texts, keyed by the rules they should fail.
    texts = {
        (): generate_text(0, 200),
        ("too_short",): generate_text(1, 49),
        ("repeated_phrases",): " ".join([generate_text(2, 40)] * 3),
        ("repeated_lines",): "\nnext\n".join(
            f"line{n} {generate_text(n, 6)} end{n}" for n in range(30)
        ),
        ("symbol_heavy",): generate_text(3, 100).replace(" ", "### "),
        ("odd_word_length",): generate_text(4, 100, "x" * 20),
    }
    evaluated_df = quality_rules.evaluate_quality_rules(
        make_documents_df(spark, texts.values())
    )
    assert row_multiset(evaluated_df, "doc_id", "failed_rules") == row_multiset(
        enumerate(texts)
    )


def test_host_with_high_failure_rate_is_blocked_unless_sample_is_small(spark):
    hosts = {f"site{n}": (40, 2 + n % 5) for n in range(30)} | {
        "spam": (60, 55),
        "tiny": (3, 2),
    }
    texts = [
        ("too short" if n < num_failures else generate_text((host, n), 60), host)
        for host, (num_documents, num_failures) in {**hosts, None: (20, 19)}.items()
        for n in range(num_documents)
    ]
    rows = [(n, text, "en", host) for n, (text, host) in enumerate(texts)]
    results = quality_rules.evaluate_quality_rules(
        make_documents_df(spark, rows)
    ).collect()
    kept_counts = Counter(row.host for row in results if row.kept)
    assert (
        kept_counts["spam"],
        kept_counts["tiny"],
        kept_counts[None],
        kept_counts["site0"],
    ) == (0, 1, 1, 38)
    assert {row.host for row in results if row.host_blocked} == {"spam"}
    assert {row.host_failure_rate for row in results if row.host is None} == {None}


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["documents", "failures"]
    )
    assert quality_rules._fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules.evaluate_quality_rules(make_documents_df(spark, [])).count() == 0
    )
