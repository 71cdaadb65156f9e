"""Tests for the indexed license scan against brute-force template matching."""

import math
from collections import Counter

import pytest

from salesloom.llm.license_scan import scan_licenses
from salesloom.llm.license_templates import TEMPLATES, Template
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    reference_words,
    generate_text,
)

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software '
    "without restriction"
)
EXPECTED_LABELS = {
    f"{generate_text(0, 40)}\nReleased under the MIT License.": ["mit"],
    "mit mit-license MIT\nLICENSE": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "Apache License v 2.0": ["apache", "apache-2.0"],
    "under the GNU Lesser General Public License": ["gpl", "lgpl"],
    "General Public License, version 3. All rights reserved": [
        "all-rights-reserved",
        "gpl",
        "gpl-3.0",
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    MIT_GRANT_TEXT.replace("software and", "font and"): ["mit"],
    MIT_GRANT_TEXT.replace("free of charge", "for a fee"): [],
    "the license of MIT, submit license, apache licensed, mit licensé": [],
}


def reference_matches(texts):
    tokenized_texts = [reference_words(text) for text in texts]
    doc_frequencies = Counter(word for words in tokenized_texts for word in set(words))

    def idf(word):
        return round(
            1000 * (1 + math.log((1 + len(texts)) / (1 + doc_frequencies[word])))
        )

    for words in tokenized_texts:
        matches, words_by_pos = [], dict(enumerate(words))
        for template_id, template in enumerate(TEMPLATES):
            pattern = list(template.words())
            key_positions = [pos for pos, (_, is_key) in enumerate(pattern) if is_key]
            for start in [
                n - key_positions[0]
                for n, word in words_by_pos.items()
                if word == pattern[key_positions[0]][0]
            ]:
                matched = [
                    n
                    for n, (word, _) in enumerate(pattern)
                    if words_by_pos.get(start + n) == word
                ]
                score = sum(idf(pattern[n][0]) for n in matched) / sum(
                    idf(word) for word, _ in pattern
                )
                if set(key_positions) <= set(matched) and score >= 0.6:
                    matches.append(
                        (
                            start + matched[0],
                            start + matched[-1] + 1,
                            template_id,
                            template.label,
                            score,
                        )
                    )
        yield len(words), sorted(matches), max(
            (match[-1] for match in matches), default=0.0
        )


def test_scan_matches_brute_force(spark):
    rows = [(n, text, "en", "web") for n, text in enumerate(EXPECTED_LABELS)]
    rows += rows[:2] + edge_case_rows() + [(None, "MIT license", None, None)]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    expected = zip(rows, reference_matches([row[1] for row in rows]))
    assert row_multiset(
        scanned_df, "doc_id", "n_words", "matches", "score"
    ) == row_multiset((row[0], *result) for row, result in expected)


def test_changed_words_are_tolerated_outside_key_phrases(spark):
    scanned_df = scan_licenses(make_documents_df(spark, EXPECTED_LABELS), min_score=0.4)
    assert row_multiset(scanned_df, "doc_id", "labels") == row_multiset(
        enumerate(EXPECTED_LABELS.values())
    )


def test_custom_templates_require_key_phrase(spark):
    documents = make_documents_df(spark, ["For HOUSE use only"])
    assert scan_licenses(
        documents, [Template("house", "for {house use} only")]
    ).first().labels == ["house"]
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents, [Template("house", "for house use only")])


def test_empty_input_returns_no_labels(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
