"""Tests for the Kneser-Ney model against a recursive reference, and the classifier on held-out documents."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from salesloom.llm import gram_counts, gram_keys, language_model, packed_model, records
from salesloom.llm.corpus import with_document_keys
from salesloom.llm.quality_classifier import (
    classify_quality,
    compute_perplexity_thresholds,
)
from salesloom.operators import joins
from salesloom.sources import storage
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.discounts = {
            length: self.estimate(ngram_counts)
            for length, ngram_counts in counts.items()
        }
        self.after = defaultdict(Counter)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    def grams(self, text):
        tokens = [0] * (self.order - 1) + (text or "").encode().split() + [1]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *language_model.FALLBACK_DISCOUNTS]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        continuations = self.after[ngram[:-1]]
        if not continuations:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = continuations[ngram[-1]]
        discounted_mass = sum(
            discounts[min(freq, 3)] for freq in continuations.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / continuations.total()

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


TRAINING_TEXTS = [generate_text(n, 150) for n in range(40)] + ["", "ka"]
SCORING_TEXTS = [
    generate_text("new", 200),
    TRAINING_TEXTS[0],
    TRAINING_TEXTS[0],
    "lo unseen lo mi",
    "ka",
    "",
    None,
]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [(0, 0), (b"lo", b"mi"), (b"never", b"lo")]:
        words = [*reference.after[()], b"unknown"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, replicated", [(1, 1), (3, 100), (4, 1_000_000)])
def test_perplexities_match_reference(spark, monkeypatch, order, replicated):
    monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", replicated)
    model = language_model.train_kneser_ney(
        make_documents_df(spark, TRAINING_TEXTS), order
    )
    documents = make_documents_df(spark, SCORING_TEXTS * 2)
    scores = with_document_keys(documents).join(
        language_model.perplexities(documents, model), "text_hash"
    )
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    actual = [row.perplexity for row in scores.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in SCORING_TEXTS * 2], rel=1e-5
    )


@pytest.mark.parametrize("shards", [1, 3])
def test_perplexities_match_reference_with_skewed_rare_ngrams(
    spark, monkeypatch, shards
):
    monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", 10)
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 0.5)
    texts = [f"{generate_text(('own', n), 20)} {TRAINING_TEXTS[0]}" for n in range(60)]
    model = language_model.train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS))
    actual = language_model.perplexities(
        make_documents_df(spark, texts), model, shards
    ).collect()
    expected = sorted(map(ReferenceKneserNey(TRAINING_TEXTS, 3).perplexity, texts))
    assert sorted(row.perplexity for row in actual) == pytest.approx(expected, rel=1e-5)


def test_model_trained_in_many_buckets_and_batches_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_BUCKET_BYTES", 2_000)
    monkeypatch.setattr(gram_counts, "_MAX_WAITING_GRAMS", 10)
    training_texts = [*TRAINING_TEXTS, TRAINING_TEXTS[0], None]
    model = language_model.train_kneser_ney(make_documents_df(spark, training_texts), 4)
    ngrams = [row.gram for row in model.collect()]
    assert len(ngrams) == len(set(ngrams))
    documents = make_documents_df(spark, SCORING_TEXTS)
    scores = with_document_keys(documents).join(
        language_model.perplexities(documents, model), "text_hash"
    )
    actual = [row.perplexity for row in scores.orderBy("doc_id").collect()]
    reference = ReferenceKneserNey(training_texts, 4)
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in SCORING_TEXTS], rel=1e-5
    )


def test_scoring_materializes_rare_ngrams_one_shard_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", 0)
    files, rare_ngram_counts = [], []

    def materialize_spy(df, purpose):
        materialized_df = storage.materialize(df, purpose)
        if "rare_grams" in materialized_df.columns:
            assert not any(storage.exists(spark, path) for path in files)
            files.extend(materialized_df.inputFiles())
            rare_ngram_counts.append(
                materialized_df.selectExpr("sum(size(rare_grams))").first()[0]
            )
        return materialized_df

    documents = make_documents_df(spark, TRAINING_TEXTS)
    model = language_model.train_kneser_ney(documents)
    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    language_model.perplexities(documents, model, shards=2)
    assert max(rare_ngram_counts) < 0.7 * sum(rare_ngram_counts)


def test_more_join_passes_do_not_materialize_more_rows_per_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", 10)
    texts = [generate_text(("short", n), 12) for n in range(500)]
    documents = make_documents_df(spark, texts)
    model = language_model.train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS))
    expected = sorted(map(ReferenceKneserNey(TRAINING_TEXTS, 3).perplexity, texts))
    row_counts = []

    def materialize_spy(df, purpose):
        materialized_df = storage.materialize(df, purpose)
        row_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    for ngrams_per_bucket in (200_000, 200):
        monkeypatch.setattr(language_model, "_BUCKET_GRAMS", ngrams_per_bucket)
        row_counts.append(0)
        actual = language_model.perplexities(documents, model, shards=1).collect()
        assert sorted(row.perplexity for row in actual) == pytest.approx(
            expected, rel=1e-5
        )
    assert 0 < row_counts[1] - row_counts[0] < len(texts) / 10


def test_ngram_count_files_are_deleted_as_model_is_written(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BUCKET_BYTES", 450)
    original_write = DataFrameWriter.parquet
    sizes = []

    def write_spy(writer, path, **options):
        if "language-model" in path:
            sizes.append(
                storage.get_file_count_and_size(
                    spark, f"{scratch_dir}/*/gram-counts-*"
                )[1]
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with storage.temporary_scratch(spark):
        scratch_dir = storage.scratch_path(spark, "any").rpartition("/")[0]
        model = language_model.train_kneser_ney(
            make_documents_df(spark, TRAINING_TEXTS)
        )
        assert sizes[-1] < 0.6 * sizes[0]
        monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", 10)
        monkeypatch.setattr(language_model, "_BUCKET_GRAMS", 200)
        actual = language_model.perplexities(
            make_documents_df(spark, SCORING_TEXTS * 2), model, 2
        ).collect()
    expected = map(
        ReferenceKneserNey(TRAINING_TEXTS, 3).perplexity,
        {text or "" for text in SCORING_TEXTS},
    )
    assert sorted(row.perplexity for row in actual) == pytest.approx(
        sorted(expected), rel=1e-5
    )


def test_classifier_deletes_training_files_after_counting_and_model_after_scoring(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    training_sizes = []

    def get_stored_bytes(purpose):
        return sum(
            size
            for name, size, _ in storage.list_files(spark, scratch_dir)
            if purpose in name
        )

    def write_spy(writer, path, **options):
        if "language-model" in path:
            training_sizes.append(get_stored_bytes("training"))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    documents = make_documents_df(spark, TRAINING_TEXTS)
    with storage.temporary_scratch(spark):
        scratch_dir = storage.scratch_path(spark, "any").rpartition("/")[0]
        assert classify_quality(documents, documents).count() == len(TRAINING_TEXTS)
        assert training_sizes[0] > 0 and training_sizes[-1] == 0
        assert get_stored_bytes("language-model") == 0


def test_packed_model_matches_reference_and_releases_processed_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_BUCKET_BYTES", 700)
    monkeypatch.setattr(language_model, "MAX_REPLICATED_GRAMS", 500)
    with storage.temporary_scratch(spark):
        scratch_dir = storage.scratch_path(spark, "any").rpartition("/")[0]
        sizes = []

        def release_spy(key):
            sizes.append(
                storage.get_file_count_and_size(
                    spark, f"{scratch_dir}/language-model-*"
                )[1]
            )
            store.remove_up_to(key)

        with language_model.packed_training(spark) as store:
            model = language_model.train_kneser_ney(
                make_documents_df(spark, TRAINING_TEXTS)
            )
        assert model.count() < packed_model.unpack_model(model).count() / 5
        documents = make_documents_df(spark, SCORING_TEXTS)
        actual = language_model.perplexities(documents, model, 2, release=release_spy)
        actual = sorted(row.perplexity for row in actual.collect())
    assert 0 < sizes[1] < 0.8 * sizes[0]
    expected = map(
        ReferenceKneserNey(TRAINING_TEXTS, 3).perplexity,
        {text or "" for text in SCORING_TEXTS},
    )
    assert actual == pytest.approx(sorted(expected), rel=1e-5)


@pytest.mark.parametrize(
    "keys", [[], [3, 2, 1, 2, -1, -2], [2**63 - 1, 0, -(2**63), 2**63 - 2]]
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    sorted_keys, indices = records.sort_keys_with_indices(np.array(keys, np.int64))
    assert sorted_keys.tolist() == [keys[index] for index in indices] == sorted(keys)


def test_distinct_words_of_any_length_get_distinct_keys():
    words = [
        "a" * size + suffix
        for size in range(40)
        for suffix in ("a", "b", "\x00", "é", ".")
    ]
    texts = [" ".join(words), None, " \t\x0b", "\r\n".join(reversed(words))]
    tokens, offsets = gram_keys.tokenize_with_padding(pa.array(texts), 3)
    forward, null, blank, reverse = (
        tokens[start:end].tolist() for start, end in pairwise(offsets)
    )
    assert null == blank == [gram_keys.START, gram_keys.START, gram_keys.END]
    assert forward[2:-1] == reverse[2:-1][::-1]
    assert len(set(forward[2:-1])) == len(words)


def test_broadcast_filter_for_large_shard_is_at_most_8_mib(spark, monkeypatch):
    original_broadcast_filter = language_model.broadcast_filter
    sizes = []

    def broadcast_filter_spy(*args):
        key_filter = original_broadcast_filter(*args)
        sizes.append(key_filter.value.nbytes)
        return key_filter

    monkeypatch.setattr(language_model, "broadcast_filter", broadcast_filter_spy)
    # Pad the model with synthetic n-grams that do not occur in any text.
    padding_df = spark.range(4_300_000).selectExpr("xxhash64(id)", "3", "1L", "7L")
    model = language_model.train_kneser_ney(
        make_documents_df(spark, TRAINING_TEXTS)
    ).union(padding_df)
    (actual,) = language_model.perplexities(
        make_documents_df(spark, SCORING_TEXTS[:1]), model, 1
    ).collect()
    assert max(sizes) <= 8 << 20
    expected = ReferenceKneserNey(TRAINING_TEXTS, 3).perplexity(SCORING_TEXTS[0])
    assert actual.perplexity == pytest.approx(expected, rel=1e-5)


def test_training_set_grows_with_trusted_set(spark):
    def count_training_documents(num_documents):
        documents = make_documents_df(
            spark, [generate_text(n, 12) for n in range(num_documents)]
        )
        classified_df = classify_quality(documents, documents)
        return classified_df.filter("in_training").count()

    assert [count_training_documents(800), count_training_documents(4_000)] == [
        800,
        4_000,
    ]


def test_training_set_grows_per_language_just_above_minimum_size(spark):
    sizes = {"en": 200, "fr": 420, "de": 900}
    rows = [
        (n, generate_text((lang, n), 12), lang, "web")
        for lang in sizes
        for n in range(sizes[lang])
    ]
    documents = make_documents_df(spark, rows)
    classified_df = classify_quality(documents, documents)
    training_counts = Counter(
        row.lang for row in classified_df.filter("in_training").collect()
    )
    assert training_counts == {"en": 200, "fr": 420, "de": 900}


def test_model_and_threshold_use_all_trusted_texts(spark):
    texts = [generate_text(n, 60) for n in range(34)]
    documents = make_documents_df(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )
    results = (
        classify_quality(documents, spark.range(30).toDF("doc_id"))
        .sort("doc_id")
        .collect()
    )
    full_model = ReferenceKneserNey(texts[:30], 3)
    expected = [full_model.perplexity(text) for text in texts]
    assert [row.perplexity for row in results] == pytest.approx(expected, rel=1e-5)

    folds = [
        [texts[row.doc_id] for row in results[:30] if row.text_hash % 2 == n]
        for n in (0, 1)
    ]
    models = [ReferenceKneserNey(training_fold, 3) for training_fold in reversed(folds)]
    held_out = [
        ("en", model.perplexity(text))
        for model, fold in zip(models, folds)
        for text in fold
    ]
    reference_df = spark.createDataFrame(held_out, "lang string, perplexity double")
    oov_perplexity = 1 / full_model.probability((b"unknown",))
    threshold = (
        compute_perplexity_thresholds(reference_df, 0.995, unknown=oov_perplexity)
        .first()
        .max_perplexity
    )
    assert [row.max_perplexity for row in results] == pytest.approx(
        [threshold] * 34, rel=1e-5
    )


def test_classifier_rejects_junk_and_keeps_unlabelled_good_text(spark):
    good_rows = [
        (
            n,
            generate_text(n, 120, "ez" * (n % 3 == 0)),
            "fr" if n % 3 == 0 else "en",
            "web",
        )
        for n in range(600)
    ]
    # Synthetic low-quality documents.
    junk_rows = [
        (1000 + n, generate_text(n, 120, "!!").upper(), lang, "web")
        for n, lang in enumerate(["en", "fr", None, "xx"])
    ]
    rows = good_rows + junk_rows + edge_case_rows()
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(400), 7, None]], "doc_id long"
    )
    results = classify_quality(make_documents_df(spark, rows), trusted_df).collect()
    assert row_multiset((row.doc_id,) for row in results) == row_multiset(
        row[:1] for row in rows
    )
    assert Counter(row.lang for row in results if row.in_training) == {
        "en": 266,
        "fr": 134,
    }
    by_id = {row.doc_id: row for row in results}
    assert all(by_id[doc_id].kept for doc_id in [*range(400, 600), 1003, 9004, 9005])
    assert not any(
        by_id[doc_id].kept for doc_id in (1000, 1001, 1002, 9000, 9001, 9002)
    )
    assert by_id[9000].perplexity is None
    en_max, fr_max, null_lang_max, unseen_lang_max = (
        by_id[1000 + n].max_perplexity for n in range(4)
    )
    assert (
        en_max != fr_max
        and null_lang_max == max(en_max, fr_max)
        and unseen_lang_max is None
    )


def test_thresholds_use_per_language_quantile_or_outlier_fence(spark):
    uniform = [("even", math.exp(n / 100 - 1e-9)) for n in range(1, 101)]
    long_tailed = [(None, math.exp(1 - 1e-9))] * 90 + [
        (None, math.exp(n - 1e-9)) for n in range(2, 12)
    ]
    sparse = [("thin", math.exp(n - 1e-9)) for n in (2, 3, 9)] + [("lone", 5.0)]
    reference_df = spark.createDataFrame(
        uniform * 2 + long_tailed + sparse, "lang string, perplexity double"
    )
    thresholds = compute_perplexity_thresholds(reference_df, 0.95).collect()
    actual = {row.lang: math.log(row.max_perplexity) for row in thresholds}
    assert actual == pytest.approx({"even": 0.75 + 3 * 0.5, None: 6, "thin": 9 + 3 * 7})


def test_outlier_fence_is_capped_below_oov_perplexity_and_never_lowers_quantile(spark):
    log_perplexities = {
        "narrow": (2, 2.5, 3),
        "wide": (2, 3, 9),
        "unspaced": (11, 12, 13),
    }
    rows = [
        (lang, math.exp(n - 1e-9))
        for lang, values in log_perplexities.items()
        for n in values
    ]
    reference_df = spark.createDataFrame(rows, "lang string, perplexity double")
    thresholds = compute_perplexity_thresholds(
        reference_df, 0.95, unknown=math.exp(12)
    ).collect()
    actual = {row.lang: math.log(row.max_perplexity) for row in thresholds}
    assert actual == pytest.approx({"narrow": 6, "wide": 10.5, "unspaced": 13})


def test_classifier_rejects_junk_in_underrepresented_languages(spark):
    # The English texts end with a phrase repeated a varying number of times, so perplexities vary widely.
    rows = [
        (n, generate_text(n, 30) + " ka lo" * (n % 60), "en", "web")
        for n in range(1600)
    ]
    trusted_ids, junk_ids = list(range(1600)), set()
    for first_id, lang, suffix in [(2000, "de", "ung"), (3000, None, "ez")]:
        rows += [
            (first_id + n, generate_text((lang, n), 120, suffix), lang, "web")
            for n in range(140)
        ]
        # Synthetic low-quality documents.
        rows += [
            (first_id + n, generate_text(n, 120, "!!").upper(), lang, "web")
            for n in range(200, 220)
        ]
        trusted_ids += range(first_id, first_id + 90)
        junk_ids.update(range(first_id + 200, first_id + 220))
    trusted_df = spark.createDataFrame([(n,) for n in trusted_ids], "doc_id long")
    results = classify_quality(make_documents_df(spark, rows), trusted_df).collect()
    assert {row.doc_id for row in results if not row.kept} == junk_ids
    training_counts = Counter(row.lang for row in results if row.in_training)
    assert training_counts["de"] == training_counts[None] == 90


@pytest.mark.parametrize(
    "texts, kept", [([], []), (["some words", None], [(0, True), (1, False)])]
)
def test_only_empty_documents_are_rejected_without_trusted_text(spark, texts, kept):
    classified_df = classify_quality(
        make_documents_df(spark, texts), spark.range(0).toDF("doc_id")
    )
    assert row_multiset(classified_df, "doc_id", "kept") == row_multiset(kept)
