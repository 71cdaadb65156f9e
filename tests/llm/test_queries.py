"""Tests for the built-in queries and the corpus pipeline on a dataset with injected test cases."""

import html
import re
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesloom.llm import quality_classifier, queries
from salesloom.llm.definitions import get_sql_definition
from salesloom.llm.html_extraction import extract_main_text
from salesloom.sources.storage import materialize
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    reference_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality_rules import reference_statistics
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_tokens import plain_ids
from tests.support.compare import assert_same_rows, connect

COPY, NEAR_COPY, LEAK, SHOUTING, NULL = range(5000, 5005)


@pytest.fixture(scope="module")
def tables(data_root):
    names = ("documents", "pages", "benchmark", "labels")
    rows = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in names
    }
    good_ids = {row["doc_id"] for row in rows["labels"] if row["quality"] == 1}
    *_, second_longest, longest = sorted(
        (row["text"] for row in rows["documents"] if row["doc_id"] in good_ids), key=len
    )
    # Synthetic documents that the pipeline should drop.
    injected_texts = {
        COPY: longest,
        NEAR_COPY: f"{longest} again",
        LEAK: " ".join(
            [*reversed(second_longest.split()), rows["benchmark"][0]["text"]]
        ),
        SHOUTING: second_longest.upper().replace(" ", "!! "),
        NULL: None,
    }
    rows["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    rows["pages"] += [rows["pages"][0] | {"page_id": COPY}, {"page_id": NULL}]
    return rows


@pytest.fixture(scope="module")
def folder(tables, data_root, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages"):
        pq.write_table(pa.Table.from_pylist(tables[name]), path / f"{name}.parquet")
    for name in ("benchmark", "labels"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", path)
    return str(path)


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] for row in tables["documents"]}


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.archived_pages])
def test_query_matches_sql_definition(spark, folder, query):
    expected = (
        connect(folder).sql(get_sql_definition(query.__name__)).arrow().read_all()
    )
    assert_same_rows(query(spark, folder).toArrow(), expected)


def test_main_texts_extracts_article_content(spark, folder, tables):
    expected = []
    for page in tables["pages"]:
        article = "".join(
            re.findall("(?s)<article>(.*)</article>", page.get("html", ""))
        )
        blocks = (
            html.unescape(block).split() for block in re.split("(?:<[^>]*>)+", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page.get("url"), text, len(text)))
    assert row_multiset(queries.main_texts(spark, folder).collect()) == row_multiset(
        expected
    )


def test_alignment_extracts_articles_without_semantic_markup(spark, folder, tables):
    def strip_semantic_markup(page):
        markup = re.sub(
            r'<(/?)(nav|article|footer|div class="ad")>',
            r"<\1div>",
            page.get("html", ""),
        )
        return page["page_id"], "https://one.example/", markup

    pages_df = spark.createDataFrame(
        map(strip_semantic_markup, tables["pages"]), ["page_id", "url", "html"]
    )
    expected = row_multiset(queries.main_texts(spark, folder), "page_id", "text")
    assert row_multiset(extract_main_text(pages_df), "page_id", "text") == expected


def test_rule_verdicts_rejects_documents_failing_base_rules(spark, folder, texts):
    for row in queries.rule_verdicts(spark, folder).collect():
        assert row[1:6] == reference_statistics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_license_labels_counts_license_family_mentions(spark, folder, texts):
    families = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for row in queries.license_labels(spark, folder).collect():
        words = reference_words(texts[row.doc_id])
        phrases = (
            (n, " ".join(words[n : n + size]))
            for n in range(len(words))
            for size in (2, 3)
        )
        mentions = {n: families[phrase] for n, phrase in phrases if phrase in families}
        labels = sorted(set(mentions.values()))
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_fingerprints_are_sixteen_hex_digits(spark, folder, texts):
    actual = row_multiset(
        queries.simhash_components(spark, folder), "doc_id", "fingerprint"
    )
    assert actual == row_multiset(
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    )


def test_shard_sizes_exceed_mean_by_at_most_one_document(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(queries.NUM_SHARDS)
    ]
    assert sum(sizes) == sum(len((text or "").encode()) + 16 for text in texts.values())
    assert max(sizes) <= sum(sizes) / queries.NUM_SHARDS + max(row.size for row in rows)


def test_each_stage_drops_its_injected_cases_and_keeps_good_documents(
    spark, folder, tables, texts
):
    edge_cases_df = make_documents_df(spark, edge_case_rows())
    docs = with_conflicting_columns(
        queries.read_documents(spark, folder).drop("n_chars")
    ).union(edge_cases_df)
    dropped, remaining_ids = {}, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == edge_cases_df.dtypes
        output_ids = {doc_id for (doc_id,) in docs.select("doc_id").collect()}
        dropped[name], remaining_ids = remaining_ids - output_ids, output_ids
    assert NULL in dropped["quality_rules"]
    assert SHOUTING in dropped["quality_classifier"]
    assert {COPY, NEAR_COPY} <= dropped["near_duplicates"]
    assert LEAK in dropped["decontamination"]
    trusted_ids = (row["doc_id"] for row in tables["labels"] if row["quality"] == 1)
    good_ids = {doc_id for doc_id in trusted_ids if len(texts[doc_id].split()) >= 50}
    assert not good_ids & (dropped["quality_rules"] | dropped["quality_classifier"])
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs, folder).collect()
    } == remaining_ids


def test_classifier_stage_trains_on_all_trusted_texts(spark, tmp_path, monkeypatch):
    original_train = quality_classifier.train_kneser_ney
    training_sizes = []

    def train_spy(texts, order):
        training_sizes.append(texts.count())
        return original_train(texts, order)

    monkeypatch.setattr(quality_classifier, "train_kneser_ney", train_spy)
    labels = [{"doc_id": n, "quality": int(n < 12), "toxic": 0} for n in range(14)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = make_documents_df(spark, [generate_text(n, 20) for n in range(16)])
    corpus_pipeline.quality_classifier(spark, docs, str(tmp_path))
    *fold_sizes, full_size = training_sizes
    assert full_size == sum(fold_sizes) == 12


def test_run_packs_token_ids_of_retained_documents(spark, folder, texts):
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert len(packed_doc_ids) > len(texts) / 2 and max(packed_doc_ids) < COPY
    for piece in pieces:
        ids = [*plain_ids(queries.TOKENIZER, texts[piece.doc_id]), queries.END_ID]
        piece_token_ids = ids[piece.start : piece.start + piece.length]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in piece_token_ids)
        )


def test_all_stages_handle_empty_input(spark, folder):
    docs = make_documents_df(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    assert docs.count() == 0
