"""Queries that run each operator on a full table in a data directory, with flat, comparable output.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality, toxic).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import warc
from salesloom.llm.decontamination import find_contamination
from salesloom.llm.html_extraction import extract_main_text
from salesloom.llm.license_scan import scan_licenses
from salesloom.llm.license_templates import FAMILY_NAMES, TEMPLATES
from salesloom.llm.packing import pack_documents
from salesloom.llm.quality_classifier import classify_quality
from salesloom.llm.quality_rules import STATISTIC_COLUMNS, evaluate_quality_rules
from salesloom.llm.sharding import assign_shards
from salesloom.llm.simhash import near_duplicate_groups
from salesloom.llm.tokenizer import read_tokenizer
from salesloom.sources.storage import materialize, scratch_path
from salesloom.sources.tables import read_table

NUM_SHARDS = 40

# Tokenizer and end-of-document token id for the training sequences.
TOKENIZER = "word_bpe_49k"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores."""
    return read_table(spark, data_dir, "documents", spread=True)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` of documents that are labelled high quality and not labelled toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids and move `ids` to the last column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on trusted text."""
    documents = read_documents(spark, data_dir)
    return classify_quality(documents, read_trusted_ids(spark, data_dir)).drop(
        "text_hash"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages", spread=True))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size.

    These shards are recomputed whenever the shard count changes, so `grown_shard` is always null.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics and rule results. `base_failed` is length and repetition only."""
    return evaluate_quality_rules(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and where it mentions a licence family by name."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    scanned = scan_licenses(read_documents(spark, data_dir), TEMPLATES)
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    documents = read_documents(spark, data_dir)
    pieces = pack_documents(documents, read_tokenizer(TOKENIZER), end_id=END_ID)
    return with_piece_checksums(pieces).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC packages, then read them back and summarize each page's record."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    records = warc.read_records(
        warc.write_packages(pages, scratch_path(spark, "archives"))
    )
    digests = records.selectExpr(
        "if(error IS NULL, bigint(page_id), raise_error(package || ': ' || error)) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    stored = materialize(digests, "record-digests")
    return warc.resolve_revisits(
        stored, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
