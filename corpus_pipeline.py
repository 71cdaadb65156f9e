"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The four
filter stages preserve all input columns, regardless of their names. Text that is null or has no
words fails both quality stages. Duplicate rows get the same filter results, and near-duplicate
removal keeps one of them. Text is never truncated, and every stage returns an empty DataFrame for
empty input.

Run it as `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from salesloom.llm import queries
from salesloom.llm.corpus import exclude_documents
from salesloom.llm.decontamination import find_contamination
from salesloom.llm.packing import pack_documents
from salesloom.llm.quality_classifier import classify_quality
from salesloom.llm.quality_rules import evaluate_quality_rules
from salesloom.llm.simhash import drop_near_duplicates
from salesloom.llm.tokenizer import read_tokenizer
from salesloom.session import build_session
from salesloom.sources.storage import materialize, temporary_scratch, write_parquet
from salesloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source with a high failure rate."""
    return exclude_documents(docs, evaluate_quality_rules(docs).filter("NOT kept"))


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with much higher perplexity than trusted documents in the same language."""
    classified = classify_quality(docs, queries.read_trusted_ids(spark, data_dir))
    return exclude_documents(docs, classified.filter("NOT kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter("n_hit > 0"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, returned as pieces."""
    pieces = pack_documents(
        docs, read_tokenizer(queries.TOKENIZER), end_id=queries.END_ID
    )
    return queries.with_piece_checksums(pieces)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing the output between stages."""
    docs = queries.read_documents(spark, data_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return final_stage(spark, docs, data_dir)


def main(data_dir: str, output_dir: str) -> None:
    """Run the pipeline on `data_dir` and write the packed pieces as Parquet."""
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        write_parquet(run(spark, data_dir), output_dir, replace=True)


if __name__ == "__main__":
    main(*sys.argv[1:])
