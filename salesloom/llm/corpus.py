"""Shared helpers for corpus jobs: document keys, materialization, filtering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.joins import join_lookup, join_materialised
from salesloom.session import with_settings
from salesloom.sources.storage import materialize

# Including the text hash distinguishes documents whose ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

# Keep Arrow batches small: several copies of each text batch live off-heap, in the JVM and Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def materialize_in_small_batches(
    df: DataFrame, purpose: str, *, bulky: bool = False
) -> DataFrame:
    """Run `materialize` with small Arrow batches, for DataFrames that process text in Python."""
    with with_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialize(df, purpose, bulky=bulky)


def with_document_keys(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `doc_id`, `text_hash`, `text` and `columns`. Null text becomes an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *columns,
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose keys are not in `rejected`, preserving all columns.

    No text is shuffled as long as the list of rejected documents is small enough to broadcast.
    """
    rejected_keys = rejected.select(*DOCUMENT_KEY_COLUMNS).distinct()
    return join_lookup(
        _wrap_in_struct(documents), rejected_keys, DOCUMENT_KEY_COLUMNS, "left_anti"
    ).select("document.*")


def deduplicate_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Deduplicate the documents whose keys appear more than once in `document_keys`."""
    counts = document_keys.groupBy(*DOCUMENT_KEY_COLUMNS).count()
    duplicate_keys = materialize(counts.filter("count > 1").drop("count"), "repeated")
    if duplicate_keys.isEmpty():
        return documents
    keyed_rows = _wrap_in_struct(documents)
    unique_rows = join_materialised(
        keyed_rows, duplicate_keys, DOCUMENT_KEY_COLUMNS, "left_anti"
    )
    deduplicated_rows = join_materialised(
        keyed_rows, duplicate_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    return unique_rows.unionByName(deduplicated_rows).select("document.*")


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct next to its key columns to avoid name collisions."""
    return with_document_keys(documents, F.struct("*").alias("document")).drop("text")
