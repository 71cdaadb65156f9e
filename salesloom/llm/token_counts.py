"""Incremental token totals by source, language and tokenizer version.

Only changed documents are tokenized. Each change appends signed deltas to a journal: a positive
entry for the new count, and a retraction of the previous count under its original source and
language. Totals are additive, so they are updated from these deltas alone. The journal and totals
are committed atomically under the batch ID, which makes replaying a batch idempotent.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.corpus import with_document_keys, materialize_in_small_batches
from salesloom.llm.tokenizer import Encoder, TokenizerFile
from salesloom.operators.joins import join_lookup, join_null_safe
from salesloom.sources.storage import materialize
from salesloom.sources.versioned import VersionedTable

KEY_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("documents", "tokens", "bytes")

_ENTRY_SCHEMA = (
    "doc_id long, source string, lang string, bytes long, tokenizer string, tokens long"
)


def count_tokens(
    documents: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `bytes`, `tokenizer`, `tokens` per row and tokenizer."""

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = {}
        for batch in batches:
            encoders = encoders or {file.version: Encoder(file) for file in tokenizers}
            for version, encoder in encoders.items():
                for chunk, token_ids in encoder.encode(batch):
                    labeled_chunk = chunk.append_column(
                        "tokenizer", pa.repeat(version, len(chunk))
                    )
                    yield labeled_chunk.append_column(
                        "tokens", token_ids.value_lengths()
                    ).drop_columns("text")

    metadata_columns = (F.col(name).cast("string") for name in ("source", "lang"))
    keyed_documents = with_document_keys(documents, *metadata_columns).drop("text_hash")
    return keyed_documents.withColumn(
        "bytes", F.octet_length("text").cast("long")
    ).mapInArrow(count_batch_tokens, _ENTRY_SCHEMA)


class TokenLedger:
    """Token count journal and totals stored at `path`. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[TokenizerFile]
    ):
        self._tokenizers = list(tokenizers)
        schema = f"{_ENTRY_SCHEMA}, documents long, batch string, book string"
        self._table = VersionedTable(
            spark, path, schema, partition_by="book", cluster_by="doc_id"
        )

    def apply(
        self, batch_id: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> bool:
        """Commit a batch and return True, or return False if `batch_id` was already applied.

        `upserts` contains new or updated documents, and `deletes` the `doc_id` values to remove. An
        update replaces a document's counts for this ledger's tokenizers and may change its source
        or language. A delete retracts its counts for every tokenizer version.

        Null text counts as a document with zero tokens, and text is never truncated. Null is a
        valid source, language or ID. Rows in a batch are deduplicated by ID, keeping the greatest
        (bytes, source, lang, tokens) tuple. Deletes take precedence over upserts. Deleting an
        unknown ID or applying an empty batch leaves the totals unchanged.
        """
        if self._table.has_applied(batch_id):
            return False
        deleted_ids = (
            (upserts.limit(0) if deletes is None else deletes)
            .select("doc_id")
            .distinct()
        )
        deltas = materialize(self._signed_entries(upserts, deleted_ids), "token-deltas")
        totals = _sum_deltas(
            self.totals().unionByName(deltas.drop("doc_id")), KEY_COLUMNS
        )
        ledger_rows = deltas.withColumns(
            {"book": F.lit("journal"), "batch": F.lit(batch_id)}
        ).unionByName(
            totals.withColumn("book", F.lit("totals")), allowMissingColumns=True
        )
        self._table.replace(ledger_rows, partitions=["totals"], change=batch_id)
        return True

    def totals(self) -> DataFrame:
        """Return `documents`, `tokens` and `bytes` per non-empty (source, lang, tokenizer)."""
        return self._table.read(["totals"]).select(*KEY_COLUMNS, *METRIC_COLUMNS)

    def journal(self) -> DataFrame:
        """Return all signed deltas with their `batch`. The deltas sum to the totals."""
        return self._table.read(["journal"]).select(
            "batch", "doc_id", *KEY_COLUMNS, *METRIC_COLUMNS
        )

    def _signed_entries(self, upserts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
        upsert_counts = (
            count_tokens(upserts, self._tokenizers)
            .groupBy("doc_id", "tokenizer")
            .agg(F.max(F.struct("bytes", "source", "lang", "tokens")).alias("counted"))
            .selectExpr("doc_id", "tokenizer", "counted.*", "1L AS documents")
        )
        additions = materialize_in_small_batches(
            join_null_safe(upsert_counts, deleted_ids, ["doc_id"], "left_anti"),
            "token-counts",
        )
        if self._table.is_empty():
            return additions
        changed_ids = additions.selectExpr("doc_id", "false AS deleted").distinct()
        changed_ids = changed_ids.unionByName(
            deleted_ids.selectExpr("doc_id", "true AS deleted")
        )
        is_active_tokenizer = F.col("tokenizer").isin(
            [file.version for file in self._tokenizers]
        )
        pruned_journal = self.journal().filter(self._table.clusters_of(changed_ids))
        retractions = (
            join_lookup(pruned_journal, changed_ids, ["doc_id"])
            .filter(F.col("deleted") | is_active_tokenizer)
            .select(
                "doc_id",
                *KEY_COLUMNS,
                *((-F.col(name)).alias(name) for name in METRIC_COLUMNS),
            )
        )
        return _sum_deltas(additions.unionByName(retractions), ["doc_id", *KEY_COLUMNS])


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by `keys`, dropping groups whose metrics all net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))
