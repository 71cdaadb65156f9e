"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom.functions.dates import month_start, year_month
from salesloom.operators.joins import fingerprint, join_large_lookup
from salesloom.sources.storage import temporary_scratch
from salesloom.sources.versioned import VersionedTable

# Maximum batch size, in rows, for which the key hashes (8 bytes each) are broadcast.
MAX_BROADCAST_KEYS = 2_000_000


class StreamingJob(ABC):
    """Base class for jobs that commit micro-batches to versioned tables under one directory.

    After a failure, Spark replays the last batch with the same batch ID. The tables track
    committed batch IDs, which gives exactly-once semantics. The checkpoint is stored alongside
    the tables because neither is valid without the other.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `commit`."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, change: str) -> None:
        """Write one micro-batch. Must be idempotent for a given `change` ID."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute') or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.commit(batch, f"batch-{batch_id}")


def read_candidate_rows(
    table: VersionedTable, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of `table` that may share a key with the batch.

    The table must be partitioned by month and clustered by sheet. The scan is pruned to the
    batch's month partitions and to the pages that may contain its sheets. A semi join on key
    hashes then drops other keys: a broadcast join during the scan for typical batches, or a
    shuffle join for larger ones. Downstream stages therefore never hold the whole table.
    """
    if table.is_empty():
        return table.read()
    month_counts = dict(
        batch.groupBy(month_start()).count().select(year_month(), "count").collect()
    )
    pruned_df = table.read(month_counts).filter(table.clusters_of(batch))
    hashes_df = batch.select(fingerprint(keys).alias("key_hash")).distinct()
    if sum(month_counts.values()) > MAX_BROADCAST_KEYS:
        keyed_df = pruned_df.withColumn("key_hash", fingerprint(keys))
        return join_large_lookup(keyed_df, hashes_df, ["key_hash"], "left_semi").drop(
            "key_hash"
        )
    return pruned_df.join(
        F.broadcast(hashes_df), fingerprint(keys) == F.col("key_hash"), "left_semi"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for one micro-batch. Lost blocks are recomputed from the batch's files."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
