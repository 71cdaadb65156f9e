"""Deduplicate streamed facts, regardless of the time between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import year_month
from salesloom.operators.joins import join_null_safe
from salesloom.schema import FACT_COLUMNS, fact_ddl
from salesloom.sources.versioned import VersionedTable
from salesloom.streaming.job import StreamingJob, read_candidate_rows

_DEDUP_KEY = ("sheet_id", *FACT_COLUMNS)
_DUPLICATES_PARTITION = "repeats"


class FactDeduplication(StreamingJob):
    """Stores each distinct fact in its month's partition and later duplicates in a separate one.

    Streaming state would grow without bound, so each batch is checked against the stored facts
    instead. A duplicate always has the same month and sheet as the original, so only the months
    and sheets in the batch are checked. The table is append-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(
            spark,
            f"{path}/facts",
            f"sheet_id bigint, {fact_ddl()}, "
            "deliveries bigint, first_loaded_at timestamp, section string",
            partition_by="section",
            cluster_by="sheet_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            *_DEDUP_KEY, "1L AS deliveries", "loaded_at AS first_loaded_at"
        )

    def commit(self, batch: DataFrame, change: str) -> None:
        existing = read_candidate_rows(self.table, batch, _DEDUP_KEY).selectExpr(
            *_DEDUP_KEY, "true AS known"
        )
        incoming = join_null_safe(
            _aggregate_deliveries(batch), existing, _DEDUP_KEY, "left"
        )
        partition = F.when(F.col("known"), _DUPLICATES_PARTITION).otherwise(
            year_month("week_start_date")
        )
        self.table.append(incoming.withColumn("section", partition), change)

    def distinct_facts(self) -> DataFrame:
        """Return each distinct fact as of the batch it first arrived in, using only a scan."""
        return self.table.read().filter(F.col("section") != _DUPLICATES_PARTITION)

    def read(self) -> DataFrame:
        """Return each distinct fact with its total delivery count and earliest load time."""
        duplicates = _aggregate_deliveries(
            self.table.read([_DUPLICATES_PARTITION])
        ).selectExpr(
            *_DEDUP_KEY, "deliveries AS repeats", "first_loaded_at AS first_repeat_at"
        )
        return join_null_safe(
            self.distinct_facts(), duplicates, _DEDUP_KEY, "left"
        ).selectExpr(
            *_DEDUP_KEY,
            "deliveries + zeroifnull(repeats) AS deliveries",
            "least(first_loaded_at, first_repeat_at) AS first_loaded_at",
        )


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*_DEDUP_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
