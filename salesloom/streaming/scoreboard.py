"""Incrementally update the sub-category ranking from revisions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import year_month
from salesloom.functions.sums import exact_sum, sums
from salesloom.operators.cleaning import clean_facts
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.revisions import clean_contributions, get_latest_revisions
from salesloom.schema import BUSINESS_KEY, SEGMENT_WEEK_DDL
from salesloom.session import SHUFFLE_CLEANUP_SETTINGS, with_settings
from salesloom.sources.versioned import VersionedTable
from salesloom.streaming.job import StreamingJob, cached, read_candidate_rows

# A single number that orders revisions by timestamp, then ID. Unlike a struct, it supports hash
# aggregation.
_VERSION_TYPE = "decimal(38,0)"
_VERSION_EXPR = f"unix_micros(revised_at) * {2**64}BD + revision_id"


class RevisedScoreboard(StreamingJob):
    """Maintains a sub-category revenue scoreboard from an append-only ledger of deltas.

    A key's ledger entries sum to its current contribution. Initial entries come from the facts.
    A revision newer than all entries for its key appends a delta, which is also applied to the
    scoreboard. Stale and duplicate revisions are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, allow_list: DataFrame):
        super().__init__(spark, path)
        self.allow_list = allow_list
        self.ledger = VersionedTable(
            spark,
            f"{path}/ledger",
            f"sheet_id bigint, {SEGMENT_WEEK_DDL}, version {_VERSION_TYPE}, "
            "row_count bigint, revenue decimal(18,2), year_month string",
            partition_by="year_month",
            cluster_by="sheet_id",
        )
        self.board = VersionedTable(
            spark,
            f"{path}/scoreboard",
            "sub_category string, row_count bigint, revenue decimal(28,2)",
        )

    def seed(self, facts: DataFrame) -> None:
        """Load the unrevised facts. Call before the first batch; repeat calls have no effect."""
        entries_df = clean_facts(
            with_derived_columns(facts), self.allow_list
        ).selectExpr(
            *BUSINESS_KEY,
            f"CAST(NULL AS {_VERSION_TYPE}) AS version",
            "1L AS row_count",
            "revenue",
        )
        with with_settings(facts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            self._post(entries_df, "seed")

    def commit(self, batch: DataFrame, change: str) -> None:
        revisions_df = clean_contributions(get_latest_revisions(batch), self.allow_list)
        ledger_df = read_candidate_rows(self.ledger, batch, BUSINESS_KEY)
        with cached(_compute_revision_deltas(revisions_df, ledger_df)) as deltas_df:
            self._post(deltas_df, change)

    def read(self) -> DataFrame:
        """Return the sub-categories that have clean rows, ranked by revenue. Ties share a rank."""
        rank = F.rank().over(Window.orderBy(F.desc("total_revenue")))
        totals_df = self.board.read().withColumnRenamed("revenue", "total_revenue")
        return totals_df.withColumn("revenue_rank", rank)

    def _post(self, entries_df: DataFrame, change: str) -> None:
        """Apply the entries to the scoreboard, then append them to the ledger.

        The ledger is written last so that a replay after a partial commit yields the same entries.
        """
        totals_df = _aggregate_by_product(
            self.board.read().unionByName(_aggregate_by_product(entries_df))
        )
        self.board.replace(totals_df.filter("row_count > 0"), change=change)
        # Ledger writes sort within each task, so rebalance to keep partition sizes bounded.
        output_df = entries_df.select("*", year_month("week_start_date"))
        self.ledger.append(
            output_df.hint("rebalance", "year_month", "sheet_id"), change
        )


def _aggregate_by_product(df: DataFrame) -> DataFrame:
    return df.groupBy("sub_category").agg(
        F.sum("row_count").alias("row_count"), *sums("revenue")
    )


def _compute_revision_deltas(
    revisions_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return row count and revenue deltas for revisions newer than their key's ledger entries.

    Uses a union and aggregation instead of a join so that hot keys are combined map-side.
    """
    updates_df = revisions_df.selectExpr(
        *BUSINESS_KEY,
        f"{_VERSION_EXPR} AS new_version",
        "row_count AS new_rows",
        "revenue AS new_revenue",
    )
    deltas_df = (
        ledger_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.max("version").alias("old_version"),
            F.max("new_version").alias("version"),
            (F.max("new_rows") - F.zeroifnull(F.sum("row_count"))).alias("row_count"),
            (F.max("new_revenue") - F.zeroifnull(exact_sum("revenue"))).alias(
                "revenue"
            ),
        )
    )
    is_newer = "version IS NOT NULL AND (old_version IS NULL OR version > old_version)"
    return deltas_df.filter(is_newer).drop("old_version")
