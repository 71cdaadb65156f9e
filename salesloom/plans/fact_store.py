"""A merge-on-read fact table that applies dealer revisions without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import year_month
from salesloom.operators.revisions import (
    REVISION_COLUMNS,
    filter_unrevised_facts,
    get_latest_revisions,
)
from salesloom.schema import FACT_COLUMNS, fact_ddl
from salesloom.sources.storage import materialize
from salesloom.sources.versioned import VersionedTable

_STORED_FACT_COLUMNS = ("sheet_id", *FACT_COLUMNS)


class FactStore:
    """Base facts partitioned by month, plus a log of revisions that override them.

    A merge only appends the latest revisions, so its cost scales with the change and no facts are
    rewritten. Reads combine both tables. Run `purge` periodically to remove superseded facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        base_ddl = f"sheet_id bigint, {fact_ddl()}"
        self.table = VersionedTable(
            spark, path, f"{base_ddl}, year_month string", "year_month"
        )
        self.revisions = VersionedTable(
            spark,
            f"{path}/revisions",
            f"{base_ddl}, revision_id bigint, revised_at timestamp, withdrawn boolean",
            cluster_by="sheet_id",
        )

    def load(self, facts: DataFrame) -> None:
        """Overwrite the base facts. Previously merged revisions still override them."""
        self.table.replace(
            facts.select(*_STORED_FACT_COLUMNS, year_month("week_start_date"))
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply upserts and withdrawals, ignoring stale or already applied revisions."""
        incoming = revisions.select(*REVISION_COLUMNS)
        if self.revisions.is_empty():
            self.revisions.append(get_latest_revisions(incoming))
            return
        existing = self.revisions.read().filter(self.revisions.clusters_of(incoming))
        latest = get_latest_revisions(incoming.unionByName(existing))
        new_revisions = materialize(
            latest.join(existing, "revision_id", "left_anti"), "new-revisions"
        )
        if not new_revisions.isEmpty():
            self.revisions.append(new_revisions)

    def purge(self) -> None:
        """Rewrite the month partitions that have revisions, dropping superseded facts."""
        revisions = self.revisions.read()
        partitions = self.table.partitions_of(
            revisions.select(year_month("week_start_date"))
        )
        self.table.replace(
            filter_unrevised_facts(self.table.read(partitions), revisions), partitions
        )

    def read(self) -> DataFrame:
        """Return the current facts, each with its latest `revision_id` (null if never revised)."""
        revisions = self.revisions.read()
        unrevised = filter_unrevised_facts(self.table.read(), revisions).select(
            *_STORED_FACT_COLUMNS, F.lit(None).cast("bigint")
        )
        revised = get_latest_revisions(revisions).filter("NOT withdrawn")
        return revised.select(*_STORED_FACT_COLUMNS, "revision_id").union(unrevised)
