"""Store facts by sheet name, with each redelivered sheet superseding its previous version."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.joins import join_lookup
from salesloom.plans.folder_etl import csv_sheets, sheets_to_facts
from salesloom.schema import SHEET_AMOUNT_TYPE, fact_ddl
from salesloom.sources.sheets import FILE_COLUMNS, is_accepted
from salesloom.sources.versioned import VersionedTable

# Facts are visible only if their `load_id` matches the ledger entry for their file.
_VERSION_KEYS = ["file_id", "load_id"]


class SheetStore:
    """A ledger of all processed files, and the facts of each sheet's current version.

    The current version is the latest accepted file with that name, by `received_at` and then
    `file_id`. A load appends the facts of new versions and supersedes old ones through the ledger,
    so it neither reads nor rewrites stored facts. Run `purge` periodically to reclaim space.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.facts = VersionedTable(
            spark,
            f"{path}/facts",
            f"file_id bigint, load_id string, {fact_ddl(SHEET_AMOUNT_TYPE)}",
        )
        self.ledger = VersionedTable(
            spark,
            f"{path}/ledger",
            "file_id bigint, file_name string, received_at timestamp, "
            "status string, load_id string",
        )

    def load(self, files: DataFrame) -> None:
        """Load the CSV files that are not yet in the ledger.

        The final ledger write commits the load. If the job fails earlier, its facts are ignored.
        """
        processed = self.ledger.read()
        if not self.ledger.is_empty():
            new_ids = files.select("file_id").join(processed, "file_id", "left_anti")
            files = join_lookup(
                files, new_ids.hint("rebalance"), ["file_id"], "left_semi"
            )
        sheets = csv_sheets(files)
        if sheets.select("file_id").isEmpty():
            return
        load_id = F.lit(uuid.uuid4().hex).alias("load_id")
        entries = sheets.select(*FILE_COLUMNS, "status", load_id).distinct()
        new_versions = _get_current_versions(processed.unionByName(entries)).filter(
            F.col("load_id") == load_id
        )
        current_sheets = join_lookup(
            sheets, new_versions.select("file_id"), ["file_id"], "left_semi"
        )
        self.facts.append(sheets_to_facts(current_sheets).select("*", load_id))
        self.ledger.append(entries)

    def read(self) -> DataFrame:
        """Return the facts of each sheet's current version, with its `file_name`."""
        current_versions = _get_current_versions(self.ledger.read()).drop("versions")
        return join_lookup(self.facts.read(), current_versions, _VERSION_KEYS)

    def purge(self) -> None:
        """Rewrite the facts without superseded versions. Must not run concurrently with a load."""
        self.facts.replace(self.read())

    def summary(self) -> DataFrame:
        """Return the current file, version count and fact statistics for each sheet name."""
        facts_by_version = self.facts.read().groupBy(*_VERSION_KEYS)
        stats = facts_by_version.agg(
            F.count("*").alias("fact_rows"),
            F.sum("revenue").alias("total_revenue"),
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
        )
        sheets = _get_current_versions(self.ledger.read()).join(
            stats, _VERSION_KEYS, "left"
        )
        columns = [
            "file_name",
            "file_id",
            "versions",
            *stats.drop(*_VERSION_KEYS).columns,
        ]
        return sheets.fillna({"fact_rows": 0}).select(columns)


def _get_current_versions(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(is_accepted())
        .groupBy("file_name")
        .agg(
            F.max(F.struct("received_at", *_VERSION_KEYS)).alias("last"),
            F.count("*").alias("versions"),
        )
        .select("file_name", "last.file_id", "last.load_id", "versions")
    )
