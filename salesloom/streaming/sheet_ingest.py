"""Ingest incoming CSV sheets into the fact table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.sums import totals
from salesloom.operators.date_guessing import guessed_headers, with_guessed_dates
from salesloom.plans.folder_etl import csv_sheets, sheets_to_facts
from salesloom.schema import SHEET_AMOUNT_TYPE, fact_ddl
from salesloom.sources.sheets import reject_skipped_files, refused_files
from salesloom.sources.versioned import VersionedTable
from salesloom.streaming.job import StreamingJob


class SheetIngest(StreamingJob):
    """Appends facts from a file stream to the fact table and quarantines rejected files.

    With `guess_dates`, dates are inferred from week headers in any locale and recorded in a
    separate table.
    """

    def __init__(self, spark: SparkSession, path: str, *, guess_dates: bool = False):
        super().__init__(spark, path)
        self.guess_dates = guess_dates
        self.guesses = VersionedTable(
            spark,
            f"{path}/guessed_headers",
            "file_id bigint, column_no int, week_raw string, week_start_date date",
        )
        self.facts = VersionedTable(
            spark, f"{path}/facts", f"file_id bigint, {fact_ddl(SHEET_AMOUNT_TYPE)}"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            "file_id bigint, file_name string, received_at timestamp, "
            "reason string, missing_columns string",
        )

    def commit(self, batch: DataFrame, change: str) -> None:
        sheets_df = csv_sheets(batch)
        if self.guess_dates:
            inferred_dates_df = guessed_headers(sheets_df)
            self.guesses.append(inferred_dates_df, change)
            sheets_df = with_guessed_dates(sheets_df, inferred_dates_df)
        self.facts.append(sheets_to_facts(sheets_df), change)
        self.quarantine.append(refused_files(sheets_df).distinct(), change)

    def refuse(self, skipped_files_df: DataFrame) -> None:
        """Quarantine landing files reported by `find_skipped_files`, which the stream never reads."""
        new_rejects_df = refused_files(reject_skipped_files(skipped_files_df)).join(
            self.quarantine.read(), "file_id", "left_anti"
        )
        if not new_rejects_df.isEmpty():
            self.quarantine.append(new_rejects_df)

    def read(self) -> DataFrame:
        """Return row counts and totals of the stored facts by file and month."""
        grouped = self.facts.read().groupBy("file_id", month_start())
        totals_df = grouped.agg(
            F.count("*").alias("fact_rows"), *totals("revenue", "cost", "quantity")
        )
        return totals_df.select(
            "file_id",
            year_month(),
            "fact_rows",
            "total_revenue",
            "total_cost",
            "total_quantity",
        )
