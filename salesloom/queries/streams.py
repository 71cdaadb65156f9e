"""Streaming jobs that run until all available data in their source tables is processed."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.common import decimals_to_doubles
from salesloom.queries.inputs import allow_list
from salesloom.sources.storage import scratch_path
from salesloom.sources.tables import read_table, stream_table
from salesloom.streaming.dedup import FactDeduplication
from salesloom.streaming.running_reports import ExclusionMonitor, MonthlyRevenue
from salesloom.streaming.scoreboard import RevisedScoreboard
from salesloom.streaming.sheet_ingest import SheetIngest


def stream_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV sheets into a fact table and aggregate it by file and month."""
    job = SheetIngest(spark, scratch_path(spark, "sheet-ingest"))
    job.catch_up(stream_table(spark, data_dir, "sheet_files", spread=True))
    return decimals_to_doubles(job.read())


def stream_clean_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly facts and aggregate clean sales by month, country and category."""
    job = MonthlyRevenue(
        spark, scratch_path(spark, "monthly-revenue"), allow_list(spark, data_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "weekly_facts"))
    return decimals_to_doubles(job.read())


def stream_dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weekly fact stream into a table with a delivery count per fact."""
    job = FactDeduplication(spark, scratch_path(spark, "distinct-facts"))
    job.catch_up(stream_table(spark, data_dir, "weekly_facts"))
    return job.read()


def stream_exclusion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly facts and count the rows that fail each data quality rule per day."""
    job = ExclusionMonitor(
        spark, scratch_path(spark, "exclusions"), allow_list(spark, data_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "weekly_facts"))
    return job.read()


def stream_revised_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the sub-category ranking from the weekly facts, then apply the revision stream."""
    job = RevisedScoreboard(
        spark, scratch_path(spark, "scoreboard"), allow_list(spark, data_dir)
    )
    job.seed(read_table(spark, data_dir, "weekly_facts"))
    job.catch_up(stream_table(spark, data_dir, "fact_revisions"))
    return decimals_to_doubles(job.read())
