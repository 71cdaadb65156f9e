"""Queries that update stored tables incrementally, without a full rebuild."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators import revisions
from salesloom.operators.common import decimals_to_doubles
from salesloom.plans.fact_store import FactStore
from salesloom.plans.sheet_reload import SheetStore
from salesloom.plans.state_report import IncrementalStateReport
from salesloom.queries.inputs import (
    allow_list,
    read_clean_sales,
    read_csv_files,
    read_staged_facts,
)
from salesloom.sources.storage import scratch_path
from salesloom.sources.tables import read_table

# Cutoff timestamps that split facts and files into consecutive loads.
FACT_LOAD_CUTOFFS = (datetime(2016, 1, 1, tzinfo=UTC), datetime(2016, 6, 1, tzinfo=UTC))
FILE_LOAD_CUTOFFS = (datetime(2016, 1, 1, tzinfo=UTC),)


def fact_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly facts, upsert the dealer revisions, and return the resulting table."""
    store = FactStore(spark, scratch_path(spark, "fact-store"))
    store.load(read_table(spark, data_dir, "weekly_facts"))
    store.merge(read_table(spark, data_dir, "fact_revisions"))
    return store.read()


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of revisions on previously reported revenue per country and month."""
    impact = revisions.restatement_impact(
        read_staged_facts(spark, data_dir),
        read_table(spark, data_dir, "fact_revisions"),
        allow_list(spark, data_dir),
    )
    return decimals_to_doubles(impact)


def incremental_state_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored state report from three batches in arrival order, and return it."""
    report = IncrementalStateReport(spark, scratch_path(spark, "state-report"))
    batches = _split_by_arrival(
        read_clean_sales(spark, data_dir), "loaded_at", FACT_LOAD_CUTOFFS
    )
    for load_no, batch in enumerate(batches, start=1):
        report.apply_load(load_no, batch)
    return decimals_to_doubles(report.read())


def latest_sheet_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV sheets in two batches, and summarise each sheet's current version."""
    store = SheetStore(spark, scratch_path(spark, "sheet-store"))
    files = read_csv_files(spark, data_dir)
    for batch in _split_by_arrival(files, "received_at", FILE_LOAD_CUTOFFS):
        store.load(batch)
    return decimals_to_doubles(store.summary())


def _split_by_arrival(
    df: DataFrame, timestamp_column: str, cutoffs: tuple[datetime, ...]
) -> list[DataFrame]:
    batches = []
    for cutoff in cutoffs:
        batches.append(df.filter(F.col(timestamp_column) < F.lit(cutoff)))
        df = df.filter(F.col(timestamp_column) >= F.lit(cutoff))
    return [*batches, df]
