"""Reshape a table of wide sheet rows into the fact CSV, and report dropped data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from salesloom.operators.reshape import standardise_column_names
from salesloom.operators.sheet_audits import reshape_with_drop_counts
from salesloom.plans.handover import audit_and_export, format_metrics
from salesloom.session import run_concurrently
from salesloom.sources.storage import require_input, repartition_if_few_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetEtlResult:
    """Facts read back from storage, with their health summary, audit report and drop counts."""

    facts: DataFrame
    health: Row
    audit: DataFrame
    losses: Row


def run_sheet_etl(
    spark: SparkSession, input_path: str, output_path: str
) -> SheetEtlResult:
    """Convert the Parquet table of wide rows at `input_path` to a fact CSV at `output_path`.

    The job fails before writing if the input or a required column is missing.
    """
    require_input(spark, input_path)
    wide_df = standardise_column_names(
        repartition_if_few_files(spark.read.parquet(input_path), input_path)
    )
    facts, drop_counts_df = reshape_with_drop_counts(wide_df)
    audited, drop_counts = run_concurrently(
        spark,
        lambda: audit_and_export(facts, output_path, ["sheet_id"]),
        drop_counts_df.first,
    )
    log.info("Reshape: %s", format_metrics(drop_counts))
    for measure, sheet_count in sorted(drop_counts.sheets_lacking.items()):
        if sheet_count:
            log.warning("%d sheets have no value for %s", sheet_count, measure)
    return SheetEtlResult(*audited, drop_counts)
