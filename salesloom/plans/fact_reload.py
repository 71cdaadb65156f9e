"""Reload fact files from disk and report the outcome of every numeric value."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from salesloom.errors import SalesloomError
from salesloom.plans.handover import validate_exported_facts
from salesloom.session import run_concurrently
from salesloom.sources.csv_files import write_csv
from salesloom.sources.fact_lines import (
    validate_fact_lines,
    split_valid_and_rejected,
    value_accounts,
)
from salesloom.sources.large_files import read_numbered_lines
from salesloom.sources.storage import (
    materialize,
    require_input,
    repartition_if_few_files,
    write_parquet,
)
from salesloom.sources.tables import SCHEMAS

# Supported inputs: the fact CSV written by a reshape job, dealers' own twelve-column CSV files,
# or a Parquet table of those files' numbered lines.
INPUT_LAYOUTS = ("fact-csv", "dealer-csv", "line-table")


class ReloadResult(NamedTuple):
    """The outputs of a reload, read back from storage."""

    facts: DataFrame
    quarantine: DataFrame
    accounts: DataFrame


def read_fact_files(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read and validate the lines of fact files. Shared by the reload, analysis and audit jobs."""
    require_input(spark, path)
    if layout == "fact-csv":
        return validate_exported_facts(spark, path)
    if layout == "dealer-csv":
        return validate_fact_lines(read_numbered_lines(spark, [path]))
    if layout == "line-table":
        lines = spark.read.schema(SCHEMAS["fact_lines"]).parquet(path)
        return validate_fact_lines(repartition_if_few_files(lines, path))
    raise SalesloomError(
        f"No layout {layout!r}. The layouts are: {', '.join(INPUT_LAYOUTS)}"
    )


def run_fact_reload(
    spark: SparkSession, input_path: str, output_path: str, layout: str = "fact-csv"
) -> ReloadResult:
    """Overwrite the typed `facts/`, `quarantine/` and `value_accounts/` under `output_path`."""
    validated = materialize(read_fact_files(spark, input_path, layout), "judged-lines")
    facts, rejected = split_valid_and_rejected(validated)
    # In the fact CSV, `file_id` identifies the dealer's source sheet, not the file being read.
    outcome_counts = value_accounts(
        validated, "file_name" if layout == "fact-csv" else "file_id"
    )
    outputs = run_concurrently(
        spark,
        lambda: write_parquet(facts, f"{output_path}/facts", replace=True),
        lambda: write_csv(rejected.hint("rebalance"), f"{output_path}/quarantine"),
        lambda: write_parquet(
            outcome_counts, f"{output_path}/value_accounts", replace=True
        ),
    )
    return ReloadResult(*outputs)
