"""Ingestion queries that convert dealer sheets, workbooks and fact files into typed facts."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import reshape
from salesloom.operators.date_guessing import guess_week_dates
from salesloom.operators.week_dates import week_headers
from salesloom.plans import folder_etl
from salesloom.plans.fact_reload import run_fact_reload
from salesloom.plans.handover import export_facts
from salesloom.plans.sheet_etl import run_sheet_etl
from salesloom.plans.warehouse import Warehouse
from salesloom.queries.inputs import (
    read_csv_files,
    fact_lines,
    read_facts_to_store,
    read_locale_files,
    read_wide_rows,
    workbook_files,
)
from salesloom.schema import FACT_COLUMNS
from salesloom.sources.sheets import decode_csv_sheets, summarize_file_validation
from salesloom.sources.storage import scratch_path
from salesloom.sources.tables import table_path


def sheet_to_facts_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape wide sheet rows into audited facts and read them back from the fact CSV."""
    output_path = scratch_path(spark, "fact-csv")
    return run_sheet_etl(spark, table_path(data_dir, "sheet_rows"), output_path).facts


def csv_sheet_folder_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from all valid CSV sheets. Weeks, column order and date format vary by sheet."""
    sheets = folder_etl.csv_sheets(read_csv_files(spark, data_dir))
    result = folder_etl.load_sheets(sheets, scratch_path(spark, "csv-sheets"))
    return result.facts.select("file_id", *FACT_COLUMNS)


def workbook_folder_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the first worksheet of each readable, complete workbook."""
    sheets = folder_etl.read_workbook_sheets(workbook_files(spark, data_dir))
    result = folder_etl.load_sheets(sheets, scratch_path(spark, "workbooks"))
    return result.facts.select("file_id", *FACT_COLUMNS)


def audited_folder_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and workbooks and return the audit stored alongside the facts."""
    return _run_audited_load(spark, data_dir).audit


def landing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and workbooks and report the load outcomes of non-empty cells per file."""
    return _run_audited_load(spark, data_dir).losses.drop("file_name")


def tolerant_fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the fact files and count missing, infinite, invalid and loaded values per file."""
    input_path = table_path(data_dir, "fact_lines")
    output_path = scratch_path(spark, "fact-reload")
    return run_fact_reload(spark, input_path, output_path, layout="line-table").accounts


def fact_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all weekly facts with their derived columns to CSV and read them back."""
    return export_facts(
        read_facts_to_store(spark, data_dir), scratch_path(spark, "fact-csv")
    )


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the staging table from fact CSV lines, skipping malformed lines."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    staged_df = warehouse.stage_lines(fact_lines(spark, data_dir))
    return staged_df.select("file_id", "line_no", *FACT_COLUMNS)


def sheet_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV sheet for a supported file extension and the required columns."""
    return summarize_file_validation(decode_csv_sheets(read_csv_files(spark, data_dir)))


def week_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the week headers of valid CSV sheets using each sheet's most common date format."""
    return week_headers(folder_etl.csv_sheets(read_csv_files(spark, data_dir)))


def guessed_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the week headers of all valid CSV sheets, inferring dates if no known format fits."""
    files_df = read_csv_files(spark, data_dir).unionByName(
        read_locale_files(spark, data_dir)
    )
    return guess_week_dates(week_headers(folder_etl.csv_sheets(files_df)))


def unpivot_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sheet rows into one row per numeric week cell."""
    cells_df = reshape.numeric_cells(
        reshape.unpivot_wide_table(read_wide_rows(spark, data_dir))
    )
    return cells_df.select(
        "sheet_id",
        *reshape.ROW_LABEL_COLUMNS,
        "week_raw",
        "cell_value",
        "week_start_date"
    )


def _run_audited_load(spark: SparkSession, data_dir: str) -> folder_etl.FolderEtlResult:
    sheets = folder_etl.read_file_table_sheets(
        read_csv_files(spark, data_dir), workbook_files(spark, data_dir)
    )
    output_path = scratch_path(spark, "folder-load")
    return folder_etl.load_sheets(
        sheets, output_path, folder_etl.MIXED_SOURCE_KEYS, audit=True
    )
