"""Jobs that publish tables, views and exports."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.common import decimals_to_doubles
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.exclusions import row_count_listing
from salesloom.plans.analysis import run_analysis
from salesloom.plans.end_to_end import (
    run_sheets_to_reports,
    sales_by_file_kind,
    sales_on_guessed_dates,
)
from salesloom.plans.exports import (
    sum_clean_revenue,
    reconcile_export_totals,
    export_reports,
)
from salesloom.plans.fact_repair import run_fact_repair
from salesloom.plans.warehouse import CLEAN_TABLE, Warehouse
from salesloom.queries.inputs import (
    allow_list,
    read_clean_sales,
    read_csv_files,
    read_facts_to_store,
    read_locale_files,
    workbook_files,
)
from salesloom.sources.storage import scratch_path
from salesloom.sources.tables import table_path


def clean_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table from the weekly facts and read it back."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    staged_df = with_derived_columns(read_facts_to_store(spark, data_dir))
    return warehouse.publish_clean(staged_df, allow_list(spark, data_dir))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables and six views, and reconcile the tables' row counts."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.set_up(read_facts_to_store(spark, data_dir), allow_list(spark, data_dir))
    return row_count_listing(warehouse.row_counts())


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four dashboard reports and read back each one's row count and total revenue."""
    clean_df = read_clean_sales(spark, data_dir)
    exports = export_reports(clean_df, scratch_path(spark, "exports"))
    return decimals_to_doubles(
        reconcile_export_totals(exports, sum_clean_revenue(clean_df))
    )


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the fact CSV lines and return a single-row summary."""
    work_dir = scratch_path(spark, "analysis")
    return run_analysis(
        spark,
        table_path(data_dir, "fact_lines"),
        allow_list(spark, data_dir),
        f"{work_dir}/warehouse",
        f"{work_dir}/exports",
        layout="line-table",
    )


def sheets_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on CSV sheets and workbooks and aggregate clean sales by file type."""
    warehouse = run_sheets_to_reports(
        read_csv_files(spark, data_dir),
        workbook_files(spark, data_dir),
        allow_list(spark, data_dir),
        scratch_path(spark, "sheets-to-reports"),
    )
    return decimals_to_doubles(sales_by_file_kind(warehouse.table(CLEAN_TABLE)))


def date_fallback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on sheets with localized dates and report revenue on inferred dates."""
    warehouse = run_sheets_to_reports(
        read_locale_files(spark, data_dir),
        None,
        allow_list(spark, data_dir),
        scratch_path(spark, "local-dates"),
        guess_dates=True,
    )
    return decimals_to_doubles(sales_on_guessed_dates(warehouse.table(CLEAN_TABLE)))


def fact_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair spellings, categories and amounts, republish the clean table and list the changes."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    result = run_fact_repair(
        warehouse, read_facts_to_store(spark, data_dir), allow_list(spark, data_dir)
    )
    return result.changes.drop("old")
