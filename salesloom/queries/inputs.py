"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.cleaning import clean_facts, with_rule_flags
from salesloom.operators.derive import with_derived_columns
from salesloom.sources.tables import read_table


def read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of wide-format sheets that share a common layout."""
    return read_table(spark, data_dir, "sheet_rows", spread=True)


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV sheets, one row per file."""
    return read_table(spark, data_dir, "sheet_files", spread=True)


def read_locale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV sheets that use locale-specific date formats."""
    return read_table(spark, data_dir, "locale_sheet_files", spread=True)


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw workbooks, one row per file."""
    return read_table(spark, data_dir, "workbook_files", spread=True)


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of dealer fact CSV files with their line numbers."""
    return read_table(spark, data_dir, "fact_lines", spread=True)


def read_facts_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly facts without the load timestamp, for jobs that write the full dataset."""
    return read_table(spark, data_dir, "weekly_facts", spread=True).drop("loaded_at")


def allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allow list of in-scope sub-categories."""
    return read_table(spark, data_dir, "allowed_sub_categories")


def read_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weekly facts and add derived columns. Spark prunes any that are unused."""
    return with_derived_columns(read_table(spark, data_dir, "weekly_facts"))


def read_flagged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weekly facts and flag the data quality rules each one fails."""
    return with_rule_flags(
        read_staged_facts(spark, data_dir), allow_list(spark, data_dir)
    )


def read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly facts that pass all data quality rules."""
    return clean_facts(read_staged_facts(spark, data_dir), allow_list(spark, data_dir))
