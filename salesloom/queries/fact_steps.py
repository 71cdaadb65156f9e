"""Individual pipeline steps from sheet to clean table, for tracing a value back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.cells import to_whole_number
from salesloom.operators import cleaning, exclusions, fact_audits, reshape
from salesloom.operators.common import decimals_to_doubles
from salesloom.plans.folder_etl import csv_sheets, read_workbook_sheets
from salesloom.plans.handover import export_facts, read_exported_facts
from salesloom.plans.warehouse import Warehouse
from salesloom.queries.inputs import (
    allow_list,
    read_clean_sales,
    read_csv_files,
    fact_lines,
    read_flagged_facts,
    read_staged_facts,
    read_wide_rows,
    workbook_files,
)
from salesloom.schema import BUSINESS_KEY
from salesloom.sources import sheets
from salesloom.sources.fact_lines import parse_fact_lines
from salesloom.sources.storage import scratch_path
from salesloom.sources.tables import read_table


def wide_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every non-blank week cell in the accepted CSV sheets."""
    sheets_df = csv_sheets(read_csv_files(spark, data_dir))
    return reshape.unpivot_sheets(sheets_df).drop("week_start_date")


def wide_excel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored value of every non-blank week cell in the accepted workbooks."""
    sheets_df = read_workbook_sheets(workbook_files(spark, data_dir))
    return reshape.unpivot_sheets(sheets_df).drop("week_start_date")


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required headers missing from CSV sheets, one row per file and header."""
    decoded = sheets.decode_csv_sheets(read_csv_files(spark, data_dir))
    return decoded.selectExpr(
        "file_id", "explode(split(missing_columns, ',')) AS header_name"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-fact column mapping for each accepted CSV sheet."""
    return sheets.header_mapping(
        sheets.decode_csv_sheets(read_csv_files(spark, data_dir))
    )


def parse_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric cells in CSV sheets by raw week header and parsed date."""
    cells = reshape.unpivot_sheets(csv_sheets(read_csv_files(spark, data_dir)))
    return _count_by(reshape.numeric_cells(cells), "week_raw", "week_start_date")


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric cells by raw text and parsed value."""
    return _count_by(
        reshape.numeric_cells(_read_cells(spark, data_dir)), "cell_text", "cell_value"
    )


def scrub_infinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each numeric cell text to an exact amount, replacing infinities with null."""
    return reshape.scrub_infinities(coerce_values(spark, data_dir), ["cell_value"])


def cast_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct age string in the wide sheet rows with its count and parsed value."""
    age_counts = _count_by(
        read_wide_rows(spark, data_dir).selectExpr("customer_age AS age_text"),
        "age_text",
    )
    return age_counts.withColumn("customer_age", to_whole_number(F.col("age_text")))


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the wide sheet rows into facts, without derived columns."""
    return reshape.pivot_measures(_read_cells(spark, data_dir))


def fact_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts from the wide sheet rows, then read them back using only the path."""
    path = scratch_path(spark, "fact-csv")
    export_facts(pivot_measures(spark, data_dir), path)
    return read_exported_facts(spark, path)


def fact_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of dealer fact files into typed facts, without staging them."""
    facts, _ = parse_fact_lines(fact_lines(spark, data_dir))
    return facts


def rejected_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of dealer fact files with their rejection reasons."""
    _, rejected = parse_fact_lines(fact_lines(spark, data_dir))
    return rejected


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by week, with its reporting year, quarter, month and ISO week number."""
    date_parts = ("sale_year", "sale_quarter", "sale_month", "week_num")
    return _count_by(read_staged_facts(spark, data_dir), "week_start_date", *date_parts)


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by `year_month` and `month_name`."""
    return _count_by(read_staged_facts(spark, data_dir), "year_month", "month_name")


def gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's revenue, cost and gross profit."""
    return read_staged_facts(spark, data_dir).select(
        *BUSINESS_KEY, "revenue", "cost", "gross_profit"
    )


def row_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's gross profit as a percentage of its revenue."""
    return read_staged_facts(spark, data_dir).select(
        *BUSINESS_KEY, "gross_profit", "margin_pct"
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's unfiltered margin and revenue per unit, null on division by zero."""
    return fact_audits.sheet_ratios(read_staged_facts(spark, data_dir))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by customer age and age band."""
    return _count_by(read_staged_facts(spark, data_dir), "customer_age", "age_band")


def geo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by state and `geo_flag`, which marks state values classified as cities."""
    return _count_by(read_staged_facts(spark, data_dir), "state", "geo_flag")


def state_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts with and without a state in each sheet."""
    return _count_by(read_staged_facts(spark, data_dir), "sheet_id", "state_flag")


def health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and totals, without shuffling the facts."""
    columns = read_staged_facts(spark, data_dir).drop("sheet_id", "loaded_at").columns
    return _run_health_audit(spark, data_dir).select(
        "total_rows",
        F.lit(len(columns)).alias("total_columns"),
        "total_revenue",
        "total_gross_profit",
        "overall_margin_pct",
    )


def health_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the flagged row counts from the health audit."""
    count_columns = (
        "null_states",
        "city_states",
        "zero_revenue_rows",
        "null_margin_rows",
    )
    return _run_health_audit(spark, data_dir).select(*count_columns)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the week and age ranges from the health audit."""
    return _run_health_audit(spark, data_dir).select(
        "first_week", "last_week", "min_age", "max_age"
    )


def allowlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the allow-list and return each entry with its count of clean facts."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    allow_list_df = warehouse.publish_allow_list(allow_list(spark, data_dir))
    products = exclusions.scope_change_impact(
        read_staged_facts(spark, data_dir), allow_list_df
    )
    return products.filter("in_scope").selectExpr(
        "sub_category", "eligible_rows AS clean_rows"
    )


def allowlist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose sub-category is on the allow-list, ignoring other cleaning rules."""
    facts = read_table(spark, data_dir, "weekly_facts")
    return cleaning.filter_in_scope(facts, allow_list(spark, data_dir))


def out_of_scope_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that have a sub-category not on the allow-list."""
    facts = read_table(spark, data_dir, "weekly_facts")
    return cleaning.filter_out_of_scope(facts, allow_list(spark, data_dir))


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the clean table, without publishing it."""
    return read_clean_sales(spark, data_dir).drop("loaded_at")


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level facts behind the data quality audit, with their exclusion reasons."""
    audited = read_flagged_facts(spark, data_dir).filter("audited")
    return audited.select(*BUSINESS_KEY, "revenue", "exclusion_reason")


def exclusion_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count excluded facts by sheet and exclusion reason."""
    return _count_by(audit_rows(spark, data_dir), "sheet_id", "exclusion_reason")


def scalar_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged, clean and excluded counts and the exclusion rate in a single row."""
    return exclusions.row_counts(
        read_staged_facts(spark, data_dir), read_clean_sales(spark, data_dir)
    )


def row_count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged, clean and excluded counts, with an alert for an abnormal exclusion rate."""
    return scalar_count_join(spark, data_dir).select("*", exclusions.exclusion_alert())


def row_count_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged, clean and excluded row counts, without building the warehouse."""
    return exclusions.row_count_listing(scalar_count_join(spark, data_dir))


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.unpivot_wide_table(read_wide_rows(spark, data_dir))


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _run_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return decimals_to_doubles(
        fact_audits.health_audit(read_staged_facts(spark, data_dir), source=None)
    )
