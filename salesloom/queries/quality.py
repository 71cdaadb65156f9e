"""Data quality audits of sheets and facts."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import (
    exclusions,
    fact_audits,
    label_audits,
    margins,
    sheet_audits,
    timeliness,
)
from salesloom.operators.common import decimals_to_doubles
from salesloom.operators.reshape import unpivot_wide_table
from salesloom.plans.warehouse import Warehouse
from salesloom.queries.inputs import (
    allow_list,
    read_clean_sales,
    read_flagged_facts,
    read_staged_facts,
    read_wide_rows,
)
from salesloom.schema import BUSINESS_KEY
from salesloom.sources.storage import scratch_path


def reshape_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's cells by outcome: blank, invalid, missing a key or loaded into a fact."""
    return sheet_audits.reshape_counters(read_wide_rows(spark, data_dir))


def missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets with no valid values for an expected measure."""
    return sheet_audits.missing_measures(read_wide_rows(spark, data_dir))


def rejected_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile non-numeric values in week cells so dealers can correct them."""
    return sheet_audits.rejected_cell_profile(
        unpivot_wide_table(read_wide_rows(spark, data_dir))
    )


def health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the unfiltered facts."""
    return decimals_to_doubles(
        fact_audits.health_audit(read_staged_facts(spark, data_dir))
    )


def null_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each measure, by sheet and overall."""
    return fact_audits.null_rate_audit(read_staged_facts(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys, which may double-count revenue."""
    return decimals_to_doubles(
        fact_audits.duplicate_keys(read_staged_facts(spark, data_dir))
    )


def dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct country, category and sub-category values in the unfiltered facts."""
    return fact_audits.dimension_domains(read_staged_facts(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants to their canonical labels and report the misattributed revenue."""
    return decimals_to_doubles(
        label_audits.label_variants(read_staged_facts(spark, data_dir))
    )


def misfiled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-categories assigned to the wrong category, which appear twice on the scoreboard."""
    return decimals_to_doubles(
        label_audits.misfiled_categories(read_staged_facts(spark, data_dir))
    )


def age_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of unfiltered facts across age bands."""
    return fact_audits.age_band_coverage(read_staged_facts(spark, data_dir))


def measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sheet's revenue and cost against its quantities, unit prices and unit costs."""
    return decimals_to_doubles(
        fact_audits.measure_consistency(read_staged_facts(spark, data_dir))
    )


def dq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize excluded facts and their revenue by exclusion reason."""
    return decimals_to_doubles(exclusions.dq_audit(read_flagged_facts(spark, data_dir)))


def excluded_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write excluded facts and their failed rules to the quarantine table and read it back."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    quarantine_df = warehouse.publish_excluded(
        read_staged_facts(spark, data_dir), allow_list(spark, data_dir)
    )
    return quarantine_df.select(
        *BUSINESS_KEY, "revenue", *exclusions.RULE_FLAGS, "audited"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged revenue to clean revenue by month, including unaudited exclusions."""
    return decimals_to_doubles(
        exclusions.revenue_reconciliation(read_flagged_facts(spark, data_dir))
    )


def sheet_exclusion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sheet's exclusion rate and flag unusually low or high rates."""
    return exclusions.sheet_exclusion_alerts(read_flagged_facts(spark, data_dir))


def scope_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue and margin impact of moving one sub-category into or out of scope."""
    staged_df = read_staged_facts(spark, data_dir)
    return decimals_to_doubles(
        exclusions.scope_change_impact(staged_df, allow_list(spark, data_dir))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean facts whose unit price is an outlier for the product and state."""
    return margins.unit_price_outliers(read_clean_sales(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify months with missing weeks, which could be mistaken for a drop in sales."""
    return decimals_to_doubles(
        timeliness.month_completeness(read_clean_sales(spark, data_dir))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue arrived after the month-end close."""
    return decimals_to_doubles(
        timeliness.late_arrival_report(read_clean_sales(spark, data_dir))
    )
