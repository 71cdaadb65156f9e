"""Queries for the standard reports and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import markets, reports
from salesloom.operators.common import decimals_to_doubles
from salesloom.queries.inputs import read_clean_sales


def state_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, cost, profit, margin and mean unit amounts by state and product."""
    return decimals_to_doubles(
        reports.state_financials(read_clean_sales(spark, data_dir))
    )


def subcategory_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sub-categories by revenue, overall and within category, and report their margins."""
    return decimals_to_doubles(
        reports.subcategory_scoreboard(read_clean_sales(spark, data_dir))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and margin, with growth rates and a rolling average."""
    return decimals_to_doubles(reports.monthly_trend(read_clean_sales(spark, data_dir)))


def demographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by age band, gender and product."""
    return decimals_to_doubles(
        reports.demographic_summary(read_clean_sales(spark, data_dir))
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country and product, with each product's share of country revenue."""
    return decimals_to_doubles(
        reports.country_summary(read_clean_sales(spark, data_dir))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-level KPIs across all clean sales."""
    return decimals_to_doubles(reports.kpi_summary(read_clean_sales(spark, data_dir)))


def calendar_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals by year, quarter and month at global, country and state level."""
    return decimals_to_doubles(
        markets.calendar_drilldown(read_clean_sales(spark, data_dir))
    )


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth by state and sub-category, zero-filling months with no sales."""
    return decimals_to_doubles(
        markets.state_monthly_growth(read_clean_sales(spark, data_dir))
    )


def top_sub_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling sub-categories per state and quarter."""
    return decimals_to_doubles(
        markets.top_sub_categories_per_state(read_clean_sales(spark, data_dir))
    )
