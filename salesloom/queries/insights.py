"""Analytical queries on margins, customers and markets."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import cohorts, margins, markets
from salesloom.operators.common import decimals_to_doubles
from salesloom.queries.inputs import read_clean_sales
from salesloom.sources.tables import read_table


def margin_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's margin per country with that of the best-performing country."""
    return decimals_to_doubles(margins.margin_matrix(read_clean_sales(spark, data_dir)))


def loss_making_pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold below cost in each state and the price increase needed to break even."""
    return decimals_to_doubles(
        margins.loss_making_pricing_audit(read_clean_sales(spark, data_dir))
    )


def revenue_margin_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sub-categories into quadrants by high or low revenue and margin."""
    return margins.revenue_margin_quadrants(read_clean_sales(spark, data_dir))


def margin_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's margin gap into product mix, price and cost effects."""
    return margins.margin_gap_decomposition(read_clean_sales(spark, data_dir))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-unit earnings and cost by product and country."""
    return decimals_to_doubles(
        margins.unit_economics(read_clean_sales(spark, data_dir))
    )


def cohort_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age bands by spend and compute the gender split within each band."""
    return decimals_to_doubles(
        cohorts.cohort_gender_share(read_clean_sales(spark, data_dir))
    )


def cross_sell_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-margin products to cross-sell to cohorts with low uptake."""
    return decimals_to_doubles(
        cohorts.cross_sell_targets(read_clean_sales(spark, data_dir))
    )


def cross_sell_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue and profit uplift of each cross-sell target and rank the targets."""
    return cohorts.cross_sell_uplift(read_clean_sales(spark, data_dir))


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's sales are in its top states."""
    return decimals_to_doubles(
        markets.state_concentration(read_clean_sales(spark, data_dir))
    )


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer segments needed to reach 80% of each state's revenue."""
    return decimals_to_doubles(
        markets.segment_concentration(read_clean_sales(spark, data_dir))
    )


def revenue_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's revenue per capita and its growth potential up to the country level."""
    populations_df = read_table(spark, data_dir, "state_populations")
    per_capita_df = markets.revenue_per_capita(
        read_clean_sales(spark, data_dir), populations_df
    )
    return decimals_to_doubles(per_capita_df)


def level_shift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the August 2015 revenue level shift to markets, products and genders."""
    return markets.level_shift_drivers(read_clean_sales(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and lifetime value per buyer by cohort and month."""
    return cohorts.cohort_lifetime_value(read_clean_sales(spark, data_dir))
