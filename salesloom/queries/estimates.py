"""Approximate queries based on sketches, sampling and bootstrapping."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import sampling, sketches
from salesloom.operators.common import decimals_to_doubles
from salesloom.queries.inputs import read_clean_sales
from salesloom.sources.csv_files import write_csv
from salesloom.sources.storage import scratch_path


def approx_active_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches by country and month, and use them to estimate active segment counts."""
    clean_df = read_clean_sales(spark, data_dir)
    path = scratch_path(spark, "segment-sketches")
    return sketches.active_segments(sketches.store_segment_sketches(clean_df, path))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper margin quantiles per product and country."""
    return sketches.margin_quantiles(read_clean_sales(spark, data_dir))


def heavy_revenue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer segments that each account for at least 0.03% of total revenue."""
    return decimals_to_doubles(
        sketches.heavy_revenue_segments(read_clean_sales(spark, data_dir))
    )


def stratified_fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted sample of 200 facts per country and product, and read it back."""
    sample = sampling.stratified_sample(read_clean_sales(spark, data_dir))
    return write_csv(sample, scratch_path(spark, "sample"))


def margin_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for the margin per country and category."""
    return sampling.margin_bootstrap_interval(read_clean_sales(spark, data_dir))
