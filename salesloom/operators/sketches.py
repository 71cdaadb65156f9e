"""Sketches and other bounded-size aggregates that avoid sorting or shuffling every fact."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.ratios import percent
from salesloom.functions.sums import exact_sum
from salesloom.operators.joins import fingerprint
from salesloom.schema import DIMENSIONS, MARKET_COLUMNS
from salesloom.session import with_settings
from salesloom.sources.storage import materialize, write_parquet

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# By default a task keeps 128 sketches in memory, then falls back to sort-based aggregation.
_IN_MEMORY_SKETCH_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def segment_sketches(clean: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the active customer segments per country and month."""
    segment_hash = fingerprint(("sheet_id", *DIMENSIONS))
    sketches = clean.groupBy("country", month_start()).agg(
        F.hll_sketch_agg(segment_hash, _HLL_LG_CONFIG_K).alias("sketch")
    )
    return sketches.select("country", year_month(), "sketch")


def store_segment_sketches(clean: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the `segment_sketches` and return them read back from storage."""
    with with_settings(clean.sparkSession, _IN_MEMORY_SKETCH_CONF):
        return write_parquet(segment_sketches(clean), path, replace=True)


def active_segments(sketches: DataFrame) -> DataFrame:
    """Estimate distinct segments per month and for 'all' months, using only the sketches.

    To estimate any other period, filter the sketches to its months first.
    """
    period = F.explode(F.array("year_month", F.lit("all"))).alias("period")
    return (
        sketches.select("country", period, "sketch")
        .groupBy("country", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_segments"))
    )


def margin_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of row margins by country and sub-category."""
    percentiles = F.percentile_approx(
        percent("gross_profit", "revenue"), [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
    )
    aggregated = (
        clean.filter("cost IS NOT NULL")
        .groupBy("country", "sub_category")
        .agg(F.count("*").alias("n_rows"), percentiles.alias("points"))
    )
    flattened = aggregated.selectExpr(
        "*", "points[0] AS p05", "points[1] AS p50", "points[2] AS p95"
    )
    with with_settings(clean.sparkSession, _IN_MEMORY_SKETCH_CONF):
        return materialize(flattened.drop("points"), "margin-quantiles")


def heavy_revenue_segments(
    clean: DataFrame, min_share: Decimal = Decimal("0.0003")
) -> DataFrame:
    """Return the customer segments that account for at least `min_share` of total revenue.

    Segment cardinality does not grow with dealers or weeks, so even exact sums are bounded in
    size. The grand total reuses the same shuffle, so the facts are scanned once.
    """
    segments = clean.groupBy(
        *MARKET_COLUMNS, "sub_category", "customer_gender", "customer_age"
    ).agg(exact_sum("revenue").alias("estimated_revenue"))
    total_revenue = segments.select(F.sum("estimated_revenue")).scalar()
    return segments.withColumn("overall_revenue", total_revenue).filter(
        F.col("estimated_revenue") >= F.col("overall_revenue") * F.lit(min_share)
    )
