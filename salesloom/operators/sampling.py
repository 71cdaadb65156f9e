"""Sampling and resampling of clean facts.

Randomness is derived from a hash of each row's content, never from its position, so results are
deterministic across repartitioning and task retries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.ratios import percent
from salesloom.functions.sums import sums
from salesloom.kernels.resampling import resampled_sums
from salesloom.operators.joins import fingerprint
from salesloom.operators.running_totals import filter_by_running_total
from salesloom.schema import FACT_COLUMNS

_STRATUM_KEYS = ("country", "sub_category")

# Hash buckets per sampled row in a stratum. Only buckets that contain a sampled row are shuffled,
# which is at most one bucket in this many.
_BUCKETS_PER_DRAW = 20


def stratified_sample(clean: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample exactly `size` facts per country and sub-category (all if fewer), with sample weights.

    Uses systematic sampling in hash order with a random offset, so every row in a stratum has the
    same inclusion probability. Duplicate rows are adjacent and are sampled in proportion to their
    count. The first pass counts the rows in each hash bucket; the second sorts only the buckets
    that contain a sampled row.
    """
    columns = ("sheet_id", *FACT_COLUMNS)
    hashed = clean.select(
        *columns, fingerprint(columns, seed).alias("ticket"), F.expr("1 AS copies")
    )
    sample_size = f"least(copies_total, {size})"
    offset = f"pmod(xxhash64({seed}, {', '.join(_STRATUM_KEYS)}), copies_total)"
    # A row is drawn whenever (position * sample_size + offset) crosses a multiple of the stratum
    # size. This counts the draws in a range of rows: either a bucket or one row's duplicates.
    draw_count = (
        f"((copies_before + copies) * {sample_size} + {offset}) div copies_total"
        f" - (copies_before * {sample_size} + {offset}) div copies_total"
    )
    sampled = filter_by_running_total(
        hashed,
        _STRATUM_KEYS,
        order=[
            "ticket",
            *(column for column in columns if column not in _STRATUM_KEYS),
        ],
        band=F.pmod("ticket", F.lit(size * _BUCKETS_PER_DRAW)),
        weights=["copies"],
        wanted=f"{draw_count} > 0",
    )
    return sampled.selectExpr("*", f"explode(sequence(1, {draw_count}))").selectExpr(
        *columns,
        "copies_total AS stratum_rows",
        f"copies_total / {sample_size} AS sample_weight",
    )


def margin_bootstrap_interval(
    clean: DataFrame, resamples: int = 320, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the margin of each country and category.

    A Poisson bootstrap gives each row an independent random weight in each resample, so a group of
    any size is resampled in parallel and only its partial sums are combined. Rows with equal
    amounts are aggregated first and draw a single combined weight.
    """
    keys = ("country", "product_category")
    rows = clean.select(*keys, "revenue", F.zeroifnull("gross_profit").alias("profit"))
    group_totals = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *sums("profit", "revenue")
    )
    amount_counts = rows.groupBy(
        fingerprint(keys).alias("group_id"), "profit", "revenue"
    ).count()
    seeded = amount_counts.select(
        "group_id",
        fingerprint(("group_id", "profit", "revenue"), seed).alias("seed"),
        F.col("count").alias("copies"),
        F.expr("rint(double(profit) * 100) AS profit"),
        F.expr("rint(double(revenue) * 100) AS revenue"),
    )
    partial_sums = seeded.sortWithinPartitions("group_id", "copies").mapInArrow(
        partial(resampled_sums, resamples=resamples),
        "group_id bigint, resample bigint, profit double, revenue double",
    )
    intervals = (
        partial_sums.groupBy("group_id", "resample")
        .agg(percent("sum(profit)", "sum(revenue)").alias("margin"))
        .groupBy("group_id")
        .agg(F.percentile("margin", [0.025, 0.975]).alias("ends"))
    )
    return (
        group_totals.withColumn("group_id", fingerprint(keys))
        .join(intervals, "group_id")
        .withColumn("margin_pct", percent("profit", "revenue"))
        .selectExpr(
            *keys, "n_rows", "margin_pct", "ends[0] AS low_pct", "ends[1] AS high_pct"
        )
    )
