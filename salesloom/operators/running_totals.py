"""Exact running totals within groups that may be too large for one task.

A window function sorts a whole group in a single task. To avoid this, each group is split into
range buckets (the `band` column). One window runs over the bucket totals, and a second runs only
within the buckets that survive pruning.

For each weight column `w`, the output adds `w_before` (the sum over all preceding rows in the
group) and `w_total` (the group total). Callers filter rows with a SQL predicate on `w`, `w_before`
and `w_total`. The same predicate prunes buckets, so it must hold for a bucket whenever it holds for
any of its rows, for example "this range contains the median".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.joins import join_lookup
from salesloom.sources.storage import materialize


def sqrt_bucket(column: str) -> Column:
    """Bucket an amount column by the square root of its value in cents.

    Both the bucket count and the bucket width grow with the square root of the amount: below one
    million, there are 10,000 buckets of at most 20,000 distinct cent values.
    """
    return F.expr(f"floor(signum({column}) * sqrt(abs(double({column})) * 100))")


def filter_by_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    band: Column,
    weights: Sequence[str],
    wanted: str,
) -> DataFrame:
    """Filter rows by the `wanted` predicate on running totals ordered by `band`, then `order`.

    Rows of a group that tie on `order` are merged and their weights summed. `df` is read twice.
    """
    bucketed_df = df.withColumn("band", band)
    weight_aggs = [F.sum(weight).alias(weight) for weight in weights]
    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "band").orderBy(*order)
    bucket_exprs, row_exprs = {}, {}
    for weight in weights:
        before_column = f"{weight}_before"
        bucket_exprs[f"{weight}_total"] = F.sum(weight).over(group_window)
        bucket_exprs[before_column] = F.sum(weight).over(
            group_window.orderBy("band")
        ) - F.col(weight)
        row_exprs[before_column] = F.sum(weight).over(bucket_window) + F.expr(
            f"{before_column} - {weight}"
        )
    buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(*weight_aggs)
        .withColumns(bucket_exprs)
        .filter(wanted)
    )
    return (
        join_lookup(bucketed_df, buckets_df.drop(*weights), [*keys, "band"])
        .groupBy(*keys, "band", *order, *bucket_exprs)
        .agg(*weight_aggs)
        .withColumns(row_exprs)
        .filter(wanted)
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of an amount column for each group, ignoring nulls.

    For each percentile P, `pP` is the smallest value with at least P% of the group at or below it,
    and `pP_upper` the smallest with more than P%. The median is the mean of `p50` and `p50_upper`.
    """
    histogram_df = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("n"))
    )
    predicates = {
        percentile: f"{percentile} * n_total BETWEEN 100 * n_before AND 100 * (n_before + n)"
        for percentile in percentiles
    }
    boundary_df = filter_by_running_total(
        materialize(histogram_df, "histogram"),
        keys,
        order=[column],
        band=sqrt_bucket(column),
        weights=["n"],
        wanted=" OR ".join(predicates.values()),
    )
    bound_aggs = []
    for percentile, predicate in predicates.items():
        bound_aggs.append(
            F.expr(f"min(if({predicate}, {column}, NULL)) AS p{percentile}")
        )
        bound_aggs.append(
            F.expr(f"max(if({predicate}, {column}, NULL)) AS p{percentile}_upper")
        )
    return boundary_df.groupBy(*keys).agg(*bound_aggs)
