"""Structural break tests and change point detection for monthly revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.ratios import ratio
from salesloom.functions.statistics import is_significant
from salesloom.models.lines import with_linear_fit
from salesloom.models.series import (
    SERIES_LEVEL_KEYS,
    build_zero_filled_series,
    build_observed_series,
    build_overall_and_country_series,
)
from salesloom.operators.markets import SHIFT_MONTH
from salesloom.schema import MARKET_COLUMNS


def chow_break_test(sales: DataFrame, break_month: date = SHIFT_MONTH) -> DataFrame:
    """Run a Chow test for a break in the linear trend at `break_month`, overall and by country."""
    pooled = with_linear_fit(
        build_overall_and_country_series(sales), SERIES_LEVEL_KEYS
    ).withColumns(
        {"pooled_residual": F.col("residual"), "regime": _regime_label(break_month)}
    )
    residual_stats = (
        with_linear_fit(pooled, [*SERIES_LEVEL_KEYS, "regime"])
        .groupBy(*SERIES_LEVEL_KEYS)
        .agg(
            F.expr("int(count_if(regime = 'before')) AS n_before"),
            F.expr("int(count_if(regime = 'after')) AS n_after"),
            F.expr("sum(pooled_residual * pooled_residual) AS sse_pooled"),
            F.expr("sum(residual * residual) AS sse_split"),
        )
        .filter("n_before >= 3 AND n_after >= 3")
    )
    half_dof = "((n_before + n_after - 4) / 2)"
    # With two numerator degrees of freedom, the F distribution's tail has a closed form.
    return residual_stats.selectExpr(
        "*",
        f"{half_dof} * try_divide(sse_pooled - sse_split, sse_split) AS f_stat",
        f"pow(try_divide(greatest(sse_pooled, sse_split), sse_split), -{half_dof}) AS p_value",
    ).withColumn("has_break", is_significant("p_value"))


def piecewise_trend(sales: DataFrame, break_month: date = SHIFT_MONTH) -> DataFrame:
    """Fit separate linear trends to total monthly revenue before and from `break_month`."""
    series = build_observed_series(sales).withColumn(
        "regime", _regime_label(break_month)
    )
    return with_linear_fit(series, ["regime"]).selectExpr(
        "year_month",
        "month_index",
        "regime",
        "monthly_revenue",
        "slope",
        "intercept",
        "fitted AS predicted_revenue",
        "residual",
    )


def break_month_search(sales: DataFrame) -> DataFrame:
    """Find the month of each market's revenue level shift and the share of variance it explains."""
    splits = with_best_split(
        build_zero_filled_series(sales, MARKET_COLUMNS), MARKET_COLUMNS
    )
    market_window = Window.partitionBy(*MARKET_COLUMNS)
    sst = F.expr(
        "sum(pow(n_months * monthly_revenue - revenue_total, 2) / pow(n_months, 2))"
    )
    return (
        splits.withColumn("sst", sst.over(market_window))
        .filter("month_index = split_index")
        .select(
            *MARKET_COLUMNS,
            F.col("year_month").alias("break_month"),
            ratio("revenue_before", "months_before").alias("mean_before"),
            ratio("revenue_total - revenue_before", "n_months - months_before").alias(
                "mean_after"
            ),
            ratio("gain", "sst").alias("explained_share"),
        )
    )


def with_best_split(
    series: DataFrame, keys: Sequence[str], min_before: int = 3, min_after: int = 3
) -> DataFrame:
    """Add `split_index`, the best level-shift point of each series from `build_zero_filled_series`.

    Each row is evaluated as the start of the second segment. A single running sum gives its `gain`,
    the reduction in squared error relative to one overall mean. Ties go to the earliest month, and
    series too short to split get null.
    """
    series_window = Window.partitionBy(*keys)
    prior_window = series_window.orderBy("month_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_totals = series.withColumns(
        {
            "months_before": F.expr("month_index - 1L"),
            "revenue_before": F.sum("monthly_revenue").over(prior_window),
            "revenue_total": F.sum("monthly_revenue").over(series_window),
        }
    )
    # Square the difference in whole cents so that equally good splits tie exactly.
    gain = F.expr(
        f"""CASE WHEN months_before BETWEEN {min_before} AND n_months - {min_after} THEN
                pow(100 * (n_months * revenue_before - months_before * revenue_total), 2)
                / (10000 * n_months * months_before * (n_months - months_before))
            END"""
    )
    rank_window = series_window.orderBy(F.desc("gain"), "month_index")
    split_index = F.expr("first(if(gain IS NULL, NULL, month_index))").over(rank_window)
    return with_totals.withColumn("gain", gain).withColumn("split_index", split_index)


def _regime_label(break_month: date) -> Column:
    return F.when(F.col("month") < F.lit(break_month), "before").otherwise("after")
