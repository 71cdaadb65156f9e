"""Linear trend of total monthly revenue. `monthly_df` is the `monthly_trend` report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.ratios import ratio, rounded_percent, rounded_ratio
from salesloom.functions.statistics import fit_label, is_significant, r_squared
from salesloom.models.lines import summarise_linear_fits, with_linear_fit
from salesloom.models.series import with_month_index
from salesloom.sources.storage import materialize

# Marker and significance labels for the summary row at the end of the stakeholder report.
SUMMARY_MARKER = "MODEL_SUMMARY"
SIGNIFICANT = "SIGNIFICANT (p < 0.05)"
NOT_SIGNIFICANT = "NOT significant (p >= 0.05)"

_MONEY_TYPE = "decimal(30,2)"


def trend_regression(monthly_df: DataFrame) -> DataFrame:
    """Return the trend's coefficients, fit and significance. Empty with fewer than two months."""
    stats_df = summarise_linear_fits(with_linear_fit(with_month_index(monthly_df)))
    return stats_df.filter("n_months >= 2").select(
        "n_months",
        "slope",
        "intercept",
        "r2",
        "mae",
        "slope_se",
        "p_value",
        is_significant("p_value").alias("significant"),
        fit_label("r2").alias("fit_label"),
    )


def trend_residuals(monthly_df: DataFrame) -> DataFrame:
    """Return each month's prediction and residual to the cent, and the residual as % of revenue."""
    fitted_numerator = "denominator * monthly_revenue - residual_numerator"
    predicted = rounded_ratio(fitted_numerator, "denominator", half_even=True)
    residual = rounded_ratio("residual_numerator", "denominator", half_even=True)
    residuals_df = with_linear_fit(with_month_index(monthly_df)).select(
        "year_month",
        "sale_year",
        "sale_month",
        "month_index",
        "monthly_revenue",
        "monthly_gross_profit",
        "mom_growth_pct",
        "rolling_3mo_avg",
        predicted.cast(_MONEY_TYPE).alias("predicted_revenue"),
        residual.cast(_MONEY_TYPE).alias("residual"),
    )
    return residuals_df.withColumn(
        "residual_pct", rounded_percent("residual", "monthly_revenue", half_even=True)
    )


def trend_report(monthly_df: DataFrame) -> DataFrame:
    """Return `trend_residuals` as strings in month order, then a summary row, in one partition.

    The summary row reuses the last three columns for the equation, fit metrics and significance.
    """
    materialized_df = materialize(monthly_df, "months")
    residuals_df = trend_residuals(materialized_df)
    formatted_df = residuals_df.select(
        *(
            (
                _format_fixed_point(name, 2).alias(name)
                if dtype == "double"
                else F.col(name).cast("string")
            )
            for name, dtype in residuals_df.dtypes
        )
    )
    p_value = F.coalesce(_format_fixed_point("p_value", 4), F.lit("nan"))
    equation = F.format_string(
        "intercept=%s slope=%s",
        _format_fixed_point("intercept", 2),
        _format_fixed_point("slope", 2),
    )
    fit_metrics = F.format_string(
        "R2=%s MAE=%s pvalue=%s",
        _format_fixed_point("r2", 4),
        _format_fixed_point("mae", 2),
        p_value,
    )
    significance = F.when(F.col("significant"), f"sig={SIGNIFICANT}").otherwise(
        f"sig={NOT_SIGNIFICANT}"
    )
    summary_df = trend_regression(materialized_df).select(
        F.lit(SUMMARY_MARKER).alias("year_month"),
        equation.alias("predicted_revenue"),
        fit_metrics.alias("residual"),
        significance.alias("residual_pct"),
    )
    report_df = formatted_df.unionByName(summary_df, allowMissingColumns=True)
    return report_df.repartition(1).sortWithinPartitions("year_month")


def parse_trend_report(report_df: DataFrame) -> DataFrame:
    """Parse a stored `trend_report` into numeric and summary text columns, in file order."""
    is_summary = f"year_month = '{SUMMARY_MARKER}'"
    return report_df.withColumn("position", F.monotonically_increasing_id()).selectExpr(
        "row_number() OVER (ORDER BY position) AS row_no",
        "year_month",
        "try_cast(predicted_revenue AS double) AS predicted_revenue",
        "try_cast(residual AS double) AS residual",
        f"if({is_summary}, predicted_revenue, NULL) AS equation_text",
        f"if({is_summary}, residual, NULL) AS quality_text",
        f"if({is_summary}, residual_pct, NULL) AS significance_text",
    )


def trend_chart_series(monthly_df: DataFrame) -> DataFrame:
    """Return the trend chart's actual, fitted, rolling, mean and residual series, in thousands."""
    r2 = r_squared(
        "sum(residual * residual) OVER ()", "sum(deviation * deviation) OVER ()"
    )
    return (
        with_linear_fit(with_month_index(monthly_df))
        .filter("n_months >= 2")
        .select(
            "year_month",
            "month_index",
            ratio("monthly_revenue", "1000").alias("actual_k"),
            F.expr("fitted / 1000 AS fitted_k"),
            F.expr("rolling_3mo_avg / 1000 AS rolling_k"),
            ratio("sum(monthly_revenue) OVER ()", "1000 * n_months").alias("mean_k"),
            F.expr("residual / 1000 AS residual_k"),
            F.expr("residual >= 0 AS at_or_above_fit"),
            r2.alias("r2"),
        )
    )


def _format_fixed_point(column: str, scale: int) -> Column:
    """Format a double to `scale` decimals, with half-even rounding and no scientific notation."""
    return F.bround(column, scale).cast(f"decimal(38,{scale})").cast("string")
