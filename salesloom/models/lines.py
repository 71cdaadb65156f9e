"""Least-squares regression of `monthly_revenue` on `month_index`, for many series at once.

The index consists of consecutive integers, so each residual is computed as an exact decimal over
n(n^2 - 1) before conversion to a double. A perfect fit therefore has residuals of exactly zero, and
rounding error cannot make it appear highly significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.ratios import ratio
from salesloom.functions.statistics import r_squared, student_t_p_value


def with_linear_fit(series_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each series' linear fit to its rows. A single-month series has slope 0 and residual 0.

    Adds `n_months`, `slope`, `intercept`, `fitted`, `residual`, `deviation` (from the series
    mean), and the exact residual as `residual_numerator` over `denominator`.
    """
    series_window = Window.partitionBy(*keys)
    sums_df = series_df.withColumns(
        {
            "n_months": F.count("*").over(series_window),
            "ends": F.min("month_index").over(series_window)
            + F.max("month_index").over(series_window),
            "sum_y": F.sum("monthly_revenue").over(series_window),
            "sum_xy": F.expr("sum(month_index * monthly_revenue)").over(series_window),
        }
    )
    # With u = 2x - ends, which sums to zero, the slope is 6 sum(uy) / n(n^2 - 1). These SQL
    # fragments are the numerators of half the slope, the intercept and the fitted value.
    half_slope_numerator = "3 * (2 * sum_xy - ends * sum_y)"
    intercept_numerator = (
        f"greatest(n_months * n_months - 1, 1) * sum_y - ends * {half_slope_numerator}"
    )
    fitted_numerator = (
        f"{intercept_numerator} + 2 * month_index * {half_slope_numerator}"
    )
    exact_residuals_df = sums_df.withColumn(
        "denominator", F.expr("greatest(n_months * (n_months * n_months - 1), 1)")
    ).withColumn(
        "residual_numerator",
        F.expr(f"denominator * monthly_revenue - ({fitted_numerator})"),
    )
    return exact_residuals_df.withColumns(
        {
            "slope": _divide_to_double(f"2 * {half_slope_numerator}"),
            "intercept": _divide_to_double(intercept_numerator),
            "fitted": _divide_to_double(
                "denominator * monthly_revenue - residual_numerator"
            ),
            "residual": _divide_to_double("residual_numerator"),
            "deviation": ratio("n_months * monthly_revenue - sum_y", "n_months"),
            "n_months": F.expr("int(n_months)"),
        }
    ).drop("ends", "sum_y", "sum_xy")


def summarise_linear_fits(
    fitted_df: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate `with_linear_fit` output to one row per series, including any `extra_aggs`.

    The result has `n_months`, `slope`, `intercept`, `sse`, `r2`, `mae`, `slope_se` (null with fewer
    than three months) and the slope's two-sided `p_value` (also null for an exact fit).
    """
    stats_df = fitted_df.groupBy(*keys, "n_months", "slope", "intercept").agg(
        F.expr("sum(residual * residual) AS sse"),
        F.expr("sum(deviation * deviation) AS sst"),
        F.expr("avg(abs(residual)) AS mae"),
        *extra_aggs,
    )
    index_sum_squares_sql = "(pow(n_months, 3) - n_months) / 12"
    slope_se = F.expr(
        f"if(n_months > 2, sqrt(sse / (n_months - 2) / ({index_sum_squares_sql})), NULL)"
    )
    return stats_df.withColumns(
        {"r2": r_squared("sse", "sst"), "slope_se": slope_se}
    ).withColumn(
        "p_value", student_t_p_value("try_divide(slope, slope_se)", "n_months - 2")
    )


def _divide_to_double(numerator: str) -> Column:
    """Divide an exact numerator by `denominator`, in whole cents so the result is rounded once."""
    return ratio(f"({numerator}) * 100", "denominator * 100")
