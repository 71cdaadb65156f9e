"""Goodness-of-fit diagnostics, significance tests and robust regression for revenue trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.statistics import is_significant, r_squared
from salesloom.kernels.huber import huber_line_batches
from salesloom.models.lines import summarise_linear_fits, with_linear_fit
from salesloom.models.series import (
    SERIES_LEVEL_KEYS,
    build_observed_series,
    build_overall_and_country_series,
)
from salesloom.schema import MARKET_COLUMNS


def trend_diagnostics(clean_df: DataFrame) -> DataFrame:
    """Compute the trend's adjusted R-squared and Durbin-Watson statistic, overall and by country.

    A Durbin-Watson statistic well below 2 indicates positively autocorrelated residuals, meaning
    that the linear model misses structure in the data.
    """
    month_window = Window.partitionBy(*SERIES_LEVEL_KEYS).orderBy("month_index")
    fitted_df = with_linear_fit(
        build_overall_and_country_series(clean_df), SERIES_LEVEL_KEYS
    ).withColumn("step", F.col("residual") - F.lag("residual").over(month_window))
    stats_df = summarise_linear_fits(
        fitted_df, SERIES_LEVEL_KEYS, F.expr("sum(step * step) AS squared_steps")
    )
    return stats_df.filter("n_months >= 3").selectExpr(
        *SERIES_LEVEL_KEYS,
        "n_months",
        "r2",
        "1 - (1 - r2) * (n_months - 1) / (n_months - 2) AS adjusted_r2",
        "try_divide(squared_steps, sse) AS durbin_watson",
    )


def trend_form_comparison(clean_df: DataFrame) -> DataFrame:
    """Fit and score linear, quadratic and exponential revenue trends for each category.

    The quadratic term is a polynomial orthogonal to the linear model, so it is fitted to the linear
    residuals. All metrics are computed on the original revenue scale to keep them comparable.
    """
    keys = ["product_category"]
    over_category = "OVER (PARTITION BY product_category)"
    fitted_df = with_linear_fit(build_observed_series(clean_df, keys), keys).filter(
        "n_months >= 4"
    )
    terms_df = fitted_df.selectExpr(
        "*",
        "3 * pow(2 * month_index - n_months - 1, 2) - (pow(n_months, 2) - 1) AS bend",
        "ln(monthly_revenue) AS log_y",
    )
    residuals_df = terms_df.selectExpr(
        *keys,
        "n_months",
        "deviation",
        "residual AS linear",
        f"residual - bend * sum(bend * residual) {over_category} / sum(bend * bend) {over_category} AS quadratic",
        f"""monthly_revenue - exp(regr_intercept(log_y, month_index) {over_category}
                                  + regr_slope(log_y, month_index) {over_category} * month_index) AS log""",
    )
    trend_forms = ["linear", "quadratic", "log"]
    return (
        residuals_df.unpivot(
            [*keys, "n_months", "deviation"], trend_forms, "trend_form", "error"
        )
        .groupBy(*keys, "trend_form", "n_months")
        .agg(
            r_squared("sum(error * error)", "sum(deviation * deviation)").alias("r2"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )


def state_product_trends(clean_df: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit trends by market and sub-category; label significant ones 'growing' or 'declining'."""
    keys = (*MARKET_COLUMNS, "sub_category")
    fitted_df = with_linear_fit(build_observed_series(clean_df, keys), keys).filter(
        F.col("n_months") >= min_months
    )
    direction = F.expr("if(slope > 0, 'growing', 'declining')")
    trend_label = F.when(is_significant("p_value"), direction).otherwise(
        "not significant"
    )
    return summarise_linear_fits(fitted_df, keys).select(
        *keys,
        "n_months",
        "slope",
        "intercept",
        "r2",
        "p_value",
        trend_label.alias("verdict"),
    )


def robust_state_trends(clean_df: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit each market's trend with Huber regression to limit the influence of outlier months.

    The loss is quadratic up to `cutoff` (twice the median absolute OLS residual) and linear beyond
    it. The robust coefficients are computed as offsets from the OLS coefficients.
    """
    ols_df = (
        with_linear_fit(build_observed_series(clean_df, MARKET_COLUMNS), MARKET_COLUMNS)
        .filter(F.col("n_months") >= min_months)
        .groupBy(*MARKET_COLUMNS, "n_months", "slope", "intercept")
        .agg(
            F.expr("2 * median(abs(residual)) AS cutoff"),
            F.expr(
                "sort_array(collect_list((month_index, residual))).residual AS residuals"
            ),
        )
    )
    huber_df = ols_df.mapInArrow(
        huber_line_batches,
        "country string, state string, n_months int, slope double, intercept double, "
        "cutoff double, intercept_shift double, slope_shift double",
    )
    return huber_df.selectExpr(
        *MARKET_COLUMNS,
        "n_months",
        "slope AS ols_slope",
        "cutoff",
        """if(isnan(slope_shift),
              raise_error(concat_ws(' ', 'The robust trend did not converge for', country, state)),
              slope + slope_shift) AS robust_slope""",
        "intercept + intercept_shift AS robust_intercept",
    )
