"""Trends, structural breaks and forecasts of monthly revenue."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.models import breaks, forecast_intervals, forecasts, trend, trend_checks
from salesloom.operators.common import decimals_to_doubles
from salesloom.operators.reports import monthly_trend
from salesloom.plans.exports import export_trend_model
from salesloom.queries.inputs import read_clean_sales
from salesloom.sources.storage import scratch_path


def trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly revenue and return its slope, fit metrics and significance."""
    return trend.trend_regression(monthly_trend(read_clean_sales(spark, data_dir)))


def trend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's residual from the linear trend."""
    return decimals_to_doubles(
        trend.trend_residuals(monthly_trend(read_clean_sales(spark, data_dir)))
    )


def trend_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stakeholder trend report and read it back."""
    monthly_df = monthly_trend(read_clean_sales(spark, data_dir))
    return trend.parse_trend_report(
        export_trend_model(monthly_df, scratch_path(spark, "exports"))
    )


def trend_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for the trend chart."""
    return trend.trend_chart_series(monthly_trend(read_clean_sales(spark, data_dir)))


def trend_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend's adjusted fit and residual autocorrelation, overall and by country."""
    return trend_checks.trend_diagnostics(read_clean_sales(spark, data_dir))


def trend_form_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear, quadratic and exponential fits to each category's revenue."""
    return trend_checks.trend_form_comparison(read_clean_sales(spark, data_dir))


def state_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify significant growth or decline by state and sub-category."""
    return trend_checks.state_product_trends(read_clean_sales(spark, data_dir))


def robust_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust trend for each state, limiting the influence of outlier months."""
    return trend_checks.robust_state_trends(read_clean_sales(spark, data_dir))


def chow_break_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Chow test for a structural break in August 2015, overall and by country."""
    return breaks.chow_break_test(read_clean_sales(spark, data_dir))


def piecewise_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear trends to monthly revenue before August 2015 and from then on."""
    return decimals_to_doubles(
        breaks.piecewise_trend(read_clean_sales(spark, data_dir))
    )


def break_month_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month of the level shift in each state's revenue."""
    return breaks.break_month_search(read_clean_sales(spark, data_dir))


def differenced_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue by state and category using ARIMA(1,1,0)."""
    return forecasts.differenced_revenue_forecast(read_clean_sales(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-month-ahead linear trend forecasts against simpler baselines."""
    return forecasts.forecast_backtest(read_clean_sales(spark, data_dir))


def revenue_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months ahead with 95% prediction intervals using each state's best model."""
    return forecast_intervals.revenue_forecast_intervals(
        read_clean_sales(spark, data_dir)
    )
