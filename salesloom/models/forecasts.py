"""Monthly revenue forecasts, fitted to all series at once using window functions.

The latest month is always excluded, because it is usually incomplete in an extract.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import year_month
from salesloom.functions.ratios import ratio
from salesloom.models.series import build_zero_filled_series
from salesloom.schema import MARKET_COLUMNS


def differenced_revenue_forecast(clean_df: DataFrame, horizons: int = 3) -> DataFrame:
    """Forecast revenue per market and category with ARIMA(1,1,0); `phi` is the AR coefficient."""
    keys = (*MARKET_COLUMNS, "product_category")
    series_df = build_zero_filled_series(clean_df, keys, skip_latest=True).filter(
        "n_months >= 4"
    )
    models_df = (
        with_first_differences(series_df, keys)
        .groupBy(*keys)
        .agg(F.expr(f"{phi_sql()} AS phi"), *last_observation_aggs())
    )
    return with_horizons(models_df, horizons).select(
        *keys,
        "horizon",
        "year_month",
        "phi",
        arima_forecast().alias("forecast_revenue"),
    )


def forecast_backtest(clean_df: DataFrame, warm_up_months: int = 6) -> DataFrame:
    """Return the one-month-ahead MAE and RMSE of three baseline forecasters for each market."""
    month_window = Window.partitionBy(*MARKET_COLUMNS).orderBy("month_index")
    revenue = F.col("monthly_revenue").cast("double")
    series_df = with_expanding_trend_forecast(
        build_zero_filled_series(clean_df, MARKET_COLUMNS, skip_latest=True),
        MARKET_COLUMNS,
    )
    errors_df = series_df.select(
        *MARKET_COLUMNS,
        "month_index",
        (revenue - F.col("line_so_far")).alias("linear_trend"),
        (revenue - F.lag(revenue).over(month_window)).alias("last_month"),
        (revenue - F.avg(revenue).over(month_window.rowsBetween(-3, -1))).alias(
            "rolling_3mo"
        ),
    )
    return (
        errors_df.filter(F.col("month_index") > warm_up_months)
        .unpivot(
            list(MARKET_COLUMNS),
            ["linear_trend", "last_month", "rolling_3mo"],
            "forecaster",
            "error",
        )
        .groupBy(*MARKET_COLUMNS, "forecaster")
        .agg(
            F.expr("int(count(*)) AS forecasts"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def with_first_differences(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the month-over-month revenue `change` and its lag, `previous_change`."""
    month_window = Window.partitionBy(*keys).orderBy("month_index")
    change = F.col("monthly_revenue") - F.lag("monthly_revenue").over(month_window)
    return series_df.withColumn("change", change.cast("double")).withColumn(
        "previous_change", F.lag("change").over(month_window)
    )


def phi_sql(over_clause: str = "") -> str:
    """Return SQL for the AR coefficient: the no-intercept slope of `change` on `previous_change`.

    Evaluates to 0 if every `previous_change` is 0.
    """
    sum_products_sql = "sum(change * previous_change)"
    sum_squares_sql = "sum(pow(previous_change, 2))"
    return f"coalesce(try_divide({sum_products_sql} {over_clause}, {sum_squares_sql} {over_clause}), 0D)"


def with_expanding_trend_forecast(
    series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `line_so_far`, each month's forecast from a least-squares fit to all prior months."""
    history_window = Window.partitionBy(*keys).orderBy("month_index")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums_df = series_df.withColumns(
        {
            "earlier_y": F.sum("monthly_revenue").over(history_window),
            "earlier_xy": F.expr("sum(month_index * monthly_revenue)").over(
                history_window
            ),
        }
    )
    trend_forecast = ratio(
        "6 * earlier_xy - 2 * (month_index + 1) * earlier_y",
        "(month_index - 1L) * (month_index - 2)",
    )
    return running_sums_df.withColumn("line_so_far", trend_forecast).drop(
        "earlier_y", "earlier_xy"
    )


def last_observation_aggs() -> list[Column]:
    """Return aggregates for the forecast origin: `last_month`, `last_revenue` and `last_change`."""
    return [
        F.expr("max(month) AS last_month"),
        F.expr("double(max_by(monthly_revenue, month)) AS last_revenue"),
        F.expr("max_by(change, month) AS last_change"),
    ]


def with_horizons(models_df: DataFrame, horizons: int) -> DataFrame:
    """Explode each model into one row per `horizon`, with the target `month` and `year_month`."""
    horizons_df = models_df.selectExpr(
        "*", f"explode(sequence(1, {horizons})) AS horizon"
    )
    target_months_df = horizons_df.withColumn(
        "month", F.add_months("last_month", F.col("horizon"))
    )
    return target_months_df.select("*", year_month())


def arima_forecast() -> Column:
    """Return the last observed revenue plus the cumulative forecast change up to `horizon`."""
    growth_factor_sql = (
        "aggregate(sequence(1, horizon), 0D, (total, k) -> total + pow(phi, k))"
    )
    return F.expr(f"last_revenue + last_change * {growth_factor_sql}")
