"""Revenue forecasts with per-market model selection and prediction intervals.

If a market has a significant level shift, only the latest regime (the months since the shift) is
used, because both the mean and the variance changed. Revenue is modelled per week, because a month
has four or five weeks. Three models are compared on out-of-sample one-month-ahead error:

- 'piecewise_level': the regime's mean;
- 'piecewise_trend': the regime's extrapolated linear trend;
- 'arima': ARIMA(1,1,0).

A short backtest cannot distinguish a small improvement from chance, so the level model is used
unless another model is clearly better.

Sales have heavier tails than the models assume. To compensate, the whole method is rerun with the
latest months held out, and all intervals are scaled by the factor needed to cover 95% of the
holdout (split conformal prediction, pooled across markets).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import weeks_in_month
from salesloom.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    student_t_critical_95,
    student_t_p_value,
)
from salesloom.models import forecasts
from salesloom.models.breaks import with_best_split
from salesloom.models.lines import summarise_linear_fits, with_linear_fit
from salesloom.models.series import build_zero_filled_series
from salesloom.operators.joins import join_null_safe
from salesloom.schema import MARKET_COLUMNS
from salesloom.sources.storage import materialize

# Minimum length of the latest regime, and how many of its first months the backtest skips.
_MIN_REGIME_MONTHS = 5
_BACKTEST_WARMUP_MONTHS = 3

# Another model is selected only if its MAE is below this fraction of the level model's MAE.
_MAE_RATIO_THRESHOLD = 0.7

# Intervals require stationary differences, so the AR coefficient is clipped to this magnitude.
_MAX_PHI = 0.95

# Minimum number of holdout months needed to estimate the 95th percentile of the errors.
_MIN_CALIBRATION_MONTHS = 100


def revenue_forecast_intervals(clean_df: DataFrame, horizons: int = 3) -> DataFrame:
    """Return a non-negative forecast and prediction interval for each market and horizon.

    Markets with fewer than five months are excluded. `fitted_from` is the first month used,
    `weekly_backtest_mae` is the selected model's error per week, and `lower_95` and `upper_95`
    are the interval bounds for the month's revenue.
    """
    series_df = build_zero_filled_series(
        clean_df, MARKET_COLUMNS, skip_latest=True
    ).withColumn(
        "monthly_revenue", F.round(F.col("monthly_revenue") / weeks_in_month(), 4)
    )
    series_df = materialize(series_df, "weekly-revenue")
    regime_df = _select_latest_regime(series_df)
    calibrated_margin = F.col("reach") * _calibrate_interval_scale(
        series_df, regime_df, horizons
    )
    weekly_df = _with_interval_bounds(
        _weekly_forecasts(regime_df, horizons).withColumn("reach", calibrated_margin)
    )
    return weekly_df.withColumn("weeks", weeks_in_month()).selectExpr(
        *MARKET_COLUMNS,
        "horizon",
        "year_month",
        "best.model AS model",
        "fitted_from",
        "best.mae AS weekly_backtest_mae",
        "weeks * forecast AS forecast_revenue",
        "weeks * lower AS lower_95",
        "weeks * upper AS upper_95",
    )


def _calibrate_interval_scale(
    series_df: DataFrame, regime_df: DataFrame, horizons: int
) -> float:
    """Return the multiplier for `reach` (at least 1) that covers 95% of the holdout months.

    Excludes markets whose level shift is too recent to detect from the training months.
    """
    truncated_df = series_df.withColumn("n_months", F.col("n_months") - horizons)
    backtest_df = _weekly_forecasts(
        _select_latest_regime(truncated_df.filter("month_index <= n_months")), horizons
    )
    actuals_df = regime_df.selectExpr(
        *MARKET_COLUMNS, "month", "month_index", "double(monthly_revenue) AS actual"
    )
    # The margin of error at which `_with_interval_bounds` would put a bound at the actual value.
    required_margin_sql = """if(actual < 8 * forecast,
                   3 * forecast * abs(cbrt(actual / forecast) - 1), 3 * (actual - forecast) / 7)"""
    holdout_count, scale_percent = (
        join_null_safe(backtest_df, actuals_df, [*MARKET_COLUMNS, "month"])
        .filter(f"reach > 0.01 AND month_index - horizon >= {_MIN_REGIME_MONTHS}")
        .selectExpr(f"ceil(100 * {required_margin_sql} / reach) AS percent")
        .selectExpr("count(*)", "percentile_disc(0.95) WITHIN GROUP (ORDER BY percent)")
        .first()
    )
    return (
        max(scale_percent / 100, 1.0)
        if holdout_count >= _MIN_CALIBRATION_MONTHS
        else 1.0
    )


def _select_latest_regime(series_df: DataFrame) -> DataFrame:
    """Keep each market's months since its level shift, if any, and reindex them from 1.

    The best split's p-value is multiplied by the number of splits tested (Bonferroni correction).
    """
    over_market = f"OVER (PARTITION BY {', '.join(MARKET_COLUMNS)})"
    splits_df = with_best_split(
        series_df, MARKET_COLUMNS, min_after=_MIN_REGIME_MONTHS
    ).selectExpr(
        "*",
        f"count(gain) {over_market} AS tried",
        f"max(gain) {over_market} AS saved",
        f"n_months * var_pop(monthly_revenue) {over_market} AS spread",
    )
    t_statistic_sql = "sqrt(try_divide(saved * (n_months - 2), greatest(spread - saved, 1e-12 * spread)))"
    has_level_shift = (
        student_t_p_value(t_statistic_sql, "n_months - 2") * F.col("tried")
        < SIGNIFICANCE_LEVEL
    )
    return (
        splits_df.withColumn(
            "split_index", F.when(has_level_shift, F.col("split_index"))
        )
        .withColumn("month_index", F.expr("month_index - coalesce(split_index, 1) + 1"))
        .filter(f"month_index >= 1 AND n_months >= {_MIN_REGIME_MONTHS}")
        .select(
            *MARKET_COLUMNS, "month", "year_month", "month_index", "monthly_revenue"
        )
    )


def _fit_all_models(regime_df: DataFrame) -> DataFrame:
    """Return one row per market with the three fitted models and their out-of-sample MAEs."""
    market_window = f"PARTITION BY {', '.join(MARKET_COLUMNS)}"
    expanding_window = f"{market_window} ORDER BY month_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def clipped_phi(window: str) -> Column:
        phi = forecasts.phi_sql(f"OVER ({window})")
        return F.expr(f"greatest(least({phi}, {_MAX_PHI}D), -{_MAX_PHI}D)")

    backtest_df = forecasts.with_expanding_trend_forecast(
        forecasts.with_first_differences(regime_df, MARKET_COLUMNS), MARKET_COLUMNS
    ).withColumns(
        {
            "phi": clipped_phi(market_window),
            "phi_so_far": clipped_phi(expanding_window),
            "level_so_far": F.expr(
                f"avg(double(monthly_revenue)) OVER ({expanding_window})"
            ),
        }
    )
    backtest_filter = f"FILTER (WHERE month_index > {_BACKTEST_WARMUP_MONTHS})"
    return summarise_linear_fits(
        with_linear_fit(backtest_df, MARKET_COLUMNS),
        MARKET_COLUMNS,
        F.expr("min(year_month) AS fitted_from"),
        F.expr("avg(double(monthly_revenue)) AS level"),
        F.expr("max(phi) AS phi"),
        F.expr("sum(pow(change - phi * previous_change, 2)) AS arima_sse"),
        F.expr(
            f"avg(abs(monthly_revenue - level_so_far)) {backtest_filter} AS level_mae"
        ),
        F.expr(
            f"avg(abs(monthly_revenue - line_so_far)) {backtest_filter} AS line_mae"
        ),
        F.expr(
            f"avg(abs(change - phi_so_far * previous_change)) {backtest_filter} AS arima_mae"
        ),
        *forecasts.last_observation_aggs(),
    )


def _with_best_model(horizons_df: DataFrame) -> DataFrame:
    """Add the candidate structs `flat`, `line` and `arima`, and the selected one as `best`."""
    level_candidate = _build_candidate_struct(
        "piecewise_level",
        "level_mae",
        F.col("level"),
        "sst * (1 + 1 / n_months)",
        used_degrees=1,
    )
    leverage_sql = (
        "12 * pow((n_months - 1) / 2 + horizon, 2) / (pow(n_months, 3) - n_months)"
    )
    trend_candidate = _build_candidate_struct(
        "piecewise_trend",
        "line_mae",
        F.expr("intercept + slope * (n_months + horizon)"),
        f"sse * (1 + 1 / n_months + {leverage_sql})",
        used_degrees=2,
    )
    # A shock k months before the forecast month has a cumulative effect of 1 + phi + ... + phi^k.
    variance_factor_sql = """aggregate(sequence(1, horizon), 0D,
                          (total, k) -> total + pow((1 - pow(phi, k)) / (1 - phi), 2))"""
    arima_candidate = _build_candidate_struct(
        "arima",
        "arima_mae",
        forecasts.arima_forecast(),
        f"arima_sse * {variance_factor_sql}",
        used_degrees=3,
    )
    best_candidate = F.expr(
        f"""CASE WHEN least(line.mae, arima.mae) >= {_MAE_RATIO_THRESHOLD} * flat.mae THEN flat
                 WHEN line.mae <= arima.mae THEN line
                 ELSE arima END"""
    )
    return horizons_df.withColumns(
        {"flat": level_candidate, "line": trend_candidate, "arima": arima_candidate}
    ).withColumn("best", best_candidate)


def _weekly_forecasts(regime_df: DataFrame, horizons: int) -> DataFrame:
    """Return the weekly `forecast` and its margin of error (`reach`) per market and horizon.

    Selection bias makes the best model's own interval too narrow. It is therefore made at least as
    wide as the level model's, then widened by the difference between the level and trend forecasts.
    """
    horizons_df = forecasts.with_horizons(_fit_all_models(regime_df), horizons)
    return _with_best_model(horizons_df).selectExpr(
        "*",
        "greatest(best.forecast, 0) AS forecast",
        "hypot(greatest(best.reach, flat.reach), line.forecast - flat.forecast) AS reach",
    )


def _with_interval_bounds(forecast_df: DataFrame) -> DataFrame:
    """Add the weekly `lower` and `upper` prediction bounds.

    Sales totals are right-skewed, so the interval is symmetric on the cube-root scale
    (Wilson-Hilferty transformation).
    """
    asymmetry_df = forecast_df.withColumn(
        "lean", F.expr("least(try_divide(reach, 3 * forecast), 1)")
    )
    return asymmetry_df.selectExpr(
        "*",
        "forecast * pow(1 - lean, 3) AS lower",
        "forecast + reach * (1 + lean + lean * lean / 3) AS upper",
    )


def _build_candidate_struct(
    model_name: str,
    mae_column: str,
    forecast: Column,
    scaled_variance_sql: str,
    used_degrees: int,
) -> Column:
    """Build a struct of a model's name, MAE, forecast and 95% margin of error (`reach`).

    `scaled_variance_sql` is the forecast variance times the residual degrees of freedom.
    """
    residual_dof_sql = f"(n_months - {used_degrees})"
    margin = student_t_critical_95(residual_dof_sql) * F.expr(
        f"sqrt({scaled_variance_sql} / {residual_dof_sql})"
    )
    return F.struct(
        F.lit(model_name).alias("model"),
        F.col(mae_column).alias("mae"),
        forecast.alias("forecast"),
        margin.alias("reach"),
    )
