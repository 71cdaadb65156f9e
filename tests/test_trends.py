"""Test trend, structural break and forecast models against NumPy and series with known results."""

import csv
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesloom.kernels import huber
from salesloom.kernels.huber import huber_line
from salesloom.models import breaks, forecasts, trend, trend_checks
from salesloom.models.forecast_intervals import revenue_forecast_intervals
from salesloom.operators.reports import monthly_trend
from salesloom.plans.exports import export_trend_model
from salesloom.queries import report_steps, trends
from salesloom.queries.inputs import read_clean_sales
from tests.support import slow_models as slow
from tests.support.compare import assert_same_rows
from tests.support.rows import make_monthly_facts, make_staged_df, values


@pytest.fixture(scope="module")
def rows(odd_dir):
    return slow.clean_rows(odd_dir)


def months(spark, revenues):
    return monthly_trend(make_staged_df(spark, make_monthly_facts(revenues)))


def test_five_point_regression(spark):
    fit = trend.trend_regression(months(spark, [2, 4, None, 5, 4, 5])).first()
    expected = (5, 0.6, 2.2, 0.6, 0.64, 0.282843, 0.124027, False, "moderate")
    assert tuple(fit) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([7], []),
        ([1, 4], [(2, 3, -2, 1, 0, None, None, False, "strong")]),
        ([0.1, 0.1, 0.1], [(3, 0, 0.1, 1, 0, 0, None, False, "strong")]),
        ([0.1, 0.2, 0.3, 0.4], [(4, 0.1, 0, 1, 0, 0, None, False, "strong")]),
    ],
)
def test_regression_handles_short_series_and_exact_fits(spark, revenues, expected):
    assert values(trend.trend_regression(months(spark, revenues))) == expected


def test_single_month_report_has_zero_residual_and_no_summary(spark):
    report_df = trend.trend_report(months(spark, [7]))
    assert values(report_df, "year_month", "predicted_revenue", "residual") == [
        ("2015-01", "7.00", "0.00")
    ]


@pytest.mark.parametrize(
    "query",
    [trends.trend_regression, report_steps.slope_significance, report_steps.fit_labels],
)
def test_trend_matches_numpy(spark, odd_dir, rows, query):
    expected = slow.fit_line(rows.groupby("year_month").revenue.sum().to_numpy())
    actual = query(spark, odd_dir).first().asDict()
    for name in actual.keys() & expected.keys():
        assert actual[name] == pytest.approx(expected[name], rel=1e-9)


def test_trend_export_writes_single_file_with_summary_last(spark, tmp_path):
    monthly_df = months(spark, [2 * 10**7, 4 * 10**7, 5 * 10**7, 4 * 10**7, 5 * 10**7])
    export_trend_model(monthly_df, str(tmp_path))
    (csv_path,) = tmp_path.glob("*/*.csv")
    header, first_row, *_, summary = csv.reader(csv_path.read_text().splitlines())
    assert header == trend.trend_residuals(monthly_df).columns
    assert first_row[-5:] == ["", "20000000.00", "28000000.00", "-8000000.00", "-40.00"]
    assert summary == ["MODEL_SUMMARY"] + [""] * 7 + [
        "intercept=22000000.00 slope=6000000.00",
        "R2=0.6000 MAE=6400000.00 pvalue=0.1240",
        "sig=NOT significant (p >= 0.05)",
    ]


def test_exact_fit_reports_nan_p_value(spark):
    summary = trend.trend_report(months(spark, [1, 2, 3])).collect()[-1]
    assert summary.residual == "R2=1.0000 MAE=0.00 pvalue=nan"


def test_trend_export_round_trip_preserves_row_order(spark, odd_dir):
    exported = trends.trend_report_export(spark, odd_dir).orderBy("row_no").collect()
    *month_rows, summary = report_steps.trend_report_with_summary(
        spark, odd_dir
    ).collect()
    assert [tuple(row)[:4] for row in exported[:-1]] == [
        (
            int(row.month_index),
            row.year_month,
            float(row.predicted_revenue),
            float(row.residual),
        )
        for row in month_rows
    ]
    assert tuple(exported[-1]) == (
        len(exported),
        "MODEL_SUMMARY",
        None,
        None,
        *summary[-3:],
    )


def test_trend_forms_match_numpy(spark, odd_dir, rows):
    expected = []
    for (category,), y in slow.monthly_series(rows, ["product_category"]).items():
        if len(y) >= 4:
            x = np.arange(1, len(y) + 1)
            fits = {
                "linear": np.polyval(np.polyfit(x, y, 1), x),
                "quadratic": np.polyval(np.polyfit(x, y, 2), x),
                "log": np.exp(np.polyval(np.polyfit(x, np.log(y), 1), x)),
            }
            expected += [
                (category, f, len(y), *slow.r2_and_mae(y, fit))
                for f, fit in fits.items()
            ]
    assert_same_rows(trends.trend_form_comparison(spark, odd_dir).collect(), expected)


def test_state_product_trends_match_numpy(spark, odd_dir, rows):
    expected = []
    for key, y in slow.monthly_series(
        rows, ["country", "state", "sub_category"]
    ).items():
        if len(y) >= 6:
            fit = slow.fit_line(y)
            direction = "growing" if fit["slope"] > 0 else "declining"
            trend_label = direction if fit["p_value"] < 0.05 else "not significant"
            fit_stats = (
                float(fit[name]) for name in ("slope", "intercept", "r2", "p_value")
            )
            expected.append((*key, len(y), *fit_stats, trend_label))
    assert_same_rows(
        trends.state_product_trends(spark, odd_dir).collect(), expected, 1e-7
    )


def huber_gradient(y, intercept, slope, cutoff) -> float:
    """Return the max norm of the Huber loss gradient, divided by the cutoff.

    The loss is convex and differentiable, so a fit is optimal if and only if this is zero.
    """
    x = np.arange(1, len(y) + 1)
    clipped_residuals = np.clip((y - intercept - slope * x) / cutoff, -1, 1)
    return max(abs(clipped_residuals.sum()), abs(clipped_residuals @ x))


def test_robust_trends_minimise_huber_loss(spark, odd_dir, rows):
    series = slow.monthly_series(rows, ["country", "state"])
    fits = trends.robust_state_trends(spark, odd_dir).collect()
    assert {fit[:2] for fit in fits} == {
        key for key, y in series.items() if len(y) >= 6
    }
    for fit in fits:
        y = series[fit.country, fit.state]
        x = np.arange(1, len(y) + 1)
        ols_coeffs = np.polyfit(x, y, 1)
        assert fit.ols_slope == pytest.approx(ols_coeffs[0])
        assert fit.cutoff == pytest.approx(
            2 * np.median(np.abs(y - np.polyval(ols_coeffs, x)))
        )
        assert (
            huber_gradient(y, fit.robust_intercept, fit.robust_slope, fit.cutoff) < 1e-7
        )


@settings(deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=6, max_size=40), st.floats(1, 500))
def test_huber_line_converges_on_any_series(y, cutoff):
    y = np.array(y, dtype=float)
    assert huber_gradient(y, *huber_line(y, cutoff), cutoff) < 1e-7


def test_trend_and_break_checks_detect_exact_fits(spark):
    linear_df = make_staged_df(
        spark, make_monthly_facts([round(0.1 * n, 1) for n in range(1, 13)])
    )
    assert (
        values(trend_checks.trend_diagnostics(linear_df), "r2", "durbin_watson")
        == [(1, None)] * 2
    )
    assert values(trend_checks.state_product_trends(linear_df), "p_value") == [(None,)]
    assert values(
        trend_checks.robust_state_trends(linear_df), "cutoff", "robust_slope"
    ) == [(0, 0.1)]
    assert (
        values(breaks.chow_break_test(linear_df), "f_stat", "p_value", "has_break")
        == [(None, None, False)] * 2
    )


def test_single_month_regime_has_zero_slope_and_residual(spark):
    piecewise_df = breaks.piecewise_trend(
        make_staged_df(spark, make_monthly_facts([1, 3, 50], date(2015, 6, 1)))
    )
    assert sorted(
        values(piecewise_df, "month_index", "regime", "slope", "intercept", "residual")
    ) == [
        (1, "before", 2, -1, 0),
        (2, "before", 2, -1, 0),
        (3, "after", 0, 50, 0),
    ]


def test_break_search_selects_earliest_split_on_ties(spark):
    series = {
        "Step": [1, 1, 1, 1, 1, 9, 9, 9],
        "Flat": [0.1] * 8,
        "Mirror": [0.7, 0, 0, 0, 0, 0, 0, 0.7],
    }
    facts = [
        row for state, y in series.items() for row in make_monthly_facts(y, state=state)
    ]
    breaks_df = breaks.break_month_search(make_staged_df(spark, facts)).orderBy("state")
    assert values(breaks_df, "break_month", "explained_share") == [
        ("2015-04", None),
        ("2015-04", pytest.approx(1 / 45)),
        ("2015-06", 1),
    ]


def test_insufficient_history_returns_no_rows(spark):
    def make_history_df(num_months: int):
        return make_staged_df(spark, make_monthly_facts(range(1, num_months + 1)))

    assert breaks.break_month_search(make_history_df(5)).isEmpty()
    assert forecasts.differenced_revenue_forecast(make_history_df(4)).isEmpty()
    assert forecasts.forecast_backtest(make_history_df(7)).isEmpty()
    assert revenue_forecast_intervals(make_history_df(5)).isEmpty()
    assert trend_checks.trend_form_comparison(make_history_df(2)).isEmpty()
    assert trend_checks.trend_diagnostics(make_history_df(2)).isEmpty()


def test_differenced_forecast_extrapolates_geometric_decay(spark):
    facts = make_monthly_facts([8, 16, 20, 22, 999]) + make_monthly_facts(
        [5], date(2015, 5, 1), state="Late"
    )
    forecast_df = forecasts.differenced_revenue_forecast(
        make_staged_df(spark, facts)
    ).orderBy("horizon")
    assert values(forecast_df, "year_month", "phi", "forecast_revenue") == [
        ("2015-05", 0.5, 23),
        ("2015-06", 0.5, 23.5),
        ("2015-07", 0.5, 23.75),
    ]


def test_forecast_selects_model_per_market_from_weekly_revenue(spark):
    sundays_per_month = np.array([4, 4, 5, 4, 5, 4, 4, 5, 4, 4, 5])
    weekly_revenue = {
        "Flat": [1, 1, 1, 1, 900, 900, 900, 900, 900, 900, 5],
        "Line": [1, 1, 1, 1, 1000, 1010, 1020, 1030, 1040, 1050, 5],
        "Settling": [1, 1, 1, 1, 1000, 1064, 1096, 1112, 1120, 1124, 5],
    }
    facts = [
        row
        for state, y in weekly_revenue.items()
        for row in make_monthly_facts(sundays_per_month * y, state=state)
    ]
    one_step_df = revenue_forecast_intervals(make_staged_df(spark, facts)).where(
        "horizon = 1"
    )
    assert sorted(
        values(one_step_df, "state", "model", "fitted_from", "forecast_revenue")
    ) == [
        ("Flat", "piecewise_level", "2015-05", 5 * 900),
        ("Line", "piecewise_trend", "2015-05", 5 * 1060),
        ("Settling", "arima", "2015-05", 5 * 1126),
    ]


def test_forecast_uses_full_history_without_structural_break(spark):
    sundays_per_month = np.array([4, 4, 5, 4, 5, 4, 4, 5, 4, 4, 5, 4])
    weekly_revenue = [100, 120, 90, 110, 95, 125, 105, 115, 98, 122, 108, 5]
    forecast_df = revenue_forecast_intervals(
        make_staged_df(spark, make_monthly_facts(sundays_per_month * weekly_revenue))
    )
    assert set(values(forecast_df, "fitted_from")) == {("2015-01",)}


def test_intervals_widen_after_recent_forecast_errors_in_other_markets(spark):
    sundays_per_month = np.array([4, 4, 5, 4, 5, 4, 4, 5, 4, 4, 5, 4])
    stable_series = np.array([100, 104, 97, 102, 99, 103, 98, 101, 100, 102, 99, 5])

    def get_interval_width(other_series):
        markets = {f"Other {n}": other_series for n in range(40)} | {
            "Calm": stable_series
        }
        facts = [
            row
            for state, y in markets.items()
            for row in make_monthly_facts(sundays_per_month * y, state=state)
        ]
        forecast_df = revenue_forecast_intervals(make_staged_df(spark, facts))
        row = forecast_df.where("state = 'Calm' AND horizon = 1").first()
        return row.upper_95 - row.lower_95

    assert get_interval_width(
        stable_series + 30 * (np.arange(12) == 9)
    ) > 3 * get_interval_width(stable_series)


def test_labels_weak_fit_and_significant_slope(spark):
    assert trend.trend_regression(months(spark, [5, 1, 6, 2, 5])).first()[-1] == "weak"
    (summary,) = trend.trend_report(months(spark, [1, 2, 4, 5, 6])).tail(1)
    assert summary.residual_pct == "sig=SIGNIFICANT (p < 0.05)"


def test_robust_trend_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(huber, "_MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge for Aland North"):
        trend_checks.robust_state_trends(
            make_staged_df(spark, make_monthly_facts([1, 2, 90, 4, 6, 6, 7]))
        ).collect()


def test_interval_coverage_at_earlier_and_later_forecast_origins(spark, medium_dir):
    sales_pdf = slow.clean_rows(medium_dir)
    sales_df = read_clean_sales(spark, medium_dir)
    actual_pdf = (
        sales_pdf.groupby(["country", "state", "year_month"])
        .revenue.sum()
        .reset_index()
    )
    for origin in (date(2016, 2, 1), date(2016, 6, 1)):
        forecast_df = revenue_forecast_intervals(
            sales_df.where(F.col("week_start_date") < origin)
        )
        complete_months_pdf = forecast_df.where("year_month < '2016-07'").toPandas()
        eval_pdf = complete_months_pdf.fillna({"country": slow.NULL}).merge(
            actual_pdf, how="left"
        )
        assert (
            0.94
            <= eval_pdf.revenue.fillna(0)
            .between(eval_pdf.lower_95, eval_pdf.upper_95)
            .mean()
            < 0.98
        )


def test_holdout_forecasts_meet_coverage_and_outperform_rolling_mean(spark, medium_dir):
    train_df = read_clean_sales(spark, medium_dir).where(
        F.col("week_start_date") < date(2016, 5, 1)
    )
    forecast_pdf = (
        revenue_forecast_intervals(train_df).toPandas().fillna({"country": slow.NULL})
    )
    sales_pdf = slow.clean_rows(medium_dir)
    actual_pdf = (
        sales_pdf.groupby(["country", "state", "year_month"])
        .revenue.sum()
        .reset_index()
    )
    eval_pdf = forecast_pdf.merge(actual_pdf, how="left").fillna({"revenue": 0})
    assert set(eval_pdf.year_month) == {"2016-04", "2016-05", "2016-06"}
    assert eval_pdf.forecast_revenue.between(eval_pdf.lower_95, eval_pdf.upper_95).all()
    assert (
        0.94
        <= eval_pdf.revenue.between(eval_pdf.lower_95, eval_pdf.upper_95).mean()
        <= 0.995
    )
    # Low-volume markets can inflate interval coverage, so also evaluate active markets separately.
    recent_by_market = sales_pdf[
        sales_pdf.year_month.between("2016-01", "2016-03")
    ].groupby(["country", "state"])
    active_pdf = eval_pdf.merge(
        recent_by_market.revenue.agg(["size", "sum"]).query("size >= 15").reset_index()
    )
    assert (
        0.9
        <= active_pdf.revenue.between(active_pdf.lower_95, active_pdf.upper_95).mean()
        <= 0.995
    )
    rolling_mean_mae = (active_pdf.revenue - active_pdf["sum"] / 3).abs().mean()
    assert (
        active_pdf.revenue - active_pdf.forecast_revenue
    ).abs().mean() < rolling_mean_mae
