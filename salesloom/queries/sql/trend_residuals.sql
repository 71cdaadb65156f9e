SELECT year_month, sale_year, sale_month, x AS month_index, y AS monthly_revenue,
       month_profit_c / 100 AS monthly_gross_profit,
       round(10000 * (y_c - lag(y_c) OVER by_x) / lag(y_c) OVER by_x) / 100 AS mom_growth_pct,
       round(avg(y_c) OVER (by_x ROWS 2 PRECEDING)) / 100 AS rolling_3mo_avg,
       round_even(fit_c, 0) / 100 AS predicted_revenue,
       round_even(y_c - fit_c, 0) / 100 AS residual,
       round_even(10000 * round_even(y_c - fit_c, 0) / y_c, 0) / 100 AS residual_pct
FROM (SELECT *, round(regr_intercept(y_c, x) OVER () + x * regr_slope(y_c, x) OVER (), 4) AS fit_c
      FROM months)
WINDOW by_x AS (ORDER BY x)
