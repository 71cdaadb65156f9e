SELECT year_month, x AS month_index, y / 1000 AS actual_k,
       (regr_intercept(y, x) OVER () + x * regr_slope(y, x) OVER ()) / 1000 AS fitted_k,
       round(avg(y_c) OVER (ORDER BY x ROWS 2 PRECEDING)) / 100000 AS rolling_k,
       avg(y) OVER () / 1000 AS mean_k,
       actual_k - fitted_k AS residual_k,
       residual_k >= 0 AS at_or_above_fit,
       regr_r2(y, x) OVER () AS r2
FROM months QUALIFY count(*) OVER () >= 2
