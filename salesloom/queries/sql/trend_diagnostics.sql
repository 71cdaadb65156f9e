WITH fitted AS (
    SELECT *, y - regr_intercept(y, x) OVER series - x * regr_slope(y, x) OVER series AS miss
    FROM country_months WINDOW series AS (PARTITION BY series_level, country)
)
SELECT series_level, country, count(*)::INT AS n_months, regr_r2(y, x) AS r2,
       1 - (1 - r2) * (n_months - 1) / (n_months - 2) AS adjusted_r2,
       sum(step * step) / nullif(sum(miss * miss), 0) AS durbin_watson
FROM (SELECT *, miss - lag(miss) OVER (PARTITION BY series_level, country ORDER BY x) AS step
      FROM fitted)
GROUP BY 1, 2 HAVING count(*) >= 3
