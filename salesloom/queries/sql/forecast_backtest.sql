WITH used AS (FROM clean JOIN (FROM months QUALIFY x < max(x) OVER ()) USING (year_month)),
filled AS (
    SELECT country, state, x, sum(revenue_c) / 100 AS y
    FROM (SELECT country, state, x, revenue_c FROM used
          UNION ALL
          SELECT *, unnest((SELECT list(DISTINCT x) FROM used)), 0
          FROM (SELECT DISTINCT country, state FROM used))
    GROUP BY ALL
),
guesses AS (
    SELECT country, state, y,
           regr_intercept(y, x) OVER past + x * regr_slope(y, x) OVER past AS linear_trend,
           last(y) OVER past AS last_month,
           list_avg((list(y) OVER past)[-3:]) AS rolling_3mo
    FROM filled
    WINDOW past AS (PARTITION BY country, state ORDER BY x
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY x >= 7
)
SELECT country, state, forecaster, count(*)::INT AS forecasts,
       avg(abs(y - guess)) AS mae, sqrt(avg((y - guess) ** 2)) AS rmse
FROM guesses UNPIVOT (guess FOR forecaster IN (linear_trend, last_month, rolling_3mo))
GROUP BY ALL
