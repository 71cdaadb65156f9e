WITH sold AS (
    SELECT country, state, sub_category, date_trunc('month', week_start_date) AS month, revenue_c
    FROM clean
),
zeros AS (
    SELECT country, state, sub_category,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)), 0
    FROM sold GROUP BY 1, 2, 3
),
filled AS (
    SELECT country, state, sub_category, month, sum(revenue_c) / 100 AS y
    FROM (FROM sold UNION ALL FROM zeros) GROUP BY ALL
)
SELECT country, state, sub_category, strftime(month, '%Y-%m') AS year_month,
       y AS monthly_revenue,
       100 * (y / nullif(lag(y) OVER series, 0) - 1) AS mom_growth_pct,
       100 * (y / nullif(lag(y, 12) OVER series, 0) - 1) AS yoy_growth_pct,
       avg(y) OVER (series ROWS 2 PRECEDING) AS rolling_3mo_avg
FROM filled
WINDOW series AS (PARTITION BY country, state, sub_category ORDER BY month)
