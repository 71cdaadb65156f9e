WITH used AS (FROM clean WHERE year_month < (SELECT max(year_month) FROM months)),
filled AS (
    SELECT country, state, product_category, year_month, sum(revenue_c) / 100 AS y
    FROM (SELECT country, state, product_category, year_month, revenue_c FROM used
          UNION ALL
          SELECT *, unnest((SELECT list(DISTINCT year_month) FROM used)), 0
          FROM (SELECT DISTINCT country, state, product_category FROM used))
    GROUP BY ALL
),
models AS (
    SELECT country, state, product_category, max(year_month) AS last_month,
           coalesce(sum(d * d_before) / nullif(sum(d_before * d_before), 0), 0) AS phi,
           arg_max(y, year_month) AS last_y, arg_max(d, year_month) AS last_d
    FROM (SELECT *, y - lag(y) OVER series AS d,
                 lag(y) OVER series - lag(y, 2) OVER series AS d_before
          FROM filled
          WINDOW series AS (PARTITION BY country, state, product_category ORDER BY year_month))
    GROUP BY ALL HAVING count(*) >= 4
)
SELECT country, state, product_category, horizon,
       strftime((last_month || '-01')::DATE + to_months(horizon), '%Y-%m') AS year_month, phi,
       last_y + last_d * list_sum([phi, phi ** 2, phi ** 3][:horizon]) AS forecast_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM models)
