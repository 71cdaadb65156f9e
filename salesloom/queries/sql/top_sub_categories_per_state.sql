SELECT country, state, sale_year, sale_quarter, sub_category,
       sum(revenue_c) / 100 AS total_revenue,
       rank() OVER (market ORDER BY sum(revenue_c) DESC)::INT AS revenue_rank,
       100 * sum(revenue_c) / sum(sum(revenue_c)) OVER market AS share_pct
FROM clean
GROUP BY 1, 2, 3, 4, 5
WINDOW market AS (PARTITION BY country, state, sale_year, sale_quarter)
QUALIFY revenue_rank <= 3
