SELECT country, state, sub_category, count(*) AS row_count,
       count(*) FILTER (profit_c < 0) AS below_cost_rows,
       sum(revenue_c) / 100 AS total_revenue, sum(cost_c) / 100 AS total_cost,
       -sum(profit_c) / 100 AS gross_loss,
       -100 * sum(profit_c) / sum(revenue_c) AS break_even_rise_pct,
       rank() OVER (PARTITION BY country ORDER BY sum(profit_c))::INT AS loss_rank
FROM clean WHERE cost IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(profit_c) < 0
