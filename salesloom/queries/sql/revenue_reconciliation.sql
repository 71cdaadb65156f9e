SELECT year_month,
       CASE WHEN audited THEN 'audited' WHEN excluded THEN 'unlogged' ELSE 'clean' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(revenue_c), 0) / 100 AS total_revenue,
       sum(count(*)) OVER (PARTITION BY year_month)::BIGINT AS staged_rows,
       coalesce(sum(sum(revenue_c)) OVER (PARTITION BY year_month), 0) / 100 AS staged_revenue
FROM facts GROUP BY 1, 2
