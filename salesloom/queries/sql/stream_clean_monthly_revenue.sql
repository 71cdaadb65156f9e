SELECT country, product_category, year_month, count(*) AS row_count,
       sum(revenue_c) / 100 AS total_revenue,
       sum(profit_c) / 100 AS total_gross_profit,
       sum(quantity_c) / 100 AS total_quantity,
       round(10000 * sum(profit_c) / sum(revenue_c)) / 100 + 0 AS margin_pct
FROM clean GROUP BY ALL
