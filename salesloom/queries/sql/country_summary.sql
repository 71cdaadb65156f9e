SELECT country, product_category, sub_category,
       count(*) AS transaction_count,
       sum(revenue_c) / 100 AS total_revenue,
       sum(profit_c) / 100 AS total_gross_profit,
       sum(quantity_c) / 100 AS total_quantity,
       round(10000 * sum(profit_c) / sum(revenue_c)) / 100 + 0 AS margin_pct,
       round(100 * sum(revenue_c) / nullif(sum(quantity_c), 0)) / 100 AS revenue_per_unit,
       round(sum(revenue_c) / count(*)) / 100 AS avg_transaction_value,
       round(10000 * sum(revenue_c) / max(country_c)) / 100 AS pct_of_country_revenue
FROM (SELECT *, sum(revenue_c) OVER (PARTITION BY country) AS country_c FROM clean)
GROUP BY ALL
