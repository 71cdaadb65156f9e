SELECT age_band, customer_gender, product_category, sub_category,
       count(*) AS transaction_count,
       sum(revenue_c) / 100 AS total_revenue,
       sum(profit_c) / 100 AS total_gross_profit,
       sum(quantity_c) / 100 AS total_quantity,
       round(10000 * sum(profit_c) / sum(revenue_c)) / 100 + 0 AS margin_pct,
       round(sum(unit_price_c) / count(unit_price_c)) / 100 AS avg_unit_price,
       round(100 * sum(revenue_c) / nullif(sum(quantity_c), 0)) / 100 AS revenue_per_unit
FROM clean GROUP BY ALL
