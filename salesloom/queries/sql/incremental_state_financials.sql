SELECT state, country, product_category, sub_category, year_month,
       sum(revenue_c) / 100 AS total_revenue,
       sum(cost_c) / 100 AS total_cost,
       sum(profit_c) / 100 AS total_gross_profit,
       sum(quantity_c) / 100 AS total_quantity,
       round(10000 * sum(profit_c) / sum(revenue_c)) / 100 + 0 AS margin_pct,
       round(sum(unit_price_c) / count(unit_price_c)) / 100 AS avg_unit_price,
       round(sum(unit_cost_c) / count(unit_cost_c)) / 100 AS avg_unit_cost,
       1 + (max(loaded_at) >= TIMESTAMPTZ '2016-01-01 00:00:00+00')::INT
         + (max(loaded_at) >= TIMESTAMPTZ '2016-06-01 00:00:00+00')::INT AS last_load
FROM clean GROUP BY ALL
