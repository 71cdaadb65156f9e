SELECT count(*) AS total_rows,
       sum(revenue_c) / 100 AS total_revenue,
       sum(profit_c) / 100 AS total_gross_profit,
       round(10000 * sum(profit_c) / sum(revenue_c)) / 100 AS overall_margin_pct,
       round(sum(quantity_c) / 100) AS total_units,
       round(sum(unit_price_c) / count(unit_price_c)) / 100 AS avg_unit_price,
       count(DISTINCT country) AS countries,
       count(DISTINCT state) AS states,
       count(DISTINCT sub_category) AS sub_categories
FROM clean
