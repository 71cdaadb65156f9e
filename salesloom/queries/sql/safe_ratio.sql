SELECT sheet_id,
       round(10000 * sum(profit_c) / nullif(sum(revenue_c), 0)) / 100 + 0 AS margin_pct,
       round(100 * sum(revenue_c) / nullif(sum(quantity_c), 0)) / 100 + 0 AS revenue_per_unit
FROM facts GROUP BY 1
