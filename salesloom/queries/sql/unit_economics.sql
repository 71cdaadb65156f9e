SELECT country, sub_category, sum(quantity_c) / 100 AS units,
       sum(revenue_c) / sum(quantity_c) AS revenue_per_unit,
       sum(cost_c) / sum(quantity_c) AS cost_per_unit,
       sum(profit_c) / sum(quantity_c) AS profit_per_unit,
       revenue_per_unit * sum(sum(quantity_c)) OVER product / sum(sum(revenue_c)) OVER product
           AS price_index,
       cost_per_unit * sum(sum(quantity_c)) OVER product / nullif(sum(sum(cost_c)) OVER product, 0)
           AS cost_index,
       median(unit_price_c) / 100 AS median_unit_price
FROM clean WHERE cost IS NOT NULL AND quantity > 0 GROUP BY 1, 2
WINDOW product AS (PARTITION BY sub_category)
