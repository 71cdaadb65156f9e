WITH products AS (
    SELECT sub_category, product_category,
           sum(revenue_c) / 100 AS total_revenue,
           sum(cost_c) / 100 AS total_cost,
           sum(profit_c) / 100 AS total_gross_profit,
           sum(quantity_c) / 100 AS total_quantity,
           round(10000 * sum(profit_c) / sum(revenue_c)) / 100 + 0 AS margin_pct,
           round(100 * sum(revenue_c) / nullif(sum(quantity_c), 0)) / 100 AS revenue_per_unit
    FROM clean GROUP BY ALL
)
SELECT *,
       (SELECT 1 + count(*) FROM products o WHERE o.total_revenue > p.total_revenue)::INT
           AS revenue_rank_overall,
       (SELECT 1 + count(*) FROM products o WHERE o.total_revenue > p.total_revenue
           AND o.product_category IS NOT DISTINCT FROM p.product_category)::INT
           AS revenue_rank_in_cat
FROM products p
