WITH valued AS (
    SELECT *, 100 * sum(profit_c) OVER () / sum(revenue_c) OVER () AS portfolio_margin_pct,
           quantity_c * sum(revenue_c) OVER product / sum(quantity_c) OVER product AS usual_revenue,
           quantity_c * sum(cost_c) OVER product / sum(quantity_c) OVER product AS usual_cost
    FROM clean WHERE cost IS NOT NULL AND quantity > 0
    WINDOW product AS (PARTITION BY sub_category)
)
SELECT country, portfolio_margin_pct,
       100 * sum(profit_c) / sum(revenue_c) AS country_margin_pct,
       100 * (1 - fsum(usual_cost) / fsum(usual_revenue)) - portfolio_margin_pct AS mix_points,
       100 * fsum(usual_cost) * (1 / fsum(usual_revenue) - 1 / sum(revenue_c)) AS price_points,
       100 * (fsum(usual_cost) - sum(cost_c)) / sum(revenue_c) AS cost_points
FROM valued GROUP BY 1, 2
