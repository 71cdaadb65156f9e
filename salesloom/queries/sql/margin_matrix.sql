WITH matrix AS (
    SELECT country, product_category, sum(revenue_c) / 100 AS total_revenue,
           sum(profit_c) / 100 AS total_gross_profit,
           100 * sum(profit_c) / sum(revenue_c) AS margin_pct,
           coalesce(sum(profit_c) < 0, false) AS is_loss
    FROM clean GROUP BY ALL
),
best AS (
    SELECT DISTINCT ON (product_category) * FROM matrix
    WHERE country IS NOT NULL AND margin_pct IS NOT NULL ORDER BY margin_pct DESC, country
)
SELECT m.*, best.country AS best_country, best.margin_pct - m.margin_pct AS gap_points
FROM matrix m LEFT JOIN best ON m.product_category IS NOT DISTINCT FROM best.product_category
