SELECT *, median(total_revenue) OVER () AS median_revenue,
       median(margin_pct) OVER () AS median_margin_pct,
       ['low', 'high'][1 + (total_revenue >= median_revenue)::INT] AS revenue_side,
       ['low', 'high'][1 + (margin_pct >= median_margin_pct)::INT] AS margin_side
FROM (SELECT sub_category, sum(revenue_c) / 100 AS total_revenue,
             100 * sum(profit_c) / sum(revenue_c) AS margin_pct
      FROM clean GROUP BY ALL)
