SELECT m.year_month, m.sale_year, m.sale_quarter, m.sale_month, m.month_name,
       m.y AS monthly_revenue,
       m.month_profit_c / 100 AS monthly_gross_profit,
       m.month_quantity_c / 100 AS monthly_quantity,
       round(10000 * m.month_profit_c / m.y_c) / 100 + 0 AS margin_pct,
       last_month.y AS prior_month_revenue,
       round(10000 * (m.y_c - last_month.y_c) / last_month.y_c) / 100 + 0 AS mom_growth_pct,
       round(10000 * (m.y_c - last_year.y_c) / last_year.y_c) / 100 + 0 AS yoy_growth_pct,
       (SELECT round(sum(y_c) / count(*)) / 100 FROM months WHERE x BETWEEN m.x - 2 AND m.x)
           AS rolling_3mo_avg
FROM months m
LEFT JOIN months last_month ON last_month.x = m.x - 1
LEFT JOIN months last_year ON last_year.x = m.x - 12
