SELECT unnest(['state_financials', 'subcategory_scoreboard', 'monthly_trend',
               'demographic_summary']) AS report,
       unnest([count(DISTINCT (state, country, product_category, sub_category, year_month)),
               count(DISTINCT (sub_category, product_category)),
               count(DISTINCT year_month),
               count(DISTINCT (age_band, customer_gender, product_category, sub_category))])
           AS row_count,
       coalesce(sum(revenue_c), 0) / 100 AS total_revenue
FROM clean
