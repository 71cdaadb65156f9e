SELECT country, state, sub_category, customer_gender, customer_age,
       sum(revenue_c) / 100 AS estimated_revenue,
       sum(sum(revenue_c)) OVER () / 100 AS overall_revenue
FROM clean GROUP BY 1, 2, 3, 4, 5
QUALIFY 10000 * sum(revenue_c) >= 3 * sum(sum(revenue_c)) OVER ()
