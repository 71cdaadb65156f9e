SELECT sub_category, count(*) AS row_count, sum(revenue)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY sum(revenue) DESC)::INT AS revenue_rank
FROM revised_clean GROUP BY 1
