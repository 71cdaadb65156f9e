SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
       week_start_date,
       count(*) - 1 AS extra_rows,
       count(DISTINCT (cost, quantity, revenue, unit_cost, unit_price)) AS versions,
       sum(revenue_c) / 100 AS total_revenue,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM facts GROUP BY ALL HAVING count(*) > 1
