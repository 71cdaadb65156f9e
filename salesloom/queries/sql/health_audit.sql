SELECT count(*) AS total_rows,
       min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       min(customer_age) AS min_age, max(customer_age) AS max_age,
       count(*) - count(DISTINCT (sheet_id, customer_gender, customer_age, product_category,
                                  sub_category, state, country, week_start_date)) AS duplicate_rows,
       count(*) FILTER (no_state) AS null_states,
       count(*) FILTER (city_as_state) AS city_states,
       count(*) FILTER (revenue = 0) AS zero_revenue_rows,
       count(*) FILTER (cost IS NULL OR revenue IS NULL OR revenue = 0) AS null_margin_rows,
       count(DISTINCT sub_category) AS sub_categories,
       coalesce(sum(revenue_c), 0) / 100 AS total_revenue,
       coalesce(sum(profit_c), 0) / 100 AS total_gross_profit,
       if(total_revenue > 0,
          round_even(10000 * coalesce(sum(profit_c), 0) / sum(revenue_c), 0) / 100, 0)
           AS overall_margin_pct
FROM facts
