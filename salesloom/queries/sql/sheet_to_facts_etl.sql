WITH sums AS (
    SELECT sheet_id, customer_gender, customer_age AS age_text, product_category, sub_category,
           state, country, week_start_date, measure_name,
           if(bool_and(abs(cell_text::DOUBLE) < 1e20),
              try_cast(sum(try_cast(cell_text AS DECIMAL(38, 12))) AS DECIMAL(18, 6)), NULL)
               AS amount
    FROM cells WHERE is_number AND keyed GROUP BY ALL
),
pivoted AS (
    SELECT * EXCLUDE (measure_name, amount),
           max(amount) FILTER (measure_name = 'Cost') AS cost,
           max(amount) FILTER (measure_name = 'Quantity') AS quantity,
           max(amount) FILTER (measure_name = 'Revenue') AS revenue,
           max(amount) FILTER (measure_name = 'Unit Cost') AS unit_cost,
           max(amount) FILTER (measure_name = 'Unit Price') AS unit_price
    FROM sums GROUP BY ALL
)
SELECT sheet_id, customer_gender,
       if(try_cast(age_text AS DOUBLE) % 1 = 0, try_cast(age_text AS INT), NULL) AS customer_age,
       product_category, sub_category, state, country, week_start_date,
       cost, quantity, revenue, unit_cost, unit_price,
       year(week_start_date)::INT AS sale_year,
       quarter(week_start_date)::INT AS sale_quarter,
       month(week_start_date)::INT AS sale_month,
       monthname(week_start_date) AS month_name,
       strftime(week_start_date, '%Y-%m') AS year_month,
       week(week_start_date)::INT AS week_num,
       try_cast(revenue - cost AS DECIMAL(18, 6)) AS gross_profit,
       round_even(10000 * round(1e6 * gross_profit) / nullif(round(1e6 * revenue), 0), 0) / 100 + 0
           AS margin_pct,
       CASE WHEN customer_age BETWEEN 1 AND 120
            THEN ['17-24', '25-34', '35-44', '45-54', '55-64', '65+']
                 [least(greatest((customer_age - 5) // 10, 1), 6)] END AS age_band,
       if(state IN ('Chicago', 'Miami'), 'City Filed as State', 'Clean') AS geo_flag,
       if(state IS NULL, 'No State', 'Has State') AS state_flag
FROM pivoted
