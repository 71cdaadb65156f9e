SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
       week_start_date, revenue, no_state, city_as_state, no_revenue, out_of_scope, audited
FROM facts WHERE excluded
