SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
       week_start_date, revenue, exclusion_reason
FROM facts WHERE audited
