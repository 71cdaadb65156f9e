SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
       measure_name, week_raw, cell_text::DOUBLE AS cell_value, week_start_date
FROM cells WHERE is_number
