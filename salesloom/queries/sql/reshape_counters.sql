WITH sizes AS (
    SELECT sheet_id, count(*) AS raw_rows,
           sum(len(list_value(*COLUMNS('^w_'))))::BIGINT AS total_cells
    FROM sheet_rows GROUP BY sheet_id
)
SELECT sheet_id, raw_rows, total_cells,
       count(*) FILTER (is_number) AS long_rows,
       total_cells - count(cell_text) AS blank_cells,
       count(*) FILTER (NOT is_number) AS junk_cells,
       count(*) FILTER (is_number AND NOT keyed) AS null_key_cells,
       count(DISTINCT (customer_gender, customer_age, product_category, sub_category, state,
                       country, week_raw)) FILTER (is_number AND keyed) AS fact_rows
FROM sizes LEFT JOIN cells USING (sheet_id)
GROUP BY 1, 2, 3
