SELECT cell_text, cell_text::DOUBLE AS cell_value, count(*) AS row_count
FROM cells WHERE is_number GROUP BY 1
