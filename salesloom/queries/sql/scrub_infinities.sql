SELECT cell_text, try_cast(cell_text::DOUBLE AS DECIMAL(18, 6)) AS cell_value, count(*) AS row_count
FROM cells WHERE is_number GROUP BY 1
