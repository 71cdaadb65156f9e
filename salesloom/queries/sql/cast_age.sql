SELECT customer_age AS age_text, count(*) AS row_count,
       if(try_cast(age_text AS DOUBLE) % 1 = 0, try_cast(age_text AS INT), NULL) AS customer_age
FROM sheet_rows GROUP BY 1
