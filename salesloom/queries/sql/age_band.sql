SELECT customer_age, age_band, count(*) AS row_count FROM facts GROUP BY ALL
