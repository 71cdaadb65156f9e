SELECT age_band, count(*) AS row_count, min(customer_age) AS min_age, max(customer_age) AS max_age
FROM facts GROUP BY ALL
