SELECT year_month, month_name, count(*) AS row_count FROM facts GROUP BY ALL
