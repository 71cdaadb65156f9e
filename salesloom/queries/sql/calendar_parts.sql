SELECT week_start_date, sale_year, sale_quarter, sale_month, week_num, count(*) AS row_count
FROM derived_facts GROUP BY ALL
