SELECT measure_name, cell_text, count(*) AS cells, count(DISTINCT sheet_id) AS sheets,
       min(week_start_date) AS first_week, max(week_start_date) AS last_week
FROM cells WHERE NOT is_number GROUP BY ALL
