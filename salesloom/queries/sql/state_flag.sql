SELECT sheet_id, state_flag, count(*) AS row_count FROM facts GROUP BY ALL
