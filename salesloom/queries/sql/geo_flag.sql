SELECT state, geo_flag, count(*) AS row_count FROM facts GROUP BY ALL
