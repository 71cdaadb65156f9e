SELECT * EXCLUDE (loaded_at), count(*) AS deliveries, min(loaded_at) AS first_loaded_at
FROM weekly_facts GROUP BY ALL
