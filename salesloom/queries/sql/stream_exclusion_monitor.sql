SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS staged_rows,
       count(*) FILTER (no_state) AS no_state_rows,
       count(*) FILTER (city_as_state) AS city_rows,
       count(*) FILTER (no_revenue) AS no_revenue_rows,
       count(*) FILTER (out_of_scope) AS out_of_scope_rows,
       count(*) FILTER (excluded) AS excluded_rows,
       round(10000 * excluded_rows / staged_rows) / 100 AS exclusion_rate_pct,
       excluded_rows = 0 OR 5 * excluded_rows >= 4 * staged_rows AS suspicious
FROM facts GROUP BY 1
