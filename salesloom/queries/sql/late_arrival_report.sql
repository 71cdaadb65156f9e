SELECT country, year_month, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
       coalesce(sum(revenue_c) FILTER (NOT late), 0) / 100 AS revenue_at_close,
       sum(revenue_c) / 100 AS final_revenue,
       100 * coalesce(sum(revenue_c) FILTER (late), 0) / sum(revenue_c) AS late_revenue_pct,
       max(loaded_utc::DATE - week_start_date)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(loaded_at)) AS loaded_utc,
             loaded_utc >= (year_month || '-15')::DATE + INTERVAL 1 MONTH AS late
      FROM clean)
GROUP BY ALL
