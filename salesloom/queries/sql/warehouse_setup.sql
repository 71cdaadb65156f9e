SELECT unnest(['stg_sales_raw', 'sales_clean', 'excluded_rows']) AS table_name,
       unnest([staged, staged - dropped, dropped]) AS row_count,
       unnest([NULL, NULL, round(10000 * dropped / nullif(staged, 0)) / 100]) AS exclusion_rate_pct
FROM (SELECT count(*) AS staged, count(*) FILTER (excluded) AS dropped FROM facts)
