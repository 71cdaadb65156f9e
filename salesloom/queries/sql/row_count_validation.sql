SELECT count(*) AS staged_rows,
       count(*) FILTER (NOT excluded) AS clean_rows,
       count(*) FILTER (excluded) AS excluded_rows,
       round(10000 * excluded_rows / nullif(staged_rows, 0)) / 100 AS exclusion_rate_pct,
       CASE WHEN excluded_rows = 0 THEN 'none_excluded'
            WHEN excluded_rows >= 4 * clean_rows THEN 'most_excluded' END AS alert
FROM facts
