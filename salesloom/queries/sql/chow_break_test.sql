WITH sides AS (
    SELECT series_level, country, year_month < '2015-08' AS earlier, count(*)::INT AS n,
           regr_syy(y, x) * (1 - regr_r2(y, x)) AS sse
    FROM country_months GROUP BY series_level, country, ROLLUP (earlier)
)
SELECT series_level, country,
       max(n) FILTER (earlier) AS n_before,
       max(n) FILTER (NOT earlier) AS n_after,
       sum(sse) FILTER (earlier IS NULL) AS sse_pooled,
       sum(sse) FILTER (earlier IS NOT NULL) AS sse_split,
       ((sse_pooled - sse_split) / 2) / (nullif(sse_split, 0) / (max(n) - 4)) AS f_stat,
       pow(1 + 2 * f_stat / (max(n) - 4), (4 - max(n)) / 2) AS p_value,
       coalesce(p_value < 0.05, false) AS has_break
FROM sides GROUP BY 1, 2 HAVING n_before >= 3 AND n_after >= 3
