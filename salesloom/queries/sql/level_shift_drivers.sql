WITH weighted AS (
    SELECT country, state, product_category, sub_category, customer_gender,
           year_month < '2015-08' AS earlier,
           revenue_c / 100 / count(DISTINCT year_month) OVER (PARTITION BY earlier) AS per_month
    FROM clean QUALIFY count(DISTINCT earlier) OVER () = 2
)
SELECT dimension, label,
       coalesce(fsum(per_month) FILTER (earlier), 0) AS mean_before,
       coalesce(fsum(per_month) FILTER (NOT earlier), 0) AS mean_after,
       mean_after - mean_before AS shift,
       100 * shift / nullif(sum(shift) OVER (PARTITION BY dimension), 0) AS shift_share_pct,
       NOT bool_or(earlier) AS is_new
FROM weighted UNPIVOT INCLUDE NULLS (
    label FOR dimension IN (country, state, product_category, sub_category, customer_gender))
GROUP BY 1, 2
