WITH segments AS (
    SELECT country, state, sum(revenue_c) AS own,
           sum(sum(revenue_c)) OVER market AS whole,
           sum(sum(revenue_c)) OVER (market ORDER BY sum(revenue_c) DESC ROWS UNBOUNDED PRECEDING)
               AS running
    FROM clean
    GROUP BY country, state, sheet_id, customer_gender, customer_age, product_category, sub_category
    WINDOW market AS (PARTITION BY country, state)
)
SELECT country, state, count(*) AS segments, sum(own) / 100 AS total_revenue,
       1 + count(*) FILTER (5 * running < 4 * whole) AS segments_for_80_pct,
       100 * max(own) / sum(own) AS top_segment_pct
FROM segments GROUP BY ALL
