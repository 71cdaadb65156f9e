WITH bands AS (
    SELECT age_band AS band, sum(revenue_c) AS band_c,
           rank() OVER (ORDER BY sum(revenue_c) DESC)::INT AS cohort_rank
    FROM clean GROUP BY 1
)
SELECT age_band, customer_gender, sum(revenue_c) / 100 AS total_revenue,
       100 * sum(profit_c) / sum(revenue_c) AS margin_pct,
       max(band_c) / 100 AS cohort_revenue,
       100 * sum(revenue_c) / max(band_c) AS gender_share_pct, cohort_rank
FROM clean JOIN bands ON age_band IS NOT DISTINCT FROM band GROUP BY ALL
