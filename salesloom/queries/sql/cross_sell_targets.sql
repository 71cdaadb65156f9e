SELECT age_band, customer_gender, sub_category, earned / 100 AS total_revenue,
       (earned * all_earned) / (cohort_earned * product_earned) AS affinity,
       100 * product_kept / product_earned AS product_margin_pct,
       affinity < 1 AND product_kept * all_earned > all_kept * product_earned AS is_target
FROM cohort_products
