SELECT age_band, customer_gender, sub_category, extra_revenue,
       extra_revenue * product_kept / product_earned AS extra_profit,
       rank() OVER (ORDER BY extra_revenue * product_kept / product_earned DESC)::INT AS profit_rank
FROM (SELECT *, (cohort_earned * product_earned - earned * all_earned) / all_earned / 100
                    AS extra_revenue
      FROM cohort_products)
WHERE extra_revenue > 0 AND product_kept * all_earned > all_kept * product_earned
