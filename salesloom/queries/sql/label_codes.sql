WITH segments AS (
    SELECT coalesce(age_band, 'None') AS age_band_enc,
           coalesce(customer_gender, 'None') AS gender_enc,
           coalesce(product_category, 'None') AS product_category_enc
    FROM clean GROUP BY age_band, customer_gender, product_category, sub_category
    HAVING count(quantity) > 0
)
SELECT feature, label, (rank() OVER (PARTITION BY feature ORDER BY label) - 1)::INT AS code,
       count(*) AS segments
FROM segments UNPIVOT (label FOR feature IN (age_band_enc, gender_enc, product_category_enc))
GROUP BY 1, 2
