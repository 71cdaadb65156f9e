SELECT dimension, label,
       row_number() OVER (PARTITION BY dimension ORDER BY label) AS sort_position,
       count(*) AS row_count,
       count(*) OVER (PARTITION BY dimension) AS domain_size
FROM weekly_facts UNPIVOT (label FOR dimension IN (country, product_category, sub_category))
GROUP BY 1, 2
