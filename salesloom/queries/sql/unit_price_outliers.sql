SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
       week_start_date, unit_price,
       min(unit_price) FILTER (share >= 0.25) OVER peers AS q1,
       min(unit_price) FILTER (share >= 0.75) OVER peers AS q3
FROM (SELECT *, cume_dist() OVER (PARTITION BY country, state, sub_category ORDER BY unit_price)
                    AS share
      FROM clean WHERE unit_price IS NOT NULL)
WINDOW peers AS (PARTITION BY country, state, sub_category)
QUALIFY unit_price < q1 - 3 * (q3 - q1) OR unit_price > q3 + 3 * (q3 - q1)
