WITH sales AS (
    SELECT *, (sheet_id, customer_gender, customer_age, state, country) AS buyer,
           12 * sale_year + sale_month AS month_no,
           min(month_no) OVER own AS start_no, min(year_month) OVER own AS start_month
    FROM clean
    WINDOW own AS (PARTITION BY sheet_id, customer_gender, customer_age, state, country)
)
SELECT age_band, customer_gender, start_month, (until_no - start_no)::INT AS months_since,
       count(DISTINCT buyer) AS buyers,
       count(DISTINCT buyer) FILTER (month_no = until_no) AS active_buyers,
       sum(revenue_c) FILTER (month_no <= until_no) / 100 / buyers AS revenue_per_buyer,
       coalesce(sum(profit_c) FILTER (month_no <= until_no), 0) / 100 / buyers AS profit_per_buyer
FROM (SELECT *, unnest(generate_series(start_no, (SELECT max(month_no) FROM sales))) AS until_no
      FROM sales)
GROUP BY 1, 2, 3, 4
