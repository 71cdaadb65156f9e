WITH filings AS (
    SELECT sub_category, product_category, count(*) AS row_count,
           sum(revenue_c) / 100 AS total_revenue
    FROM facts GROUP BY ALL
),
usual AS (
    SELECT DISTINCT ON (sub_category) sub_category, product_category AS usual_category
    FROM filings WHERE product_category IS NOT NULL ORDER BY row_count DESC, product_category
)
FROM filings JOIN usual USING (sub_category) WHERE product_category IS DISTINCT FROM usual_category
